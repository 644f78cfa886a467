"""Main text of web pages.

A page is read once into flat text blocks. Each block is described by its own word count and link
density, those of its neighbours, and the region it stands in. A decision tree, trained on the small
table below, tells article text from menus, notices, adverts and other surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm import boosted_trees
from skyledger.llm.text import prepare

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)>""", re.S)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements whose content is no text of the page.
_RAW = {"script", "style", "title", "noscript", "template", "textarea", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas", "audio", "video"}
# Elements that stand inside a line of text and end no block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
              "samp small span strike strong sub sup time tt u var wbr "
              "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle "
              "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SURROUNDING = set("aside button dialog footer form head header menu nav select".split())
_ARTICLE = {"article", "main"}
_STRUCTURE = re.compile(r"<(?:article|footer|main|nav)\b", re.I)
_CONTENT = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|\s+", re.I | re.S)
# Whole class, id and role names of what is never article text, however long: adverts, reader comments and notices.
_EXCLUDED_HINTS = set("ad ads advert advertisement advertising comment comments consent cookie cookies disqus notice respond "
                      "ad-banner ad-container ad-slot ad-unit comment-body comment-content comment-list comment-section comment-text "
                      "comments-area comments-section cookie-bar cookie-banner cookie-consent cookie-message cookie-notice "
                      "gdpr reader-comments user-comments".split())
# Names that hint at surroundings, and names of the article.
_SURROUNDING_HINTS = set("alert banner breadcrumb breadcrumbs copyright disclaimer footer header masthead menu nav navbar navigation newsletter "
                         "pagination popup promo promoted promotion recommended related share sharing sidebar social "
                         "sponsor sponsored subscribe toolbar widget "
                         "main-menu main-nav nav-menu newsletter-signup related-articles related-posts share-buttons site-footer "
                         "site-header social-links social-share widget-area".split())
_ARTICLE_HINTS = set("article article-body article-content articlebody content entry entry-content main main-content post post-body "
                     "post-content story story-body".split())

# One block a line: region (1 article, 0 none, -1 named like surroundings, -2 surroundings), words and link density of the block,
# of the block before and of the block after, and whether it is main text.
_LABELLED = """
 1   1 0.0   0 0.0  80 0.0  1
 1   2 0.0  60 0.0  40 0.0  1
 1   3 0.0   2 0.0   1 0.0  1
 1   9 0.0   1 1.0  50 0.0  1
 1  12 0.3  30 0.0  25 0.1  1
 1  40 0.1  10 0.0  90 0.0  1
 1  90 0.0  40 0.0   8 1.0  1
 1 200 0.0   0 0.0   0 0.0  1
 1   1 0.0   0 0.0   0 0.0  1
 1  15 0.6  40 0.0  30 0.0  1
 1   6 1.0  70 0.0  80 0.0  1
 1  60 0.0 150 0.0   2 0.0  1
 1 150 0.0 100 0.0   4 0.0  1
 1  25 0.0 200 0.0   1 0.0  1
 1   5 0.0  90 0.0   3 0.0  1
 1  40 0.0   5 1.0   6 1.0  1
 1   4 0.0   3 1.0   5 1.0  1
 1   2 0.0   8 0.0   4 1.0  1
 1   3 1.0   4 1.0   5 1.0  1
 1   5 1.0   3 1.0   2 1.0  1
 1   8 1.0   6 1.0   7 1.0  1
-2   1 1.0   0 0.0   1 1.0  0
-2   1 1.0   1 1.0   1 1.0  0
-2   4 0.0   1 1.0  60 0.0  0
-2   9 0.0   2 1.0  12 0.0  0
-2  12 0.0  90 0.0   0 0.0  0
-2  25 0.2  60 0.0   4 0.5  0
-2  45 0.0  30 0.0  40 0.0  0
-2  80 0.0  50 0.0  70 0.0  0
-2 150 0.0  80 0.0  20 0.0  0
-2   2 0.5   0 0.0   0 0.0  0
-2  60 0.0  90 0.0 150 0.0  0
-2  20 0.0   0 0.0 200 0.0  0
-2   7 0.0 100 0.0   5 0.0  0
-2 120 0.0  40 0.0   3 0.0  0
-2 200 0.0 150 0.0  60 0.0  0
-2  35 0.0   3 0.0  90 0.0  0
-2   3 0.0  20 0.0 120 0.0  0
-1   2 1.0   3 1.0   2 1.0  0
-1  12 0.0   0 0.0   9 0.0  0
-1  30 0.0  20 0.0  60 0.0  0
-1  45 0.1 120 0.0  40 0.0  0
-1  70 0.0  50 0.0 150 0.0  0
-1  80 0.0  10 0.0   0 0.0  0
-1 110 0.8  40 0.9  30 1.0  0
-1 200 0.7 150 0.6  90 0.8  0
-1 110 0.0   0 0.0   0 0.0  1
-1 120 0.1  60 0.0  90 0.0  1
-1 160 0.0 140 0.0   5 1.0  1
-1 250 0.2   4 1.0 130 0.1  1
 0   1 1.0   0 0.0   1 1.0  0
 0   2 1.0   3 1.0   2 1.0  0
 0   3 0.0   1 1.0   2 1.0  0
 0   5 0.0   2 1.0   4 1.0  0
 0   8 0.2   3 1.0   6 0.5  0
 0  10 0.9  12 0.8   9 1.0  0
 0   6 0.0   8 0.0   5 0.0  0
 0   1 0.0   1 0.0   0 0.0  0
 0   5 0.0   4 0.0   0 0.0  0
 0  25 0.8  20 0.7  30 0.9  0
 0  60 0.9  40 0.8  50 0.9  0
 0   4 0.0  50 0.0  70 0.0  1
 0   1 0.0   0 0.0  20 0.0  1
 0   2 0.0  40 0.0  25 0.0  1
 0   7 0.0   2 1.0  90 0.0  1
 0  10 0.0  60 0.0  45 0.1  1
 0  18 0.0  40 0.0  30 0.0  1
 0  30 0.1  20 0.0  60 0.0  1
 0  45 0.0   5 1.0   4 1.0  1
 0  70 0.1   8 0.0  90 0.0  1
 0  35 0.0  50 0.0   2 1.0  1
 0  60 0.0  20 0.0   0 0.0  1
 0  80 0.0  70 0.0   0 0.0  1
 0 120 0.0   0 0.0   0 0.0  1
 0 200 0.2  90 0.1  80 0.0  1
"""


def block_classifier() -> boosted_trees.Trees:
    """The decision tree, grown on the labelled table until its leaves are pure."""
    table = np.array([line.split() for line in _LABELLED.strip().splitlines()], dtype=float)
    rows, labels = table[:, :-1], table[:, -1]
    return boosted_trees.fit(rows, labels, np.zeros(rows.shape[1]), trees=1, depth=6, rate=1.0, bins=len(rows), least=0.1, damping=1e-3)


def _region(tag: str, attributes: str, outer: int) -> int:
    """Region of an element's content.

    Surroundings stay surroundings, whatever they contain. A name only hints at them: it does not
    count on an element that is or is named an article, and ``main`` ends its effect. Below the names of
    adverts, comments and notices (region -3), articles are such things too, as comments often are.
    """
    if outer == -2 or tag in _SURROUNDING and not (tag == "header" and outer > 0):
        return -2
    names: set[str] = set()
    if attributes and tag not in ("html", "body"):
        if _HIDDEN.search(attributes):
            return -2
        names = {w for m in _HINT.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
    if tag == "main" or outer >= 0 and (tag in _ARTICLE or names & _ARTICLE_HINTS):
        return 1
    if outer == -3 or names & _EXCLUDED_HINTS:
        return -3
    return -1 if names & _SURROUNDING_HINTS else outer


def _wraps_page(html: str, begin: int, first: bool) -> bool:
    """Whether the form whose content starts at ``begin`` holds the page rather than fields to fill in.

    Some site software puts a whole page into one form. Such a form holds parts that only pages have, or
    all text of the page.
    """
    close_tag = re.compile(r"</form\b[^>]*>", re.I).search(html, begin)
    end = close_tag.start() if close_tag else len(html)
    return bool(_STRUCTURE.search(html, begin, end)) or first and not _CONTENT.sub("", html[end:])


def text_blocks(html: str) -> list[tuple[str, int, int, float]]:
    """Flat blocks of a page in order: text, region, words and link density."""
    blocks: list[tuple[str, int, int, float]] = []
    stack: list[tuple[str, int]] = []
    parts: list[str] = []
    linked = links = at = region = 0

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), max(region, -2), len(words), min(1.0, linked / len(words))))
        parts.clear()
        linked = 0

    def text(begin: int, end: int) -> None:
        nonlocal linked
        if begin < end:
            piece = html[begin:end]
            parts.append(unescape(piece) if "&" in piece else piece)
            if links:
                linked += len(parts[-1].split())

    while tag := _TAG.search(html, at):
        text(at, tag.start())
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        ends, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in _RAW and not ends:
            if not attributes.endswith("/"):
                close_tag = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = close_tag.end() if close_tag else len(html)
            continue
        if name == "a":
            links = 0 if ends else 1
        if name in ("br", "hr", "img"):
            parts.append(" ")
        if name in _INLINE and not (attributes and not ends and _HIDDEN.search(attributes)):
            continue
        close()
        if name == "body":
            stack.clear()
        elif ends:
            while any(open_ == name for open_, _ in stack) and stack.pop()[0] != name:
                pass
        elif stack and stack[-1][0] in ("p", "li", "dt", "dd", "option") and (name == stack[-1][0] or stack[-1][0] == "p"):
            stack.pop()
        region = stack[-1][1] if stack else 0
        if not ends and name not in _VOID and not attributes.endswith("/"):
            if name != "form" or not _wraps_page(html, at, not blocks):
                region = _region(name, attributes, region)
            stack.append((name, region))
    text(at, len(html))
    close()
    return blocks


def extract(pages: list[str | None], classifier: boosted_trees.Trees) -> list[str]:
    """Main text of each page: its article blocks, joined by line breaks."""
    blocks = [text_blocks(html or "") for html in pages]
    rows = []
    for page in blocks:
        own = [(0, 0.0), *((words, density) for _, _, words, density in page), (0, 0.0)]
        rows += [(page[i][1], *own[i + 1], *own[i], *own[i + 2]) for i in range(len(page))]
    if not rows:
        return [""] * len(pages)
    main = iter((classifier.score(np.array(rows, dtype=float)) > 0.5).tolist())
    return ["\n".join([block[0] for block in page if next(main)]) for page in blocks]


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    A null or empty page, and one without an article, gives an empty text. The whole page is read.
    """
    prepare(pages.sparkSession)
    classifier = block_classifier()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = extract(batch.column("html").to_pylist(), classifier)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr(f"cast(`{id_column}` as long) page_id", f"cast(`{url_column}` as string) url", f"`{html_column}` html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
