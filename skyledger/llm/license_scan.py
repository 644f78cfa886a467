"""Licence notices in documents, found by patience alignment.

Words that occur once in a notice and once in a stretch of text anchor the two. The longest increasing
subsequence of the anchors fixes their order, and the gaps between them are aligned the same way. The
share of the notice's words that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.text import LOWER, PADDING, byte_set, hash_spans, prepare, spans, text_blocks

LEAST_COVERAGE = 0.8
LEAST_GAP = 12

# Standard notices and the short forms that name a licence. A notice does not fit without its words in brackets, which tell it
# from similar ones.
NOTICES = {
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", """Permission is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""],
    "Apache-1.1": ["Licensed under the Apache License, Version [1.1]", "The Apache Software License, Version [1.1]"],
    "Apache-2.0": ["Licensed under the Apache License, Version [2.0]", "Released under the Apache License [2.0]"],
    "GPL-3.0": ["licensed under the GNU General Public License, version [3]", """This program is free software: you can redistribute it and/or
modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version [3] of the License,
or (at your option) any later version"""],
    "GPL-2.0": ["licensed under the GNU General Public License, version [2]"],
    "LGPL-3.0": ["licensed under the GNU [Lesser] General Public License, version [3]", """This program is free software: you can redistribute it
and/or modify it under the terms of the GNU [Lesser] General Public License as published by the Free Software Foundation, either version [3]
of the License, or (at your option) any later version"""],
    "LGPL-2.1": ["licensed under the GNU [Lesser] General Public License, version [2.1]"],
    "AGPL-3.0": ["licensed under the GNU [Affero] General Public License, version [3]", """This program is free software: you can redistribute it
and/or modify it under the terms of the GNU [Affero] General Public License as published by the Free Software Foundation, either version [3]
of the License, or (at your option) any later version"""],
    "BSD-3-Clause": ["Released under the BSD [3]-Clause License", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name
of the copyright holder nor the names of its contributors may be used to [endorse] or [promote] products derived from this software without
specific prior written permission."""],
    "BSD-2-Clause": ["Released under the BSD [2]-Clause License", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met"""],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies"""],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC [BY] 4.0", "licensed under a Creative Commons [Attribution] 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-[SA] 4.0", "licensed under a Creative Commons Attribution-[ShareAlike] 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-[NC] 4.0", "licensed under a Creative Commons Attribution-[NonCommercial] 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-[ND] 4.0", "licensed under a Creative Commons Attribution-[NoDerivatives] 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-[NC]-[SA] 4.0",
                        "licensed under a Creative Commons Attribution-[NonCommercial]-[ShareAlike] 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-[NC]-[ND] 4.0",
                        "licensed under a Creative Commons Attribution-[NonCommercial]-[NoDerivatives] 4.0 International License"],
    "CC0-1.0": ["Released under CC0 1.0"],
}
# Words too common to tell where a notice stands.
_COMMON = set("a above all and any are as at by following for form forms free in is it of or public that the this to under use v with without you".split())
_WORD = byte_set(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_RESULT = "doc_id long, license string, coverage double, first_word long, n_words long, notice string"


def _hashed(text: str) -> list[tuple[int, str]]:
    data = np.frombuffer(text.lower().encode() + bytes(PADDING), dtype=np.uint8)
    starts, ends, _ = spans(data, np.array([0, len(data) - PADDING]), _WORD)
    words = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    return list(zip(hash_spans(data, starts, ends).tolist(), words))


class Notice(NamedTuple):
    """A notice as its words' hashes, those of its telling words and those it must not lack."""

    license: str
    words: list[int]
    telling: set[int]
    required: set[int]


def known_notices(texts: dict[str, list[str]] | None = None) -> list[Notice]:
    """The notices of each licence in ``texts``, :data:`NOTICES` by default."""
    out = []
    for name, notices in (NOTICES if texts is None else texts).items():
        for text in notices:
            words = _hashed(text)
            required = {h for part in re.findall(r"\[(.*?)\]", text) for h, _ in _hashed(part)}
            telling = {h for h, w in words if w not in _COMMON} | required
            if telling:
                out.append(Notice(name, [h for h, _ in words], telling, required))
    return out


def _increasing(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence."""
    tails, at, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        before.append(at[k - 1] if k else -1)
        tails[k:k + 1], at[k:k + 1] = [value], [i]
    chain, i = [], at[-1] if at else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[int], notice: list[int], text_at: int = 0) -> list[int]:
    """Positions in ``text`` of the notice's words, aligned patiently; each word counts once.

    Where no word is unique to both sides, equal words are paired by their order of occurrence.
    """
    if not text or not notice:
        return []
    in_text, in_notice = Counter(text), Counter(notice)
    place = {w: i for i, w in enumerate(text) if in_text[w] == 1}
    pairs = [(place[w], j) for j, w in enumerate(notice) if in_notice[w] == 1 and w in place]
    if not pairs:
        places: dict[int, list[int]] = {}
        for i in range(len(text) - 1, -1, -1):
            places.setdefault(text[i], []).append(i)
        found = [places[w].pop() for w in notice if places.get(w)]
        return [text_at + found[k] for k in _increasing(found)]
    anchors = [pairs[k] for k in _increasing([i for i, _ in pairs])]
    out, i0, j0 = [], 0, 0
    for i, j in [*anchors, (len(text), len(notice))]:
        out += align(text[i0:i], notice[j0:j], text_at + i0)
        if i < len(text):
            out.append(text_at + i)
        i0, j0 = i + 1, j + 1
    return out


def _fits(words: list[int], begin: int, end: int, notice: Notice) -> Iterator[tuple[int, float, int, int]]:
    """Places between ``begin`` and ``end`` that hold the notice: score, coverage, first and last word.

    The score counts matching words, less those that are missing or inserted.
    """
    open_, size = [(begin, end)], len(notice.words)
    while open_:
        begin, end = open_.pop()
        if len(notice.telling.intersection(words[begin:end])) < LEAST_COVERAGE * len(notice.telling) - 1:
            continue
        at = align(words[begin:end], notice.words, begin)
        # A first word that also stands further on would stretch the notice over its neighbours.
        while len(at) >= LEAST_COVERAGE * size and len(closer := align(words[at[0] + 1:at[-1] + 1], notice.words, at[0] + 1)) >= len(at):
            at = closer
        if len(at) < LEAST_COVERAGE * size:
            continue
        span = at[-1] - at[0] + 1
        if span <= 2 * size and notice.required <= {words[i] for i in at}:
            yield 3 * len(at) - size - span, len(at) / size, at[0], at[-1]
        open_ += [(begin, at[0]), (at[-1] + 1, end)]


def find_notices(words: list[int], telling_at: list[int], notices: list[Notice]) -> list[tuple[str, float, int, int]]:
    """Notices in one text: licence, coverage, first and last word.

    ``telling_at`` are the positions of telling words. Each notice is looked for where its own lie close
    enough to fit into twice its length. Of notices that overlap, the one with the best score is taken.
    """
    places: dict[int, list[int]] = {}
    for i in telling_at:
        places.setdefault(words[i], []).append(i)
    fits = []
    for notice in notices:
        if sum(w in places for w in notice.telling) < LEAST_COVERAGE * len(notice.telling) - 1 or not all(w in places for w in notice.required):
            continue
        own, gap = sorted(i for w in notice.telling for i in places.get(w, ())), max(LEAST_GAP, 2 * len(notice.words))
        cuts = [0, *(k for k in range(1, len(own)) if own[k] - own[k - 1] > gap), len(own)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                fits += [(score, notice.license, *rest) for score, *rest in
                         _fits(words, max(own[a] - LEAST_GAP, 0), own[b - 1] + LEAST_GAP + 1, notice)]
    found: list[tuple[str, float, int, int]] = []
    for _, name, coverage, first, last in sorted(fits, key=lambda fit: (-fit[0], fit[3], fit[1])):
        at = bisect_left(found, first, key=lambda notice: notice[2])
        if (at == len(found) or found[at][2] > last) and (at == 0 or found[at - 1][3] < first):
            found.insert(at, (name, coverage, first, last))
    return found


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  texts: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each licence notice in a document: licence, coverage, its words and its text.

    Words are runs of letters and digits, compared in lower case (A-Z). Null and empty texts hold no
    notice. Whole texts are searched, and a notice that occurs several times gives as many rows. ``texts``
    replaces the known notices by others, written as :data:`NOTICES` are. Other columns are ignored, and an
    empty table gives no rows.
    """
    prepare(docs.sparkSession)
    notices = known_notices(texts)
    telling = np.array(sorted(set().union(*(notice.telling for notice in notices))), dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for start, _, data, offsets in text_blocks(batch):
                starts, ends, first = spans(data, offsets, _WORD)
                hashes = hash_spans(LOWER[data], starts, ends)
                hits = np.flatnonzero(telling[np.minimum(np.searchsorted(telling, hashes), len(telling) - 1)] == hashes)
                bounds = np.searchsorted(hits, first)
                for i in np.flatnonzero(np.diff(bounds) > 1).tolist():
                    own = hits[bounds[i]:bounds[i + 1]] - first[i]
                    doc_id = batch.column("doc_id")[start + i].as_py()
                    for name, coverage, a, b in find_notices(hashes[first[i]:first[i + 1]].tolist(), own.tolist(), notices):
                        text = data[starts[first[i] + a]:ends[first[i] + b]].tobytes().decode()
                        rows.append((doc_id, name, coverage, a, b - a + 1, text))
            if rows:
                kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[part.split()[0] for part in _RESULT.split(", ")])

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(run, _RESULT)
