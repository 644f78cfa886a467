"""Operators on whole texts, against brute-force versions, round trips and held-out accuracy.

All texts in this module are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import (boosted_trees, content_sort, jaccard_join, jobs, language_id, license_scan, line_dedup, main_text,
                           packing, passage_quality, quality_rules, source_mix)

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, score int"


def odd_texts() -> list[tuple[int, str | None]]:
    """Nulls, empty and blank texts, repeats, near copies, a very long text and unusual characters."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    base = [rng.choice(words) for _ in range(150)]
    texts = [None, "", " \n\t ", "one", "One two three", "one two three", "It's 12  　x  y\n\n z <|endoftext|> 'll", "Ünï ©…!! ##", " ".join(base)]
    for k in range(12):
        own = list(base)
        own[10 * k] = "changed" + str(k)
        texts += [" ".join(own), " ".join(own[: 150 - 12 * k])]
    texts += [" ".join(rng.choice(words) for _ in range(60)) + "\nsame line here\nsame line here" for _ in range(20)]
    texts += ["copy of one text"] * 30 + [" ".join(rng.choice(words) for _ in range(30_000))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3], "x", 1) for i, text in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_grouping(docs, empty):
    groups = defaultdict(list)
    for i, text in odd_texts():
        groups[text or ""].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in content_sort.exact_duplicates(docs).collect()} == expected
    kept = content_sort.drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert content_sort.exact_duplicates(empty).count() == 0 and content_sort.drop_exact_duplicates(empty).count() == 0


def test_dropping_copies_leaves_columns_of_any_name(spark):
    names = ["doc_id", "text", "whole", "part", "dropped", "_kept_key", "a.b", "text_sha256"]
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(i, text + (" more" if i == 7 else ""), *(f"{name}{i}" for name in names[2:])) for i in range(3000)]
    docs = spark.createDataFrame(rows, names).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    once = content_sort.drop_exact_duplicates(docs)
    assert sorted(map(tuple, once.collect())) == [rows[7], rows[2999]] and once.columns == names
    assert list(map(tuple, jaccard_join.drop_near_duplicates(once).collect())) == [rows[7]]


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, size=256).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, dtype="<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in odd_texts():
        ids = [x for _, part in sorted(found[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(sum(n for _, n in parts) < 256 for parts in sequences.values()) <= 5
    assert packing.pack_documents(empty).count() == 0


def components(texts: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set sizes and smallest linked identifiers, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if label[i] < label[j] and a and 100 * len(a & b) >= percent * len(a | b):
                    label[j] = label[i]
                    changed = True
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_jaccard_join_finds_every_link(docs, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, width, percent).collect()}
    assert got == components(odd_texts(), width, percent)


def test_near_duplicate_stage_keeps_one_of_each_group(docs, empty):
    expected = {label for _, label in components(odd_texts(), 5, 80).values()}
    assert {r.doc_id for r in jaccard_join.drop_near_duplicates(docs).collect()} == expected
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_text_statistics_match_a_plain_count(docs, empty):
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judge_documents(docs, None).collect()}
    for i, text in odd_texts():
        text = text or ""
        words = WORD.findall(text)
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeat = {k + d for k, t in enumerate(triples) if often[t] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeat) > 50 * len(words)
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeat), failed)
    assert quality_rules.keep_good_documents(docs, None).columns == docs.columns
    assert quality_rules.learn(empty, empty.withColumnRenamed("score", "quality")) is None


def test_boosted_trees_respect_their_directions():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 0]) + 0.2 * rng.standard_normal(3000) > 0.5).astype(float)
    model = boosted_trees.fit(rows, labels, np.array([1, 0]))
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(model.score(grid)) >= -1e-12).all()
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.8


def test_models_score_held_out_documents(spark, medium):
    truth = jobs.read(spark, medium, "documents").select("doc_id", "lang").join(jobs.read(spark, medium, "labels"), "doc_id")
    scored = jobs.passage_scores(spark, medium).join(truth, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    named = jobs.languages(spark, medium).join(truth, "doc_id").where("held_out and lang is not null")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_models_give_odd_texts_a_result(docs, empty):
    assert passage_quality.learn(empty, empty.withColumnRenamed("score", "quality")) is None
    assert {r.score for r in passage_quality.score_documents(docs, None).collect()} == {0.5}
    names = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.learn(docs)).collect()}
    assert [names[i] for i in range(3)] == ["und"] * 3 and names[8] in ("en", "de")
    assert language_id.learn(empty) is None


def test_language_is_learned_from_whole_texts(spark):
    rng = random.Random(4)
    first, second = ([" ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(500)) for _ in range(20)] for letters in ("abcdefg", "stuvwxy"))
    rows = [(i, "aa", text) for i, text in enumerate(first)] + [(20 + i, "zz", first[i][:2100] + " " + text) for i, text in enumerate(second)]
    known = language_id.learn(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    named = language_id.identify(spark.createDataFrame(list(enumerate(second)), "doc_id long, text string"), known)
    assert {r.lang_pred for r in named.collect()} == {"zz"}


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [0, 1, 0, 0, 1, 2, 0, 1]
    table = language_id.suffix_automaton(np.array(text), 3)
    inside = {tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)}
    for n in range(1, 5):
        for word in np.ndindex(*[3] * n):
            state = 0
            for symbol in word:
                state = table[state, symbol] if state >= 0 else -1
            assert (state >= 0) == (word in inside)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="post"><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie notice"><p>We use cookies on this site to make it better for you.</p></div><article><h1>A &amp; B</h1>
    <p title="a > b">First <b>bo</b>ld&nbsp;line.<br>Next<p>Second.</p><script>var t = "</p>";</script><aside>See also</aside>
    <div class="comments"><p>I liked this article very much, thank you for it.</p></div></article><form>Mail <input></form><footer>&copy; us</footer>"""
    classifier = main_text.block_classifier()
    assert main_text.extract([page, None, "", "<p>"], classifier) == ["A & B\nFirst bold line. Next\nSecond.", "", "", ""]


def test_main_text_under_names_of_surroundings():
    classifier = main_text.block_classifier()
    story = "<p>It was a long day at the harbour.</p>"
    pages = [f"<article class='post category-social'>{story}</article>", f"<div class='content has-sidebar'>{story}</div>",
             f"<article class='social'>{story}</article>", f"<div class='widget'><p>{'word ' * 150}</p></div>", f"<div class='widget'>{story}</div>",
             f"<aside><p>{'word ' * 150}</p></aside>"]
    assert [len(text.split()) for text in main_text.extract(pages, classifier)] == [8, 8, 8, 150, 0, 0]


def test_main_text_leaves_out_long_comments_and_notices():
    story, long = "<p>It was a long day at the harbour.</p>", f"<p>{'word ' * 150}</p>"
    page = "<article>{0}<div class='{2}'>{1}</div></article><div id='{2}'><article>{1}</article></div>"
    pages = [page.format(story, long, name) for name in ("comments", "cookie-notice", "notice", "advert", "reader-comments")]
    assert main_text.extract(pages, main_text.block_classifier()) == ["It was a long day at the harbour."] * len(pages)


def test_main_text_of_a_page_inside_a_form():
    story = "<h1>Harbour</h1><p>It was a long day at the harbour, and nobody had seen the ship that was due in the morning.</p>"
    story += f"<p>{'More was said about it. ' * 12}</p>"
    wrapped = f"<body><form id='page'><div>{story}</div></form><script>var a = 1;</script></body>"
    parts = f"<body><p>Skip</p><form><nav><a href='/'>Home</a></nav><main>{story}</main><select><option>One</select></form><p>Top</p></body>"
    real = f"<body><main>{story}<form><p>{'Tell us what you think. ' * 30}</p><input></form></main></body>"
    texts = main_text.extract([wrapped, parts, real], main_text.block_classifier())
    assert all(text.startswith("Harbour\nIt was") and text.endswith("said about it.") for text in texts) and len(set(texts)) == 1


def test_main_text_keeps_link_lists_and_formulas():
    page = """<article><p>Three ports:</p><ul><li><a href=1>First port</a><li><a href=2>Second</a><li><a href=3>Third port here</a></ul>
    <p>Area: <math><mi>a</mi><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup></math> or so.</p></article>"""
    assert main_text.extract([page], main_text.block_classifier()) == ["Three ports:\nFirst port\nSecond\nThird port here\nArea: a=r2 or so."]


def test_license_notices_side_by_side():
    texts = {"MIT": "Released under the MIT License", "CC-BY-4.0": "Licensed under CC BY 4.0", "Apache-2.0": "Licensed under the Apache License, Version 2.0"}
    notices = license_scan.known_notices()
    telling = set().union(*(notice.telling for notice in notices))
    for names in permutations(texts):
        words = [h for h, _ in license_scan._hashed(". ".join(texts[name] for name in names))]
        found = license_scan.find_notices(words, [i for i, h in enumerate(words) if h in telling], notices)
        assert [name for name, *_ in found] == list(names)


def test_similar_licenses_are_told_apart(spark):
    notices = [(name, text.replace("[", "").replace("]", "")) for name, texts in license_scan.NOTICES.items() for text in texts]
    found = license_scan.scan_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_long_notices_with_inserted_words(spark):
    long = [(name, text.replace("[", "").replace("]", "").split()) for name, texts in license_scan.NOTICES.items() for text in texts if len(text) > 180]
    rows = [(i, " ".join([*words[:12], *["other"] * 14, *words[12:]])) for i, (_, words) in enumerate(long)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(long)]


def test_own_license_notices(spark):
    docs = spark.createDataFrame([(1, "Take it, says the Harbour Licence. Released under the MIT License.")], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, texts={"Harbour": ["says the [Harbour] Licence"]}).collect()
    assert [(r.license, r.notice) for r in found] == [("Harbour", "says the Harbour Licence")]


def test_license_notices_with_changes_and_repeats(spark):
    notice = "Permission is hereby granted, free of charge, to any individual obtaining a copy of this software and associated documentation"
    full = license_scan.NOTICES["MIT"][2].replace("any person", "any one person")
    rows = [(1, f"x y\nReleased under the MIT License. {'word ' * 40} Released under the MIT License."), (2, full.upper()), (3, None), (4, ""),
            (5, "This license of mine is free software, or so they say."), (6, notice[:40])]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {(1, "MIT"): 2, (2, "MIT"): 1}


def test_raking_meets_all_margins(spark):
    rng = np.random.default_rng(2)
    words = rng.integers(1, 1000, (5, 3, 4))
    cells = spark.createDataFrame([(f"s{i}", f"l{j}" if j < 2 else None, k, int(n)) for (i, j, k), n in np.ndenumerate(words)],
                                  "source string, lang string, topic int, words long")
    weights = source_mix.rake(source_mix.tempered(cells, dict.fromkeys(source_mix.POWERS, 0.5))).toPandas()
    for axis, name in enumerate(source_mix.POWERS):
        want = np.sqrt(words.sum(axis=tuple(k for k in range(3) if k != axis)))
        assert np.allclose(weights.groupby(name, dropna=False)["weight"].sum(), want / want.sum(), rtol=1e-3)
    rows = [("a", "x", 0, 1, 0.2, 0.7, 1.0), ("b", "y", 0, 1, 0.8, 0.3, 1.0)]
    contradictory = spark.createDataFrame(rows, "source string, lang string, topic int, words long, want_source double, want_lang double, want_topic double")
    assert np.isfinite(source_mix.rake(contradictory).toPandas()["weight"]).all()


def test_each_small_source_has_its_own_target(spark):
    rows = [(f"site{i}", k) for i in range(1200) for k in range(1 if i % 2 else 4)]
    docs = spark.createDataFrame([(n, "the same few words", "en", source) for n, (source, _) in enumerate(rows)], SCHEMA.rsplit(", ", 2)[0])
    rates = {r.source: r._probability for r in source_mix.sample_documents(docs, source_mix.learn_mix(docs)).collect()}
    assert all(abs(rate - (1.0 if int(source[4:]) % 2 else 0.5)) < 1e-3 for source, rate in rates.items())


def test_usual_word_use_counts_every_document(spark):
    texts = [("en", f"common words {i % 7} and more") for i in range(9000)] + [(f"rare{i}", f"only text {i}") for i in range(40)]
    docs = spark.createDataFrame([(i, text, lang, "a") for i, (lang, text) in enumerate(texts)], SCHEMA.rsplit(", ", 2)[0])
    usual = source_mix.learn_mix(docs).topics.usual
    assert set(usual) == {lang for lang, _ in texts}
    data = "".join(text for _, text in texts[:9000]).encode()
    _, vectors = source_mix.word_use(np.frombuffer(data + bytes(8), np.uint8), np.cumsum([0, *(len(text) for _, text in texts[:9000])]))
    assert np.allclose(usual["en"], vectors.mean(axis=0), atol=1e-5)


def test_sampling_covers_odd_rows(docs, empty):
    sampled = source_mix.sample_documents(docs, source_mix.learn_mix(docs)).collect()
    assert len(sampled) == len(odd_texts()) and all(0 <= r._probability <= 1 for r in sampled)
    assert not any(r._sampled for r in sampled if not (r.text or "").split())
    assert source_mix.sample_documents(empty, source_mix.learn_mix(empty)).count() == 0


def test_near_duplicate_lines_keep_the_first(spark, empty):
    line = "a rather long line that many documents share with each other word for word"
    other = "nothing in this sentence looks like the one that the other texts have in common"
    rows = [(1, line + "\n" + other), (2, line + "!\n\nshort"), (3, line), (4, None), (5, ""), (6, "short\n \t")]
    got = line_dedup.near_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no): r.kept for r in got} == {(1, 0): True, (1, 1): True, (2, 0): False, (2, 2): True, (3, 0): False, (6, 0): False}
    assert line_dedup.near_duplicate_lines(empty).count() == 0


def test_similar_lines_meet_where_both_differ_from_the_rest(spark):
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    line = "All rights are reserved by the owners of {} and their partners; please read the terms of use before you copy it"
    names = [letters[i] + "--" + letters[(i + 7) % len(letters)] for i in range(len(letters))]
    rows = [(2 * i + k, (line.format(name) + end)[-108 - k:]) for i, name in enumerate(names) for k, end in enumerate(("", "."))]
    found = {r.doc_id: r.component for r in line_dedup.near_duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(set(found.values())) == len(names) and all(found[2 * i] == found[2 * i + 1] for i in range(len(names)))


def test_copies_of_a_line_are_not_all_compared_with_each_other(spark, monkeypatch):
    rng, compared, linked = random.Random(5), [], line_dedup._linked
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)]
    copies = []
    for _ in range(150):
        copy = list(words)
        for at in rng.sample(range(100), 3):
            copy[at] = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        copies.append(" ".join(copy))

    def count(pairs, *args):
        compared.append(pairs.count())
        return linked(pairs, *args)

    monkeypatch.setattr(line_dedup, "_linked", count)
    rows = spark.createDataFrame(list(enumerate([" ".join(words), *copies])), "doc_id long, text string")
    assert line_dedup.near_duplicate_lines(rows).where("kept").count() == 1
    assert sum(compared) < 3 * len(copies)


def test_first_pairs_grow_with_a_bucket_and_not_with_its_square(spark):
    lines = 800
    members = spark.range(lines).selectExpr("0L as key", "id as line_id")
    sketches = spark.range(lines).selectExpr("id as line_id", "100L as size", *(f"0L as s{k}" for k in range(line_dedup.SKETCH_WORDS)))
    assert lines < line_dedup._in_groups(members, sketches, 80).count() < 20 * lines


def test_texts_without_a_near_copy_are_not_moved(spark, scratch):
    text, limit = "one two three four five six seven eight", "spark.sql.autoBroadcastJoinThreshold"
    rng, before = random.Random(3), spark.conf.get(limit)
    spark.conf.set(limit, "50000")
    spark.createDataFrame([(i, text if i < 3 else f"{i} {text} {rng.randbytes(3000).hex()}") for i in range(50)], "doc_id long, text string").write.parquet(f"{scratch}/texts")
    texts = spark.read.parquet(f"{scratch}/texts")
    try:
        found = jaccard_join._verify(spark.createDataFrame([(0, 1), (0, 2), (0, 9)], "src long, dst long"), texts, 5, 80)
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Aggregate" not in plan
    assert sorted(map(tuple, found.collect())) == [(0, 1), (0, 2)]
    assert sorted(map(tuple, jaccard_join._verify(found, texts.unionAll(texts), 5, 80).collect())) == [(0, 1), (0, 2)]
