"""URL filter: rules and language models against plain versions, and a planted difference between hosts.

All addresses in this module are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from skyledger.llm.url_filter import ALPHABET, END, START, Rule, calibrate, filter_urls, run_ratios

RULES = [Rule("com", "/", True), Rule("b.com", "/x/", False), Rule("a.b.com", "/x/", True), Rule("net", "/spam", False)]
SCHEMA = "url string, host string, decision int, run string, `a.b` int"


def plain_parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    return "".join(c.lower() if c < "\x7f" else c for c in host), re.match("[^?#]*", rest[len(host):])[0]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def plain_ratio(run, examples, order):
    """Blend the contexts of one run from the shortest to the longest."""
    result = []
    for side in (True, False):
        follows = defaultdict(Counter)
        for text in (START * order + host + path + END for host, path, allow in examples if allow is side):
            for at in range(order, len(text)):
                for length in range(order + 1):
                    follows[text[at - length:at]][text[at]] += 1
        p = 1 / ALPHABET
        for length in range(order + 1):
            seen = follows[run[order - length:order]]
            if seen:
                p = (seen[run[-1]] + len(seen) * p) / (seen.total() + len(seen))
        result.append(math.log(p))
    return result[0] - result[1]


def test_ratios_match_plain_model(spark):
    examples = [("good.org", "/é/1", True), ("good.org", "/2", True), ("bad.org", "/1", False), ("baad.org", "", False), ("new.org", "/1", None), ("", "", None)]
    found = run_ratios(spark.createDataFrame(examples, "host string, path string, allow boolean"), 3).collect()
    runs = {t[i:i + 4] for h, p, _ in examples for t in [START * 3 + h + p + END] for i in range(len(t) - 3)}
    assert {r.run for r in found} == runs and len(found) == len(runs)
    for row in found:
        assert math.isclose(row.ratio, plain_ratio(row.run, examples, 3), abs_tol=1e-9)


def test_rules_win_and_model_finds_planted_hosts(spark):
    rng = random.Random(2)
    good, bad = ["library", "museum", "journal"], ["casino", "jackpot", "slots"]
    urls = [f"https://{rng.choice(good)}{i}.com/{i}?q={i}" for i in range(150)] + [f"http://{rng.choice(bad)}{i}.NET/spam/{i}" for i in range(150)]
    unknown = [f"https://{rng.choice(words)}{i}.org/{i}#top" for words in (good, bad) for i in range(40)]
    odd = [None, "", "no address", "://", "x://A.b.com/x/1", "x://b.com/x/", "x://b.com", "x://xb.com/x/", "x://é.com?/x", "http://net/spam\nmore", "x://É" + "y" * 30_000]
    rows = urls + unknown + odd * 2
    frame = spark.createDataFrame([(u, "h", 1, "r", 2) for u in rows], SCHEMA)
    found = filter_urls(frame, RULES).collect()
    assert Counter(r.url for r in found) == Counter(rows)
    right = 0
    for row in found:
        host, path = plain_parts(row.url)
        rule = plain_rule(host, path)
        assert (row.decision.host, row.decision.path, row.host, row["a.b"]) == (host, path, "h", 2)
        assert row.decision.rule == (rule and rule.host + rule.path)
        assert row.decision.allowed == (rule.allow if rule else row.decision.score >= 0)
        right += row.url in unknown and row.decision.allowed == any(w in row.url for w in good)
    assert right >= 0.95 * len(unknown)
    assert filter_urls(frame.limit(0), RULES).count() == 0


def test_limit_separates_sides(spark):
    scored = [(s / 10, s > 3) for s in range(-10, 20)]
    assert 0.3 < calibrate(spark.createDataFrame(scored, "score double, allow boolean")) < 0.4
    assert calibrate(spark.createDataFrame(scored[:3], "score double, allow boolean")) == 0
