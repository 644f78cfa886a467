"""URL filter: rules on host and path first, then a ratio of two character language models.

Addresses on which a rule decides are the accepted and rejected examples. For each of the two sides a
variable-order Markov model gives the probability of every character after the ones before it: contexts of up
to ``order`` characters are blended by how often and how variedly they were continued (Witten-Bell), and an
unseen context leaves the word to the shorter one. An address scores the mean difference of the log
probabilities of its characters. The limit between the sides is set on examples that the models did not count.

The models are tables of character runs, counted over all addresses and joined to the runs of each address, so
they grow with the input and never have to fit in one place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skyledger.llm.text import prepare, stored

START, END = "\x02", "\x03"
ALPHABET = 256
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Allows or blocks a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both are empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text of the longest rule that fits, and whether it allows; both null if none does.

    The rules become part of the query, so their list should not exceed some hundred. Of equally long ones the
    first wins.
    """
    name, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, allow = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.allow).otherwise(allow)
    return name, allow


def _runs(addresses: DataFrame, length: int) -> DataFrame:
    """Each character of each address with the ones before it, as runs of ``length`` characters."""
    padded = F.concat(F.lit(START * (length - 1)), F.concat("host", "path"), F.lit(END))
    places = F.sequence(F.lit(1), F.length(padded) - (length - 1))
    return addresses.select("*", F.explode(F.transform(places, lambda at: F.substring(padded, at, length))).alias("run"))


def run_ratios(examples: DataFrame, order: int) -> DataFrame:
    """``run, ratio``: log probability of the run's last character after the others, accepted minus rejected.

    ``examples`` holds ``host, path, allow``; addresses without ``allow`` count for neither side, but their runs
    get a ratio too.
    """
    sides = {"accepted": F.col("allow"), "rejected": ~F.col("allow")}
    counts = {order + 1: _runs(examples, order + 1).groupBy("run").agg(
        *(F.count_if(side).alias(name) for name, side in sides.items()))}
    for length in range(order, 0, -1):
        counts[length] = counts[length + 1].groupBy(F.substring("run", 2, length).alias("run")).agg(*(F.sum(s).alias(s) for s in sides))
    known = None
    for length in range(1, order + 2):
        # At most one row for each character that can follow.
        context = Window.partitionBy(F.left("run", F.lit(length - 1)))
        rows = counts[length].select("run", *sides, *(F.sum(s).over(context).alias(f"{s}_seen") for s in sides),
                                     *(F.count_if(F.col(s) > 0).over(context).alias(f"{s}_kinds") for s in sides))
        if known is None:
            rows = rows.select("*", *(F.lit(1 / ALPHABET).alias(f"{s}_shorter") for s in sides))
        else:
            shorter = known.select(F.col("run").alias("tail"), *(F.col(f"{s}_p").alias(f"{s}_shorter") for s in sides))
            rows = rows.join(shorter, F.substring("run", 2, length) == F.col("tail"))
        known = rows.select("run", *(
            F.when(F.col(f"{s}_seen") == 0, F.col(f"{s}_shorter")).otherwise(
                (F.col(s) + F.col(f"{s}_kinds") * F.col(f"{s}_shorter")) / F.greatest(F.col(f"{s}_seen") + F.col(f"{s}_kinds"), F.lit(1))).alias(f"{s}_p")
            for s in sides))
    return known.select("run", (F.log("accepted_p") - F.log("rejected_p")).alias("ratio"))


def calibrate(examples: DataFrame) -> float:
    """The limit that best separates scored examples (``score, allow``), with both sides counting alike.

    Scores are compared in steps of a hundredth, so the table of steps stays small at any number of addresses.
    Without examples of both sides the limit is 0.
    """
    steps = examples.groupBy(F.round(F.col("score") * 100).cast("long").alias("step")).agg(
        F.count_if("allow").alias("accepted"), F.count_if(~F.col("allow")).alias("rejected")).orderBy("step").collect()
    accepted, rejected = sum(s.accepted for s in steps), sum(s.rejected for s in steps)
    if not accepted or not rejected:
        return 0.0
    gain, best, limit = 0.0, 0.0, steps[0].step
    for this, following in zip(steps, steps[1:]):
        gain += this.rejected / rejected - this.accepted / accepted
        if gain > best:
            best, limit = gain, (this.step + following.step) / 2
    return limit / 100


def filter_urls(pages: DataFrame, rules: list[Rule], order: int = 5, url_column: str = "url") -> DataFrame:
    """Judge every URL: all columns of ``pages`` and a last one, ``decision``.

    ``decision`` holds ``host, path, rule`` (the longest rule that fits, else null), ``score`` (0 or more: like accepted
    addresses) and ``allowed``: what the rule says, or else whether the score is at least 0. Equal addresses count once.
    Null URLs and those without ``://`` have an empty host and path and are scored as such. If the rules accept or
    reject no address at all, the other side wins. An empty table gives an empty result. A column that is already
    named ``decision`` is replaced.
    """
    prepare(pages.sparkSession)
    host, path = address_parts(F.col(url_column))
    rule, allow = matching_rule(F.col("host"), F.col("path"), rules)
    addresses = pages.select(host.alias("host"), path.alias("path")).distinct().select(
        "host", "path", rule.alias("rule"), allow.alias("allow"), F.xxhash64("host", "path").alias("key"), F.hash("path", "host").alias("more"))
    addresses = stored(addresses, "addresses")
    # A fifth of the examples is left out of the models and sets the limit.
    counted = F.pmod("key", F.lit(5)) != 0
    ratios = run_ratios(addresses.select("host", "path", F.when(counted, F.col("allow")).alias("allow")), order)
    scores = _runs(addresses, order + 1).select("key", "more", "run").join(ratios, "run").groupBy("key", "more").agg(F.avg("ratio").alias("score"))
    scored = stored(addresses.join(scores, ["key", "more"]), "scored-addresses")
    limit = calibrate(scored.where(~counted & F.col("allow").isNotNull()))
    score = F.col("score") - limit
    decision = F.struct("host", "path", "rule", score.alias("score"), F.coalesce("allow", score >= 0).alias("allowed"))
    judged = scored.select(F.struct("host", "path").alias("_address"), decision.alias("_decision"))
    kept = [pages[f"`{c}`"] for c in pages.columns if c != "decision"]
    return pages.join(judged, F.struct(host.alias("host"), path.alias("path")) == F.col("_address")).select(*kept, F.col("_decision").alias("decision"))
