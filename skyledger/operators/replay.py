"""Replay of the daily job run by run, computed set-wise instead of one run at a time.

A run's endpoint load applies the run's fetches only when none failed or was rejected. Each raw
table's current value of an entity after run R is its last applied element up to R. Whether the
typed build succeeds after R depends only on how many current values break a cast rule, and
whether the checks pass on how many current launches lack a checked field; both counts change only
when an entity gets a new current element, so they are running sums of +1/-1 changes per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import casts as C
from skyledger.functions import json as J
from skyledger.operators import silver

BAD_STATUS = ("failed", "rejected")
RULES = {
    "launches": silver.LAUNCH_FIELDS,
    "rockets": silver.ROCKET_FIELDS,
    "launchpads": silver.LAUNCHPAD_FIELDS,
}
# Payload keys behind the typed launch columns that carry a not-null check.
CHECKED_LAUNCH_KEYS = ("name", "flight_number", "date_utc", "rocket")


def _flags(endpoint: str) -> tuple[Column, Column]:
    v = F.col("payload")
    cast_bad = reduce(lambda a, b: a | b, [C.violates(J.field(v, f.key), f.rule) for f in RULES[endpoint]
                                           if f.rule is not None])
    if endpoint == "launches":
        null_bad = reduce(lambda a, b: a | b, [J.field(v, k).isNull() for k in CHECKED_LAUNCH_KEYS])
    else:
        null_bad = F.lit(False)
    return cast_bad.cast("int"), null_bad.cast("int")


def daily_run_replay(runs: DataFrame, acceptance: DataFrame, elements: dict[str, DataFrame]) -> DataFrame:
    # load_runs has one row per run and does not grow with the feed, so ordering it globally is cheap.
    order = runs.select("run_id", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("run_seq"))
    fetches = acceptance.join(order, "run_id")
    endpoint_ok = fetches.groupBy("run_seq", "endpoint").agg(
        F.bool_and(~F.col("status").isin(*BAD_STATUS)).alias("ok"))
    loads = endpoint_ok.groupBy("run_seq").agg(F.bool_and("ok").alias("loads_ok"))
    applied = fetches.join(endpoint_ok.where("ok"), ["run_seq", "endpoint"], "left_semi").select(
        "fetch_id", "endpoint", "run_seq")

    versions = []
    for endpoint, elems in elements.items():
        cast_bad, null_bad = _flags(endpoint)
        flagged = elems.where(F.col("reason").isNull()).select(
            "id", "fetch_id", F.struct("fetched_at", "fetch_id", "pos").alias("place"),
            F.struct(cast_bad.alias("cast_bad"), null_bad.alias("null_bad")).alias("flags"))
        rows = flagged.join(applied.where(F.col("endpoint") == endpoint).select("fetch_id", "run_seq"), "fetch_id")
        last = rows.groupBy("id", "run_seq").agg(F.max_by("flags", "place").alias("flags"))
        versions.append(last.select(F.lit(endpoint).alias("endpoint"), "id", "run_seq", "flags.*"))
    v = reduce(DataFrame.unionByName, versions)
    per_entity = Window.partitionBy("endpoint", "id").orderBy("run_seq")
    changes = v.select(
        "run_seq",
        (F.col("cast_bad") - F.coalesce(F.lag("cast_bad").over(per_entity), F.lit(0))).alias("d_cast"),
        (F.col("null_bad") - F.coalesce(F.lag("null_bad").over(per_entity), F.lit(0))).alias("d_null"),
        (F.when((F.col("endpoint") == "launches") & F.lag("run_seq").over(per_entity).isNull(), 1)
         .otherwise(0)).alias("d_rows"))
    per_run = changes.groupBy("run_seq").agg(*[F.sum(c).alias(c) for c in ("d_cast", "d_null", "d_rows")])

    running = Window.orderBy("run_seq").rowsBetween(Window.unboundedPreceding, 0)
    table = order.join(loads, "run_seq", "left").join(per_run, "run_seq", "left").select(
        "run_id", "run_seq", F.coalesce("loads_ok", F.lit(True)).alias("loads_ok"),
        *[F.sum(F.coalesce(c, F.lit(0))).over(running).alias(c) for c in ("d_cast", "d_null", "d_rows")])
    built = F.col("loads_ok") & (F.col("d_cast") == 0)
    passed = F.when(built, F.col("d_null") == 0)
    return table.select(
        "run_id", "loads_ok", built.alias("silver_built"), passed.alias("checks_passed"),
        F.coalesce(passed, F.lit(False)).alias("gold_published"),
        F.col("d_rows").cast("bigint").alias("bronze_launch_rows"))
