"""Health of the feed: requests per day and endpoint, and completeness of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUSES = ("failed", "rejected", "empty", "accepted")


def _is(status: str):
    return F.col("status") == F.lit(status)


def _hours(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3600e6)


def fetch_health_daily(acceptance: DataFrame) -> DataFrame:
    return acceptance.groupBy(F.to_date("fetched_at").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"),
        *[F.count_if(_is(s)).alias(f"n_{s}") for s in STATUSES],
        F.coalesce(F.sum(F.when(_is("accepted"), F.col("n_rows"))), F.lit(0)).cast("bigint").alias("n_elements"))


def run_completeness(runs: DataFrame, acceptance: DataFrame) -> DataFrame:
    usable = F.col("status").isin("accepted", "empty")
    pages = {ep: F.count_if(usable & (F.col("endpoint") == F.lit(ep))) for ep in ("launches", "rockets", "launchpads")}
    per_run = acceptance.groupBy("run_id").agg(
        pages["launches"].alias("launch_pages"), pages["rockets"].alias("rocket_pages"),
        pages["launchpads"].alias("launchpad_pages"),
        F.count_if(F.col("status").isin("failed", "rejected")).alias("bad_requests"))
    j = runs.select("run_id", "state").join(per_run, "run_id", "left")
    cols = ["launch_pages", "rocket_pages", "launchpad_pages", "bad_requests"]
    out = j.select("run_id", "state", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn("complete", F.col("bad_requests") == 0)


def run_stamp_audit(raw: DataFrame, runs: DataFrame) -> DataFrame:
    counts = raw.groupBy("dag_run_id").agg(F.count(F.lit(1)).alias("n_ids"))
    r = runs.select(F.col("run_id").alias("dag_run_id"), "run_type", "state")
    return counts.join(r, "dag_run_id", "left")


def feed_freshness(acceptance: DataFrame, changes: DataFrame) -> DataFrame:
    """Per endpoint: how stale its data is, measured against its own latest logged request.

    ``acceptance`` is the classified request log; ``changes`` holds ``endpoint, fetched_at,
    change_type`` for every accepted element. Staleness is taken relative to the endpoint's last
    request rather than the wall clock, so the report is reproducible.
    """
    req = acceptance.groupBy("endpoint").agg(
        F.max("fetched_at").alias("last_request_at"),
        F.max(F.when(F.col("status") == "accepted", F.col("fetched_at"))).alias("last_accepted_at"),
        F.count_if(F.col("status").isin("failed", "rejected")).alias("bad_requests"))
    chg = changes.where(F.col("change_type") != "unchanged").groupBy("endpoint").agg(
        F.max("fetched_at").alias("last_change_at"))
    return req.join(chg, "endpoint", "left").select(
        "endpoint", "last_request_at", "last_accepted_at", "last_change_at",
        _hours("last_request_at", "last_accepted_at").alias("hours_since_accepted"),
        _hours("last_request_at", "last_change_at").alias("hours_since_change"),
        F.col("bad_requests").cast("bigint").alias("bad_requests"))
