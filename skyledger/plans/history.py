"""Jobs over the full feed history: versions, changes, slips, outcomes, key drift and raw-table audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import json as J
from skyledger.operators import audits, bronze, changes, history, prices
from skyledger.plans.inputs import Elements, Feed
from skyledger.session import storage_root
from skyledger.sources.feed import ENDPOINTS, read_table
from skyledger.sources.store import TableStore

DEFAULT_AS_OF_RUN = "scheduled__2025-06-30T06:00:00+00:00"
DEFAULT_LATER_RUN = "scheduled__2025-12-31T06:00:00+00:00"


def launch_version_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every version of each launch with its validity interval, written as its own table."""
    store = TableStore(spark, storage_root(spark, root))
    return store.replace("history.launch_versions", history.launch_versions(Feed(spark, folder).accepted("launches")))


def change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Insert, update or unchanged for every accepted launch element."""
    feed = Feed(spark, folder)
    return history.change_feed(feed.accepted("launches"), feed.log)


def launch_schedule_slips(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how far each launch's scheduled date moved across versions."""
    return history.schedule_slips(Feed(spark, folder).accepted("launches"))


def outcome_report_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each completed launch until the feed first reported its outcome."""
    feed = Feed(spark, folder)
    return history.outcome_report_latency(feed.silver_launches, feed.accepted("launches"))


def outcome_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Launches whose reported outcome was later corrected."""
    return history.outcome_revisions(Feed(spark, folder).accepted("launches"))


def upcoming_to_completed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Launches moved from upcoming to completed, per month of the feed."""
    return history.upcoming_to_completed_by_month(Feed(spark, folder).accepted("launches"))


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys each endpoint's records carry over time."""
    feed = Feed(spark, folder)
    feed.load(*ENDPOINTS)
    parts = [feed.accepted(ep).withColumn("endpoint", F.lit(ep)) for ep in ENDPOINTS]
    return history.key_drift(reduce(DataFrame.unionByName, parts))


def rocket_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing history of each rocket's reported attributes."""
    return history.rocket_versions(Feed(spark, folder).accepted("rockets"))


def silver_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted launch versions, current or superseded, whose typed fields would fail the casts."""
    return history.cast_violations(Feed(spark, folder).accepted("launches"))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches saved more than once or holding the same id at several positions."""
    feed = Feed(spark, folder).load(*ENDPOINTS)
    parts = [history.duplicate_deliveries(feed.elements(ep)).withColumn("endpoint", F.lit(ep)) for ep in ENDPOINTS]
    return reduce(DataFrame.unionByName, parts).select("endpoint", "fetch_id", "repeated_rows", "repeated_ids")


def fetch_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests made, failed, rejected, empty and accepted per day and endpoint."""
    return audits.fetch_health_daily(Feed(spark, folder).fetch_acceptance)


def run_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, usable pages per endpoint and failed requests, to find runs that need a rerun."""
    feed = Feed(spark, folder)
    return audits.run_completeness(feed.runs, feed.fetch_acceptance)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint, hours since the last accepted fetch and since the last changed element."""
    feed = Feed(spark, folder).load(*ENDPOINTS)
    changes = reduce(DataFrame.unionByName, [
        history.change_feed(feed.accepted(ep), feed.log).select(F.lit(ep).alias("endpoint"), "fetched_at",
                                                                 "change_type") for ep in ENDPOINTS])
    return audits.feed_freshness(feed.fetch_acceptance, changes)


def run_stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which runs last touched the rows of the raw launch table."""
    feed = Feed(spark, folder)
    return audits.run_stamp_audit(feed.raw("launches"), feed.runs)


def run_cutoff(feed: Feed, run_id: str):
    """The last launch fetch time of ``run_id``, or its start when it fetched no launches."""
    t = feed.log.where((F.col("run_id") == run_id) & (F.col("endpoint") == "launches")).agg(
        F.max("fetched_at")).first()[0]
    if t is None:
        row = feed.runs.where(F.col("run_id") == run_id).select("started_at").first()
        if row is None:
            raise ValueError(f"unknown run {run_id}")
        t = row[0]
    return t


def raw_as_of(feed: Feed, run_id: str) -> DataFrame:
    """The raw launch table as it stood right after ``run_id``, with payloads as variants.

    It holds the elements fetched up to the run's cutoff. Acceptance is still judged on each fetch's full set of elements.
    """
    cutoff = run_cutoff(feed, run_id)
    elems = feed.accepted("launches").where(F.col("fetched_at") <= F.lit(cutoff))
    return bronze.stamp(elems, feed.log, F.current_timestamp()).select("id", "payload", "dag_run_id")


def bronze_as_of_run(spark: SparkSession, folder: str, run_id: str = DEFAULT_AS_OF_RUN) -> DataFrame:
    """Rebuild the raw launch table as it stood right after ``run_id``."""
    return raw_as_of(Feed(spark, folder), run_id).withColumn("payload", F.to_json("payload"))


def bronze_diff_between_runs(spark: SparkSession, folder: str, run_a: str = DEFAULT_AS_OF_RUN,
                             run_b: str = DEFAULT_LATER_RUN) -> DataFrame:
    """Launch ids inserted or changed in the raw table between two runs."""
    feed = Feed(spark, folder)
    a = raw_as_of(feed, run_a).select("id", J.digest("payload").alias("_a"))
    b = raw_as_of(feed, run_b).select("id", J.digest("payload").alias("_b"), "dag_run_id")
    j = b.join(a, "id", "left")
    change = F.when(F.col("_a").isNull(), F.lit("inserted")).when(F.col("_a") != F.col("_b"), F.lit("updated"))
    return j.select("id", change.alias("change"), "dag_run_id").where(F.col("change").isNotNull())


def yearly_summary_restatement(spark: SparkSession, folder: str, run_a: str = DEFAULT_AS_OF_RUN,
                               run_b: str = DEFAULT_LATER_RUN) -> DataFrame:
    """Why the yearly launch counts moved between two runs."""
    feed = Feed(spark, folder)
    return changes.yearly_restatement(raw_as_of(feed, run_a), raw_as_of(feed, run_b))


def _archive(feed: Feed) -> DataFrame:
    """Accepted elements of the archived rocket pages."""
    return Elements(read_table(feed.spark, feed.folder, "rocket_archive"), f"{storage_root(feed.spark)}/parsed/rocket_archive").accepted


def launch_cost_at_launch_date(spark: SparkSession, folder: str) -> DataFrame:
    """Completed launches at the cost stated for their rocket when they flew."""
    feed = Feed(spark, folder).load("launches", "rockets")
    stated = prices.stated_prices(_archive(feed), 0).unionByName(prices.stated_prices(feed.accepted("rockets"), 1))
    return prices.cost_at_launch(feed.silver_launches, stated)


def rocket_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Stated cost of each rocket over its versions, those of the archive included."""
    feed = Feed(spark, folder)
    # At equal times, fetches and positions, the archive's element comes first.
    rows = [elems.withColumn("pos", F.col("pos").cast("long") * 2 + rank)
            for rank, elems in enumerate((_archive(feed), feed.accepted("rockets")))]
    return changes.cost_trend(history.rocket_versions(rows[0].unionByName(rows[1])))


def failure_causes_by_rocket(spark: SparkSession, folder: str) -> DataFrame:
    """Reported causes of each rocket's failed launches."""
    return changes.failure_causes(Feed(spark, folder).raw("launches"))
