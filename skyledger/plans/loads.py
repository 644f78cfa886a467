"""Loads beyond the single daily upsert: replays, resumable incremental loads, run-by-run replay."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import acceptance, bronze, replay
from skyledger.operators.acceptance import BROADCAST_FETCHES
from skyledger.plans.inputs import Elements, Feed, spread
from skyledger.plans.raw import load_raw
from skyledger.session import storage_root
from skyledger.sources.feed import ENDPOINTS, VERSION_ORDER
from skyledger.sources.store import TableStore


def bronze_replay_idempotent(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all launch fetches, then load the newest accepted one again under run id ``replay``."""
    feed = Feed(spark, folder)
    store = TableStore(spark, storage_root(spark, root))
    load_raw(feed, store, "launches")
    accepted = feed.accepted("launches")
    newest = accepted.select("fetched_at", "fetch_id").orderBy(F.desc("fetched_at"), F.desc("fetch_id")).first()
    again = accepted.where(F.col("fetch_id") == newest.fetch_id)
    return bronze.as_text(load_raw(feed, store, "launches", elements=again, run_id=F.lit("replay")))


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose between or inside batches."""


APPLIED = T.StructType([T.StructField("fetch_id", T.LongType())])


def resume_launch_load(spark: SparkSession, folder: str, root: str | None = None, period: str = "quarter",
                       stop_after_batches: int | None = None, fail_inside_batch: int | None = None) -> DataFrame:
    """Load launch fetches period by period, resuming from the fetches that were applied before.

    Batches are the fetches of one calendar ``period`` (``month``, ``quarter`` or ``year``) of ``fetched_at``, in order.
    Each call parses only fetches that no earlier call applied, however old they are, and stores their elements by period,
    so that a batch reads no others. A batch first publishes the new
    raw table and then notes its fetches as applied; a stop in between repeats the batch, which changes no row, because
    the last version of an id wins in any order. Batches are merged into the table's buckets once, at the end. ``stop_after_batches`` and ``fail_inside_batch`` interrupt the load on
    purpose (counted from this call's first batch), to exercise restarts.
    """
    feed = Feed(spark, folder)
    store = TableStore(spark, storage_root(spark, root))
    name, applied = "bronze.launches", "progress.launch_fetches"
    store.create_if_absent(name, bronze.SCHEMA)
    done = store.create_if_absent(applied, APPLIED)
    bucket = F.trunc(F.to_date("fetched_at"), period)
    log = feed.log.where(F.col("endpoint") == "launches").join(done, "fetch_id", "left_anti")
    pending = store.replace("staging.pending_fetches", log.select("fetch_id", bucket.alias("period")))
    few = done.limit(BROADCAST_FETCHES + 1).count() <= BROADCAST_FETCHES
    rows = spread(feed.records("launches")).join(F.broadcast(done) if few else done, "fetch_id", "left_anti")
    parsed = Elements(rows, f"{store.folder('staging.launch_elements')}/{uuid.uuid4().hex}", bucket).stored
    elements = acceptance.accepted(parsed, store.replace("staging.rejected_fetches", acceptance.rejected_fetches(parsed)))
    # One row per period, bounded by the calendar span.
    periods = [r.period for r in pending.select("period").distinct().orderBy("period").collect()]
    for count, start in enumerate(periods):
        new = bronze.stamp(elements.where(F.col("period") == F.lit(start)), feed.log, F.current_timestamp())
        interrupt = fail_inside_batch is not None and count == fail_inside_batch
        if interrupt:
            new = new.withColumn("id", F.when(F.rand() < 2, F.raise_error(F.lit("load stopped inside a batch")))
                                 .otherwise(F.col("id")))
        try:
            store.add(name, bronze.enforce(new), VERSION_ORDER)
        except Exception as exc:
            if interrupt:
                raise LoadInterrupted(f"stopped inside batch {count}") from exc
            raise
        fetches = pending.where(F.col("period") == F.lit(start)).select("fetch_id")
        store.update(applied, fetches, lambda old: old.unionByName(fetches).distinct(), APPLIED, key="fetch_id")
        if stop_after_batches is not None and count + 1 >= stop_after_batches:
            raise LoadInterrupted(f"stopped after {count + 1} batches")
    return bronze.as_text(store.merge(name))


def daily_run_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, in schedule order: did the loads, typed build, checks and gold publication succeed."""
    feed = Feed(spark, folder)
    return replay.daily_run_replay(feed.runs, feed.fetch_acceptance, {ep: feed.load(*ENDPOINTS).elements(ep) for ep in ENDPOINTS})
