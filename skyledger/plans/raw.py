"""Raw-layer jobs: validation reports and upserts of the three endpoints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import acceptance, bronze
from skyledger.plans.inputs import RAW_TABLES, Feed
from skyledger.session import storage_root
from skyledger.sources.feed import ENDPOINTS
from skyledger.sources.store import TableStore


def load_raw(feed: Feed, store: TableStore, endpoint: str, elements: DataFrame | None = None,
             run_id: Column | None = None) -> DataFrame:
    """Upsert accepted elements into the stored raw table of ``endpoint`` and publish it.

    The table is created empty when absent. Elements of rejected fetches never arrive here. The new
    content replaces the stored table only when the whole load succeeds, and only the buckets that hold
    an id of the load are written.
    """
    batch = feed.accepted(endpoint) if elements is None else elements
    return upsert_raw(store, RAW_TABLES[endpoint], bronze.stamp(batch, feed.log, F.current_timestamp(), run_id))


def upsert_raw(store: TableStore, name: str, new: DataFrame) -> DataFrame:
    """Merge rows of the raw table, one for each id, into the stored table ``name``."""
    if not store.has_rows(name):
        store.create_if_absent(name, bronze.SCHEMA)
        return store.update(name, new, lambda old: bronze.enforce(new), bronze.SCHEMA)
    # The batch is read for its ids and for its rows; the steps behind it must not run twice.
    batch = bronze.enforce(new).checkpoint(eager=True)
    return store.update(name, batch, lambda old: bronze.upsert(old, batch), bronze.SCHEMA)


def _raw_job(endpoint: str):
    def job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
        base = storage_root(spark, root)
        return bronze.as_text(load_raw(Feed(spark, folder, base), TableStore(spark, base), endpoint))

    job.__name__ = f"bronze_{endpoint}"
    job.__doc__ = f"Load every accepted {endpoint} fetch into the stored raw table; latest element per id wins."
    return job


bronze_launches = _raw_job("launches")
bronze_rockets = _raw_job("rockets")
bronze_launchpads = _raw_job("launchpads")


def fetch_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request classified as failed, rejected, empty or accepted, with element counts."""
    return Feed(spark, folder).fetch_acceptance


def quarantined(feed: Feed) -> DataFrame:
    feed.load(*ENDPOINTS)
    parts = [acceptance.quarantine(feed.elements(ep)).withColumn("endpoint", F.lit(ep)) for ep in ENDPOINTS]
    return reduce(DataFrame.unionByName, parts).select("endpoint", "fetch_id", "pos", "reason", "record")


def records_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Records to request again, because their newest version came in a page that was rejected for another element."""
    feed = Feed(spark, folder).load(*ENDPOINTS)
    parts = [acceptance.to_refetch(feed.elements(ep), feed.accepted(ep)).withColumn("endpoint", F.lit(ep)) for ep in ENDPOINTS]
    return reduce(DataFrame.unionByName, parts).select("endpoint", "id", "state", "fetch_id", "pos", "fetched_at")


def record_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Invalid elements of all three endpoints with their reason, written to their own table."""
    store = TableStore(spark, storage_root(spark, root))
    return store.replace("quarantine.records", quarantined(Feed(spark, folder)))
