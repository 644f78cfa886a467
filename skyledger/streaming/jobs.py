"""Streaming jobs over the launch feed and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import json as J
from skyledger.functions import rates as R
from skyledger.operators import bronze, history, silver
from skyledger.plans.inputs import RAW_TABLES
from skyledger.session import storage_root
from skyledger.sources import feed
from skyledger.sources.feed import VERSION_ORDER
from skyledger.sources.store import TableStore
from skyledger.streaming.runner import ElementState, read_stream, run_batches

LAUNCHES = "launch_records"


def _setup(spark: SparkSession, root: str | None) -> tuple[TableStore, str]:
    base = storage_root(spark, root)
    return TableStore(spark, base), base


def _replace_keys(store: TableStore, name: str, key: str, ids: DataFrame, rows: DataFrame,
                  schema: T.StructType) -> DataFrame:
    """Replace the rows of the touched ``ids`` in stored table ``name`` with ``rows``."""
    keys = ids.select(F.col("id").alias(key))
    return store.update(name, keys, lambda old: old.join(keys, key, "left_anti").unionByName(rows.select(*schema.names)), schema, key)


def stream_record_dedup(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each launch element downstream once; pages saved twice are dropped however late.

    Deduplication keeps every seen ``(fetch_id, pos)`` in the streaming state store, and the file
    sink's commit log makes the output exactly-once across restarts.
    """
    _, base = _setup(spark, root)
    rows = read_stream(spark, folder, LAUNCHES, source, max_files_per_trigger)
    out = rows.dropDuplicates(["fetch_id", "pos"]).select("fetch_id", "pos", "fetched_at", "record")
    query = (out.writeStream.format("parquet").option("path", f"{base}/stream/dedup")
             .option("checkpointLocation", f"{base}/checkpoints/dedup").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{base}/stream/dedup")


def stream_quarantine(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Route invalid launch elements to a quarantine table while valid ones flow on to the raw table.

    The raw table takes a fetch only while all its elements seen so far are valid.
    """
    store, base = _setup(spark, root)
    _element_stream(spark, folder, base, source, max_files_per_trigger, "quarantine", _keep_raw_current(feed.fetch_log(spark, folder)))
    seen = ElementState(spark, f"{base}/state/quarantine/elements").seen()
    return store.replace("quarantine.launches", seen.where(F.col("reason").isNotNull()).select("fetch_id", "pos", "reason", "record"))


def stream_fetch_health(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly requests and failures per endpoint from the request log read as a stream.

    No watermark: every log row counts however late it arrives, so the hourly counts stay in
    state and the complete result is republished after each micro-batch.
    """
    store, base = _setup(spark, root)
    log = read_stream(spark, folder, "fetch_log", source, max_files_per_trigger).dropDuplicates(["fetch_id"])
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    hourly = log.groupBy(F.window("fetched_at", "1 hour").alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(failed).alias("n_failed"))
    out = hourly.select(F.col("w.start").alias("window_start"), "endpoint", "n_requests", "n_failed")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace("stream.fetch_health", batch, note={"batch": batch_id})

    query = (out.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{base}/checkpoints/fetch_health").trigger(availableNow=True).start())
    query.awaitTermination()
    return TableStore(spark, base).read("stream.fetch_health")


def _element_stream(session, feed_folder, root, source, max_files_per_trigger, name, consume, table=LAUNCHES):
    """Run ``consume(store, batch_id, ids, accepted_history)`` over a feed table, element state kept."""
    store, base = _setup(session, root)
    state = ElementState(session, f"{base}/state/{name}/elements")
    rows = read_stream(session, feed_folder, table, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ids, accepted = state.touched(state.absorb(batch, batch_id), batch_id)
        consume(store, batch_id, ids, accepted)

    run_batches(rows, handle, f"{base}/checkpoints/{name}")
    return TableStore(session, base)


def _current(accepted: DataFrame, log: DataFrame) -> DataFrame:
    return bronze.stamp(accepted, log, F.current_timestamp())


def _keep_raw_current(log: DataFrame, name: str = "bronze.launches"):
    def consume(store, batch_id, ids, accepted):
        _replace_keys(store, name, "id", ids, bronze.enforce(_current(accepted, log)), bronze.SCHEMA)

    return consume


def stream_bronze_upsert(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the raw launch table current from the launch feed read as a stream.

    Per micro-batch, the touched ids are recomputed from their stored accepted history, so an
    element arriving after a newer version never wins and a fetch rejected by a late element
    disappears from the table.
    """
    consume = _keep_raw_current(feed.fetch_log(spark, folder))
    return bronze.as_text(_element_stream(spark, folder, root, source, max_files_per_trigger, "bronze", consume).read(
        "bronze.launches"))


YEAR_COUNTS = ("total_launches", "successful_launches", "failed_launches")


YEAR_FIELDS = ("launch_date_utc", "is_success", "is_upcoming")


def _year_fields(rows: DataFrame) -> DataFrame:
    """``rows`` with what decides about a launch's year and counts in place of its payload; bad values are NULL."""
    fields = [silver.typed(F.col("payload"), f, "launches", strict=False) for f in silver.LAUNCH_FIELDS if f.name in YEAR_FIELDS]
    return rows.select("id", *VERSION_ORDER, *fields)


def _year_shares(launches: DataFrame, sign: int) -> DataFrame:
    """What each launch adds to its year's counts, times ``sign``."""
    typed = launches.where(R.completed()).where(F.col("launch_date_utc").isNotNull())
    share = {"total_launches": F.lit(True), "successful_launches": F.col("is_success"), "failed_launches": ~F.col("is_success")}
    return typed.select(R.utc_year().alias("year"), *(F.when(counts, sign).otherwise(0).cast("long").alias(c) for c, counts in share.items()))


def _sum_by_year(shares: DataFrame) -> DataFrame:
    return shares.groupBy("year").agg(*(F.sum(c).alias(c) for c in YEAR_COUNTS))


def stream_launches_by_year(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Yearly launch summary maintained from the launch feed read as a stream.

    A batch takes back what the replaced versions of its launches had added to their years and adds the new ones, so
    other launches are not read. The change is stored before the raw table moves on, and each step notes its batch: a
    batch that is repeated after a stop finds its change and adds it once.
    """
    keep_raw_current = _keep_raw_current(feed.fetch_log(spark, folder))
    changes, summary = "staging.year_changes", "stream.launches_by_year"

    def done(store: TableStore, name: str) -> int:
        return (store.head(name) or {"note": {"batch": -1}})["note"]["batch"]

    def consume(store, batch_id, ids, accepted):
        store.create_if_absent("bronze.launches", bronze.SCHEMA)
        if done(store, changes) < batch_id:
            before = _year_shares(_year_fields(store.rows_of("bronze.launches", ids)), -1)
            after = _year_shares(bronze.current_versions(_year_fields(accepted), YEAR_FIELDS), 1)
            store.replace(changes, _sum_by_year(before.unionByName(after)), note={"batch": batch_id})
        keep_raw_current(store, batch_id, ids, accepted)
        if done(store, summary) < batch_id:
            counts = store.read(changes)
            if store.exists(summary):
                counts = counts.unionByName(store.read(summary).select("year", *YEAR_COUNTS))
            store.replace(summary, _sum_by_year(counts).where("total_launches > 0"), note={"batch": batch_id})

    store = _element_stream(spark, folder, root, source, max_files_per_trigger, "by_year", consume)
    return store.read(summary).select("year", *YEAR_COUNTS, R.percent(F.col("successful_launches"), F.col("total_launches")).alias(
        "success_rate_pct")).orderBy("year")


def _enrich(store: TableStore, ids: DataFrame) -> None:
    """Bring the enriched rows of the launches ``ids`` in line with the raw tables."""
    _, rockets, launchpads = (store.create_if_absent(name, bronze.SCHEMA) for name in RAW_TABLES.values())
    rows = silver.enrich(silver.launches(store.rows_of("bronze.launches", ids), strict=False), silver.rockets(rockets, strict=False),
                         silver.launchpads(launchpads, strict=False))
    _replace_keys(store, "silver.launches_enriched", "launch_id", ids, rows, rows.schema)


def stream_launches_enriched(spark: SparkSession, folder: str, root: str | None = None, sources: dict[str, str] | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the enriched launches current while launches, rockets and launchpads stream in.

    Each batch brings the raw table of its endpoint up to date and then the enriched rows of the launches that it
    concerns: those in the batch, or those that refer to one of its rockets or launchpads. Both steps can be repeated, so
    a stop between them is mended by the restart. A value that can't be cast is NULL until a later version replaces it.
    ``sources`` may name other folders of files for the endpoints.
    """
    log = feed.fetch_log(spark, folder)
    # Launches come last, so those that arrive together with their rockets and launchpads are enriched once.
    for endpoint in ("rockets", "launchpads", "launches"):
        keep_raw_current = _keep_raw_current(log, RAW_TABLES[endpoint])

        def consume(store, batch_id, ids, accepted, endpoint=endpoint, keep_raw_current=keep_raw_current):
            keep_raw_current(store, batch_id, ids, accepted)
            if endpoint != "launches":
                refers = J.field(F.col("payload"), endpoint.removesuffix("s"))
                launches = store.create_if_absent("bronze.launches", bronze.SCHEMA).select(F.col("id").alias("launch_id"), refers.alias("id"))
                ids = launches.join(ids, "id", "left_semi").select(F.col("launch_id").alias("id")).checkpoint()
            _enrich(store, ids)

        store = _element_stream(spark, folder, root, (sources or {}).get(endpoint), max_files_per_trigger, f"enriched-{endpoint}", consume,
                                feed.RECORD_TABLES[endpoint])
        root = store.root
    return store.read("silver.launches_enriched")


CHANGES = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("pos", T.IntegerType()),
                        T.StructField("launch_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                        T.StructField("run_id", T.StringType()), T.StructField("change_type", T.StringType())])


def stream_change_feed(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Insert and update events for launches, corrected as late elements arrive."""
    log = feed.fetch_log(spark, folder)

    def consume(store, batch_id, ids, accepted):
        _replace_keys(store, "stream.change_feed", "launch_id", ids, history.change_feed(accepted, log), CHANGES)

    return _element_stream(spark, folder, root, source, max_files_per_trigger, "changes", consume).read(
        "stream.change_feed")


ALERTS = T.StructType([T.StructField("launch_id", T.StringType()), T.StructField("first_failure_at", T.TimestampType()),
                       T.StructField("mission_name", T.StringType()), T.StructField("still_failed", T.BooleanType())])


def failure_alerts(accepted: DataFrame) -> DataFrame:
    """One alert per launch with a reported failure: its first failure report and current state."""
    v = F.col("payload")
    rows = accepted.select("id", "fetched_at", "fetch_id", "pos", (J.field(v, "success") == "false").alias("_f"),
                           J.field(v, "name").alias("_name"))
    order = F.struct("fetched_at", "fetch_id", "pos")
    g = rows.groupBy("id").agg(
        F.min_by(F.struct("fetched_at", "_name"), F.when(F.col("_f"), order)).alias("_first"),
        F.max_by("_f", order).alias("still_failed"), F.bool_or("_f").alias("_any"))
    return g.where("_any").select(F.col("id").alias("launch_id"), F.col("_first.fetched_at").alias(
        "first_failure_at"), F.col("_first._name").alias("mission_name"),
        F.coalesce("still_failed", F.lit(False)).alias("still_failed"))


def stream_failure_alerts(spark: SparkSession, folder: str, root: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per launch the first time the feed reports it failed, kept right as elements arrive."""
    def consume(store, batch_id, ids, accepted):
        _replace_keys(store, "stream.failure_alerts", "launch_id", ids, failure_alerts(accepted), ALERTS)

    return _element_stream(spark, folder, root, source, max_files_per_trigger, "alerts", consume).read(
        "stream.failure_alerts")


__all__ = ["stream_record_dedup", "stream_quarantine", "stream_fetch_health", "stream_bronze_upsert",
           "stream_launches_by_year", "stream_launches_enriched", "stream_change_feed", "stream_failure_alerts"]
