"""Raw layer: latest accepted version of every entity, stamped with the run that delivered it.

The raw tables keep each payload as a variant, so later steps read its fields without parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions import json as J
from skyledger.sources.feed import VERSION_ORDER

SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("payload", T.VariantType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("dag_run_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)
COLUMNS = [f.name for f in SCHEMA.fields]
MAX_RUN_ID_LENGTH = 255


def version(prefix: str = "") -> Column:
    """The place of an element among the versions of its entity."""
    return F.struct(*(F.col(prefix + c).alias(c) for c in VERSION_ORDER))


def current_versions(rows: DataFrame, keep: tuple[str, ...] = ("payload",)) -> DataFrame:
    """The last version of each ``id`` with its place in the feed and the ``keep`` columns.

    ``max_by`` is an aggregate, so versions are combined map-side before the shuffle by id and a
    heavily repeated id costs one row per task instead of one per version.
    """
    latest = F.max_by(F.struct(*keep, *VERSION_ORDER), version()).alias("_latest")
    return rows.groupBy("id").agg(latest).select("id", "_latest.*")


def stamp(accepted_elements: DataFrame, log: DataFrame, loaded_at: Column, run_id: Column | None = None) -> DataFrame:
    """Rows of the raw table for the last version of each id among ``accepted_elements``.

    The run id is the one the request log gives for the element's fetch, unless ``run_id`` is given. It is looked up
    by a separate, narrow aggregation, so that payloads are shuffled only once, by id.
    """
    current = current_versions(accepted_elements)
    if run_id is None:
        last_fetch = accepted_elements.groupBy("id").agg(F.max(version()).alias("_v")).select("id", "_v.fetch_id")
        runs = last_fetch.join(log.select("fetch_id", F.col("run_id").alias("dag_run_id")), "fetch_id", "left")
        current = current.join(runs.select("id", "dag_run_id"), "id", "left")
    else:
        current = current.withColumn("dag_run_id", run_id)
    return current.withColumn("loaded_at", loaded_at.cast("timestamp")).select(*COLUMNS)


def enforce(rows: DataFrame) -> DataFrame:
    """Raise when a row breaks the raw table's constraints: non-null id and payload, id length."""
    too_long = F.char_length("id") > J.MAX_ID_LENGTH
    id_col = F.when(F.col("id").isNull(), F.raise_error(F.lit("raw table: NULL id"))).when(
        too_long, F.raise_error(F.concat(F.lit("raw table: id longer than 50: "), F.col("id")))
    ).otherwise(F.col("id"))
    payload = F.when(
        F.col("payload").isNull(), F.raise_error(F.concat(F.lit("raw table: NULL payload for id "), F.col("id")))
    ).otherwise(F.col("payload"))
    run = F.when(
        F.char_length("dag_run_id") > MAX_RUN_ID_LENGTH, F.raise_error(F.lit("raw table: run id longer than 255"))
    ).otherwise(F.col("dag_run_id"))
    return rows.withColumns({"id": id_col, "payload": payload, "dag_run_id": run})


def upsert(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert new ids and replace known ones, unless the table holds a later version; keep absent ids.

    Only ids and places of versions are compared, so a repeated or late load ends like one in order.
    """
    loaded = new.select("id", version().alias("_new"))
    held = old.select("id", version().alias("_old"))
    kept = old.join(loaded, "id", "left").where(F.col("_new").isNull() | (F.col("_new") < version()))
    added = new.join(held, "id", "left").where(F.col("_old").isNull() | (F.col("_old") <= version()))
    return kept.select(*COLUMNS).unionByName(added.select(*COLUMNS))


def as_text(raw: DataFrame) -> DataFrame:
    """``id, payload, loaded_at, dag_run_id`` with the payload as JSON text."""
    return raw.select("id", F.to_json("payload").alias("payload"), "loaded_at", "dag_run_id")
