"""Whole HTTP response bodies (JSON arrays) split into one row per element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json as J


def split_array(bodies: DataFrame, key: str = "fetch_id") -> DataFrame:
    """One row per element of each body: ``pos`` (0-based), ``id`` (text when a string) and ``record``.

    A body that is not a JSON array fails the query instead of yielding rows; objects would
    otherwise explode into their fields.
    """
    v = J.parse("body")
    is_array = v.isNotNull() & F.regexp_like(F.col("body"), F.lit(r"^[ \t\n\r]*\["))
    items = F.when(is_array, F.variant_get(v, "$", "array<variant>")).otherwise(
        F.raise_error(F.concat(F.lit("response body is not a JSON array: "), F.col(key).cast("string"))))
    exploded = bodies.select(key, F.posexplode(items).alias("pos", "_e"))
    return exploded.select(key, F.col("pos").cast("int").alias("pos"), J.string_field(F.col("_e"), "id").alias("id"),
                           F.to_json("_e").alias("record"))
