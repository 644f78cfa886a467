"""Per-key sequence numbers and running counts that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key in one task; with one
rocket or launchpad holding a large share of all launches, that task holds the share. Here rows are
first numbered inside ``(key, bucket)`` groups (a bucket is a UTC day, so a hot key spreads over
its days), then each bucket's offset comes from a running sum over the small per-bucket count
table. The result is the exact position of each row in its key's order, and "previous row" or
"row k back" become equi-joins on ``(key, seq)``, which shuffle evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number(df: DataFrame, key: str, order: list[str], bucket: Column, counts: dict[str, Column] | None = None) -> DataFrame:
    """Add ``seq`` (0-based position within ``key`` by ``order``) and exclusive running counts.

    ``bucket`` must be non-decreasing in ``order`` (for example the day of the first order column).
    ``counts`` maps output names to 0/1 integer expressions; each output holds how many earlier
    rows of the same key had the expression equal to 1.
    """
    counts = counts or {}
    rows = df.withColumn("_bucket", bucket)
    for name, expr in counts.items():
        rows = rows.withColumn(f"_flag_{name}", expr.cast("long"))
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_r", F.row_number().over(inner) - 1)
    for name in counts:
        rows = rows.withColumn(f"_in_{name}", F.coalesce(F.sum(f"_flag_{name}").over(before), F.lit(0)))
    per_bucket = rows.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_flag_{name}").alias(f"_s_{name}") for name in counts]
    )
    # One row per (key, day): a hot key has at most one row per calendar day here.
    outer = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col(key).alias("_key"), F.col("_bucket").alias("_same_bucket"),
        F.coalesce(F.sum("_n").over(outer), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{name}").over(outer), F.lit(0)).alias(f"_off_{name}") for name in counts],
    )
    # Rows without a key or date are numbered like any others.
    joined = rows.join(offsets, F.col(key).eqNullSafe(F.col("_key")) & F.col("_bucket").eqNullSafe(F.col("_same_bucket")))
    out = joined.withColumn("seq", F.col("_off") + F.col("_r"))
    for name in counts:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_in_{name}"))
    helper = ["_bucket", "_key", "_same_bucket", "_r", "_off"] + [f"_{p}_{n}" for n in counts for p in ("flag", "in", "off")]
    return out.drop(*helper)


def previous(numbered: DataFrame, key: str, columns: list[str], back: int = 1, suffix: str = "_prev") -> DataFrame:
    """Attach ``columns`` of the row ``back`` positions earlier in the same key (NULL when none)."""
    earlier = numbered.select(
        F.col(key).alias("_k"), (F.col("seq") + F.lit(back)).alias("_seq"),
        *[F.col(c).alias(c + suffix) for c in columns],
    )
    cond = F.col(key).eqNullSafe(F.col("_k")) & (F.col("seq") == F.col("_seq"))
    return numbered.join(earlier, cond, "left").drop("_k", "_seq")
