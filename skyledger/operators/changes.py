"""Reports on what changed or failed: prices over time, causes of failure, restated yearly counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import casts as C
from skyledger.functions import json as J
from skyledger.operators import silver


def _lenient(raw: Column, rule: C.CastRule) -> Column:
    """The typed value, or null where the rule rejects the text."""
    return F.when(rule.ok(raw), rule.value(raw))


def cost_trend(versions: DataFrame) -> DataFrame:
    """Cost of each rocket version with the latest known cost before it.

    A rocket has few versions, so a window per rocket stays small.
    """
    earlier = Window.partitionBy("rocket_id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    costs = versions.select("rocket_id", "version", "valid_from", "valid_to",
                            _lenient(F.col("cost_per_launch"), C.INTEGER).alias("cost_per_launch"))
    priced = costs.withColumn("previous_cost", F.last("cost_per_launch", ignorenulls=True).over(earlier))
    before = F.col("previous_cost").cast("double")
    return priced.withColumn("change_pct", F.when(before != 0, (F.col("cost_per_launch") - before) / before * 100))


def failure_causes(raw: DataFrame) -> DataFrame:
    """Failed launches per rocket and reported cause; launches without a cause count under null."""
    v = F.col("payload")
    used = ("launch_date_utc", "is_success", "is_upcoming", "rocket_id")
    typed = [silver.typed(v, f, "silver.launches") for f in silver.LAUNCH_FIELDS if f.name in used]
    reasons = F.transform(F.try_variant_get(v, "$.failures", "array<variant>"),
                          lambda e: F.when(J.is_json_string(J.field_variant(e, "reason")), J.field(e, "reason")))
    failed = raw.select(*typed, F.array_distinct(F.array_compact(reasons)).alias("causes")).where("not is_upcoming and not is_success")
    # Each launch also adds one row to its rocket's total, so the launches are read once.
    causes = F.when(F.size("causes") > 0, F.col("causes")).otherwise(F.array(F.lit(None).cast("string")))
    entries = F.concat(F.transform(causes, lambda c: F.struct(c.alias("cause"), F.lit(False).alias("total"))),
                       F.array(F.struct(F.lit(None).cast("string").alias("cause"), F.lit(True).alias("total"))))
    counts = (failed.select(F.coalesce("rocket_id", F.lit("")).alias("rocket_id"), "launch_date_utc", F.inline(entries))
              .groupBy("rocket_id", "cause", "total").agg(F.count(F.lit(1)).alias("launches"), F.min("launch_date_utc").alias("first_at"),
                                                          F.max("launch_date_utc").alias("last_at")))
    totals = counts.where("total").select("rocket_id", F.col("launches").alias("all_failed"))
    return counts.where("not total").join(totals, "rocket_id").select(
        "rocket_id", "cause", "launches", (F.col("launches") / F.col("all_failed") * 100).alias("share_pct"), "first_at", "last_at")


def _counted(state: DataFrame, name: str) -> DataFrame:
    v = F.col("payload")
    rows = state.select("id", F.year(_lenient(J.field(v, "date_utc"), C.TIMESTAMP)).alias("year"),
                        _lenient(J.field(v, "upcoming"), C.BOOLEAN).alias("upcoming"),
                        F.struct(_lenient(J.field(v, "success"), C.BOOLEAN).alias("success")).alias(name))
    return rows.where("not upcoming and year is not null").select("id", "year", name)


def yearly_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Completed launches per year in two states of the raw table, and the launches that explain the difference."""
    both = _counted(before, "old").join(_counted(after, "new"), ["id", "year"], "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.groupBy("year").agg(
        F.count_if(old).alias("launches_before"), F.count_if(new).alias("launches_after"),
        F.count_if("old.success").alias("successes_before"), F.count_if("new.success").alias("successes_after"),
        F.count_if(new & ~old).alias("added"), F.count_if(old & ~new).alias("removed"),
        F.count_if(old & new & ~F.col("old.success").eqNullSafe(F.col("new.success"))).alias("outcome_changed"))
