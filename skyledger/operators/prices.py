"""Rocket prices as they were when a launch flew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import casts as C
from skyledger.functions import json as J


def stated_prices(accepted: DataFrame, source_rank: int) -> DataFrame:
    """``rocket_id, at, price`` for each accepted rocket element that states a usable cost.

    ``price`` sorts by time, fetch, position and ``source_rank`` and ends with the cost.
    """
    raw = J.field(F.col("payload"), "cost_per_launch")
    cost = F.when(C.INTEGER.ok(raw), C.INTEGER.value(raw))
    price = F.struct("fetched_at", "fetch_id", "pos", F.lit(source_rank).alias("source"), cost.alias("cost"))
    return accepted.select(F.col("id").alias("rocket_id"), F.col("fetched_at").alias("at"), price.alias("price")).where("price.cost is not null")


def cost_at_launch(launches: DataFrame, prices: DataFrame) -> DataFrame:
    """Each completed launch with the latest price of its rocket that was stated at or before its date.

    Launches and prices meet by rocket and month, so a rocket with many launches spreads over its months. A launch
    before the first price of its month takes the last one of an earlier month, found in a table with one row per
    rocket and month.
    """
    done = launches.where("not is_upcoming").select("launch_id", "rocket_id", "launch_date_utc")
    dated = F.col("rocket_id").isNotNull() & F.col("launch_date_utc").isNotNull()
    flown = done.where(dated).select("rocket_id", F.col("launch_date_utc").alias("at"), "launch_id")
    events = flown.unionByName(prices, allowMissingColumns=True).withColumn("month", F.trunc(F.to_date("at"), "month"))
    months = events.groupBy("rocket_id", "month").agg(F.max("price").alias("last"))
    earlier = Window.partitionBy("rocket_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("rocket_id", "month", F.max("last").over(earlier).alias("carried"))
    # At equal times the price comes first, so it already holds for the launch.
    so_far = Window.partitionBy("rocket_id", "month").orderBy("at", F.col("launch_id").isNotNull()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    priced = events.withColumn("latest", F.max("price").over(so_far)).where("launch_id is not null").join(carried, ["rocket_id", "month"])
    price = F.coalesce("latest", "carried")
    found = priced.select("launch_id", "rocket_id", F.col("at").alias("launch_date_utc"), price["cost"].alias("cost_at_launch"), price["fetched_at"].alias("stated_at"))
    return found.unionByName(done.where(~dated), allowMissingColumns=True)
