"""Estimation jobs: sketches, a shrinkage model, graph clusters, a forecast and an outcome model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import rates as R
from skyledger.operators import estimates, gold, graph, history, model
from skyledger.plans.inputs import Feed


def approx_distinct_launches_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct launches the feed delivered per month."""
    return estimates.approx_distinct_launches_by_month(Feed(spark, folder).accepted("launches"))


def approx_report_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of outcome reporting latency per rocket."""
    feed = Feed(spark, folder)
    return estimates.approx_latency_quantiles(
        history.outcome_report_latency(feed.silver_launches, feed.accepted("launches")))


def approx_top_rockets_by_records(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rocket ids most referenced by the launch feed, to spot hot keys."""
    return estimates.top_rockets_by_records(Feed(spark, folder).accepted("launches"))


def mission_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Launches whose mission names match after Unicode, case and spacing normalisation."""
    return estimates.mission_name_collisions(Feed(spark, folder).silver_launches)


def success_rate_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Per-rocket success rates shrunk toward the fleet with a fitted beta-binomial prior."""
    return estimates.success_rate_shrinkage(gold.launches_by_rocket(Feed(spark, folder).enriched))


def rocket_pad_components(spark: SparkSession, folder: str) -> DataFrame:
    """Rockets and launchpads grouped into clusters connected by launches."""
    launches = Feed(spark, folder).silver_launches
    edges = launches.where(R.present("rocket_id") & R.present("launchpad_id")).select(
        F.concat(F.lit("r:"), "rocket_id").alias("src"), F.concat(F.lit("p:"), "launchpad_id").alias("dst")
    ).distinct()
    return graph.connected_components(edges)


def launch_count_forecast(spark: SparkSession, folder: str, horizon: int = 12) -> DataFrame:
    """Completed launches per month forecast for the next twelve months."""
    return estimates.forecast_months(estimates.monthly_completed(Feed(spark, folder).enriched), horizon)


def launch_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Success probability of every upcoming launch from a model of completed launches."""
    return model.score_upcoming(Feed(spark, folder).silver_launches)
