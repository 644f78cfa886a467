"""Report jobs over the typed launch data. Each returns a lazy DataFrame built from one feed folder.

Reports read the summaries as computed from the same feed (not the published copies), so they
need no stored state and Catalyst can prune every column they do not use. Reports that need only
launch-side columns read the typed launches instead of the enriched table: the enrichment joins are
left joins that keep every launch and its launch-side values, so the result is the same, and the
rocket and launchpad pipelines (which Catalyst would not remove) are not run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import gold, insights
from skyledger.plans.inputs import Feed


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All launches, completed launches and the first year with a completed launch."""
    return insights.headline_totals(Feed(spark, folder).silver_launches)


def peak_year(spark: SparkSession, folder: str) -> DataFrame:
    """The year with the most completed launches; the earliest wins a tie."""
    return insights.peak_year(gold.launches_by_year(Feed(spark, folder).silver_launches))


def success_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Success rate per era of consecutive years from summed yearly counts."""
    return insights.success_by_era(spark, gold.launches_by_year(Feed(spark, folder).silver_launches))


def rocket_cost_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Stated cost of completed launches per successful launch, per rocket."""
    return insights.rocket_cost_efficiency(Feed(spark, folder).enriched)


def launchpad_reliability_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Launchpads ranked by success rate within their region."""
    return insights.launchpad_reliability_rank(gold.launchpad_summary(Feed(spark, folder).enriched))


def gold_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-checks of the three summaries against each other and the enriched launches."""
    e = Feed(spark, folder).enriched
    return insights.gold_consistency_audit(e, gold.launches_by_year(e), gold.launches_by_rocket(e),
                                           gold.launchpad_summary(e))


def year_rocket_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Completed launches and successes by year and rocket, with yearly subtotals and a grand total."""
    return insights.year_rocket_rollup(Feed(spark, folder).silver_launches)


def monthly_launch_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Completed launches and successes per month with a running total."""
    return insights.monthly_launch_cadence(Feed(spark, folder).silver_launches)


def rocket_success_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and current run of consecutive successes per rocket."""
    return insights.rocket_success_streaks(Feed(spark, folder).enriched)


def launchpad_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between consecutive completed launches from the same launchpad."""
    return insights.launchpad_turnaround(Feed(spark, folder).silver_launches)


def rolling_rocket_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each completed launch with its rocket's success rate over the previous ten launches."""
    return insights.rolling_rocket_success_rate(Feed(spark, folder).silver_launches)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change in completed launches and success rate against the previous year."""
    return insights.year_over_year_change(gold.launches_by_year(Feed(spark, folder).silver_launches))


def region_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Completed launches and successes per launch region and year."""
    return insights.region_year_counts(Feed(spark, folder).enriched)


def launches_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Completed launches and success rate by the rocket's country."""
    feed = Feed(spark, folder)
    return insights.launches_per_country(feed.silver_launches, feed.silver_rockets)


def rocket_first_success(spark: SparkSession, folder: str) -> DataFrame:
    """Completed attempts each rocket needed before its first success."""
    return insights.rocket_first_success(Feed(spark, folder).silver_launches)


def cost_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total stated cost of completed launches per year."""
    return insights.cost_by_year(Feed(spark, folder).enriched)


def launchpad_rocket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which rockets fly from which launchpads, with counts and success per pair."""
    return insights.launchpad_rocket_pairs(Feed(spark, folder).silver_launches)


def upcoming_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Upcoming launches with rocket and launchpad names, in launch order."""
    return insights.upcoming_schedule(Feed(spark, folder).enriched)


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Launches whose rocket or launchpad reference matches no known rocket or launchpad."""
    feed = Feed(spark, folder)
    return insights.orphan_reference_report(feed.silver_launches, feed.silver_rockets, feed.silver_launchpads)


def silver_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and distinct counts for every column of the four typed tables."""
    feed = Feed(spark, folder)
    return insights.null_profile({
        "silver.launches": feed.silver_launches, "silver.rockets": feed.silver_rockets,
        "silver.launchpads": feed.silver_launchpads, "silver.launches_enriched": feed.enriched,
    })


def rocket_stated_vs_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Each rocket's stated success rate next to the rate observed in its completed launches."""
    feed = Feed(spark, folder)
    return insights.rocket_stated_vs_observed(feed.silver_rockets, gold.launches_by_rocket(feed.enriched))


def first_flight_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Rockets whose stated first flight disagrees with their earliest completed launch."""
    feed = Feed(spark, folder)
    return insights.first_flight_consistency(feed.silver_rockets, feed.silver_launches)


def active_rockets_without_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Rockets marked active that have no completed launch."""
    feed = Feed(spark, folder)
    return insights.active_rockets_without_launches(feed.silver_rockets, feed.silver_launches)
