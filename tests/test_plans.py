"""Plan shape: no cross products, and launch-only reports never read the dimension feeds."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from skyledger.operators import bronze
from skyledger.plans import estimates, history, loads, raw, reports
from skyledger.plans.inputs import Feed


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LAZY = {
    **{n: getattr(reports, n) for n in (
        "headline_totals", "peak_year", "success_by_era", "rocket_cost_efficiency", "launchpad_reliability_rank",
        "gold_consistency_audit", "year_rocket_rollup", "monthly_launch_cadence", "rocket_success_streaks",
        "launchpad_turnaround", "rolling_rocket_success_rate", "year_over_year_change", "region_year_counts",
        "launches_per_country", "rocket_first_success", "cost_by_year", "launchpad_rocket_pairs", "upcoming_schedule",
        "orphan_reference_report", "silver_null_profile", "rocket_stated_vs_observed", "first_flight_consistency",
        "active_rockets_without_launches")},
    **{n: getattr(history, n) for n in (
        "change_feed", "launch_schedule_slips", "outcome_report_latency", "outcome_revisions",
        "upcoming_to_completed_by_month", "payload_key_drift", "rocket_version_history", "silver_cast_violations",
        "duplicate_delivery_report", "fetch_health_daily", "run_completeness", "run_stamp_audit",
        "feed_freshness")},
    "fetch_acceptance": raw.fetch_acceptance,
    "daily_run_replay": loads.daily_run_replay,
    "approx_distinct_launches_by_month": estimates.approx_distinct_launches_by_month,
    "approx_report_latency_quantiles": estimates.approx_report_latency_quantiles,
    "approx_top_rockets_by_records": estimates.approx_top_rockets_by_records,
    "mission_name_collisions": estimates.mission_name_collisions,
}


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_cross_products(spark, small, name):
    plan = _plan(LAZY[name](spark, small))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["headline_totals", "peak_year", "success_by_era", "year_rocket_rollup",
                                  "monthly_launch_cadence", "year_over_year_change"])
def test_launch_only_reports_skip_dimension_feeds(spark, small, name):
    files = LAZY[name](spark, small).inputFiles()
    assert files and all("/launch_records/" in f for f in files)


@pytest.mark.parametrize("name", ["headline_totals", "change_feed", "launch_schedule_slips", "rocket_version_history", "payload_key_drift"])
def test_texts_are_parsed_once_by_the_load(spark, small, name):
    assert "parse_json" not in _plan(LAZY[name](spark, small))


def _shuffled(df) -> list[str]:
    """The columns that each exchange of the plan moves."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", _plan(df))


def test_payloads_move_once_or_not_at_all(spark, odd):
    assert not [c for c in _shuffled(raw.fetch_acceptance(spark, odd)) if "payload" in c or "record" in c]
    feed = Feed(spark, odd)
    moved = _shuffled(bronze.stamp(feed.accepted("launches"), feed.log, F.current_timestamp()))
    assert len([c for c in moved if "payload" in c or "_latest" in c or "max_by" in c or "max#" in c or "buf" in c]) <= 2
