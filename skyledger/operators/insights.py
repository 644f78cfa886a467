"""Analyses over the typed and summary tables: totals, eras, ranks, streaks, cadence and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import rates as R
from skyledger.operators import sequence

# Inclusive eras of consecutive launch years used by the era report.
ERAS = (
    ("1998-2004", 1998, 2004),
    ("2005-2009", 2005, 2009),
    ("2010-2014", 2010, 2014),
    ("2015-2019", 2015, 2019),
    ("2020-2024", 2020, 2024),
    ("2025-2029", 2025, 2029),
)


def completed(df: DataFrame) -> DataFrame:
    return df.where(R.completed())


def headline_totals(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.count(F.lit(1)).alias("all_launches"),
        F.count_if(R.completed()).alias("completed_launches"),
        F.min(F.when(R.completed(), R.utc_year())).alias("first_launch_year"),
    )


def peak_year(by_year: DataFrame) -> DataFrame:
    """The year with most completed launches, earliest on a tie (a top-1 report)."""
    return by_year.orderBy(F.desc("total_launches"), F.asc("year")).limit(1).select(
        "year", "total_launches", "success_rate_pct")


def success_by_era(spark: SparkSession, by_year: DataFrame, eras=ERAS) -> DataFrame:
    """Success rate per era from summed counts, never an average of yearly rates.

    The eras are expanded into one row per year they cover (a few dozen rows, broadcast), so
    years meet their era through an equi-join rather than a range condition.
    """
    era = spark.createDataFrame(list(eras), "era string, first_year int, last_year int")
    years = era.select("*", F.explode(F.sequence("first_year", "last_year")).alias("year"))
    joined = by_year.join(F.broadcast(years), "year")
    summed = joined.groupBy("era", "first_year", "last_year").agg(
        F.sum("total_launches").alias("total_launches"),
        F.sum("successful_launches").alias("successful_launches"),
        F.sum("failed_launches").alias("failed_launches"),
    )
    return summed.withColumn("success_rate_pct", R.percent(F.col("successful_launches"), F.col("total_launches")))


def rocket_cost_efficiency(enriched: DataFrame) -> DataFrame:
    keys = [R.or_empty("rocket_id").alias("rocket_id"), R.or_empty("rocket_name").alias("rocket_name")]
    g = completed(enriched).groupBy(*keys).agg(
        F.sum(F.col("cost_per_launch").cast("bigint")).alias("total_cost"),
        R.successes().alias("successful_launches"),
    )
    per = F.when(F.col("successful_launches") > 0, F.col("total_cost").cast("double") / F.col("successful_launches"))
    return g.withColumn("cost_per_success", per)


def launchpad_reliability_rank(summary: DataFrame) -> DataFrame:
    """Rank pads by success rate within their region; ties share a rank and the next rank skips.

    Ranks come from the number of pads per region and distinct rate. Rates have two decimals, so a region has at most
    10,001 of them, however many pads it has.
    """
    rates = summary.groupBy("region", "success_rate_pct").agg(F.count(F.lit(1)).alias("pads"))
    better = Window.partitionBy("region").orderBy(F.desc("success_rate_pct")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rates.select("region", "success_rate_pct", (F.coalesce(F.sum("pads").over(better), F.lit(0)) + 1).cast("int").alias("rank_in_region"))
    return summary.join(ranks, ["region", "success_rate_pct"]).select(
        "region", "launchpad_id", "launchpad_name", "total_launches", "success_rate_pct", "rank_in_region")


def gold_consistency_audit(enriched: DataFrame, by_year: DataFrame, by_rocket: DataFrame,
                           by_pad: DataFrame) -> DataFrame:
    """Four cross-checks of the summaries against each other and the enriched launches."""
    def tagged(df, tag, failed):
        over = (F.col("successful_launches") + (F.col("failed_launches") if failed else F.lit(0))) > F.col("total_launches")
        return df.select(F.lit(tag).alias("src"), F.col("total_launches").cast("bigint").alias("n"),
                         F.when(over, 1).otherwise(0).alias("bad"))
    parts = [tagged(by_year, "year", True), tagged(by_rocket, "rocket", True), tagged(by_pad, "pad", False),
             completed(enriched).select(F.lit("enriched").alias("src"), F.lit(1).cast("bigint").alias("n"),
                                        F.lit(0).alias("bad"))]
    s = reduce(DataFrame.unionByName, parts).agg(
        *[F.coalesce(F.sum(F.when(F.col("src") == t, F.col("n"))), F.lit(0)).alias(t)
          for t in ("year", "rocket", "pad", "enriched")],
        F.sum("bad").cast("bigint").alias("outcomes"),
    )
    checks = s.select(F.expr(
        "stack(4, 'totals_by_rocket', abs(rocket - year), 'totals_by_pad', abs(pad - year), "
        "'totals_vs_enriched', abs(year - enriched), 'outcomes_within_total', outcomes) AS (check_name, violations)"))
    return checks.select("check_name", F.col("violations").cast("bigint").alias("violations"),
                         (F.col("violations") == 0).alias("passed"))


def year_rocket_rollup(enriched: DataFrame) -> DataFrame:
    """Counts by (year, rocket), per-year subtotals and a grand total in one rollup."""
    g = completed(enriched).rollup(R.utc_year().alias("year"), R.or_empty("rocket_id").alias("rocket_id")).agg(
        F.count(F.lit(1)).alias("total_launches"), R.successes().alias("successful_launches"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return g.select(level.alias("level"), "year", "rocket_id", "total_launches", "successful_launches")


def monthly_launch_cadence(enriched: DataFrame) -> DataFrame:
    """Launches and successes per month with a running total.

    The running total is a window over the monthly table, which has one row per calendar month
    and so stays small however many launches there are.
    """
    m = completed(enriched).groupBy(R.utc_month("launch_date_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("launches"), R.successes().alias("successes"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("cumulative_launches", F.sum("launches").over(w))


def year_over_year_change(by_year: DataFrame) -> DataFrame:
    prev = by_year.select((F.col("year") + 1).alias("year"), F.col("total_launches").alias("_pt"),
                          F.col("success_rate_pct").alias("_pr"))
    j = by_year.join(prev, "year", "left")
    return j.select("year", "total_launches", (F.col("total_launches") - F.col("_pt")).alias("delta_launches"),
                    (F.col("success_rate_pct") - F.col("_pr")).cast("double").alias("delta_rate_pct"))


def region_year_counts(enriched: DataFrame) -> DataFrame:
    return completed(enriched).groupBy(R.or_empty("region").alias("region"), R.utc_year().alias("year")).agg(
        F.count(F.lit(1)).alias("launches"), R.successes().alias("successes"))


def launches_per_country(launches: DataFrame, rockets: DataFrame) -> DataFrame:
    j = completed(launches).join(rockets.select("rocket_id", "country"), "rocket_id", "left")
    g = j.groupBy("country").agg(F.count(F.lit(1)).alias("launches"), R.successes().alias("successes"))
    return g.withColumn("success_rate_pct", R.percent(F.col("successes"), F.col("launches")))


def cost_by_year(enriched: DataFrame) -> DataFrame:
    return completed(enriched).groupBy(R.utc_year().alias("year")).agg(
        F.count(F.lit(1)).alias("launches"), F.count("cost_per_launch").alias("launches_with_cost"),
        F.sum(F.col("cost_per_launch").cast("bigint")).alias("total_cost"))


def _linked(launches: DataFrame) -> DataFrame:
    return launches.where(R.present("rocket_id") & R.present("launchpad_id"))


def launchpad_rocket_pairs(launches: DataFrame) -> DataFrame:
    return _linked(completed(launches)).groupBy("launchpad_id", "rocket_id").agg(
        F.count(F.lit(1)).alias("launches"), R.successes().alias("successes"),
        F.min("launch_date_utc").alias("first_launch_at"), F.max("launch_date_utc").alias("last_launch_at"))


def upcoming_schedule(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_upcoming") == F.lit(True)).select(
        "launch_id", "mission_name", "launch_date_utc", "rocket_name", "launchpad_name"
    ).orderBy("launch_date_utc", "launch_id")


def orphan_reference_report(launches: DataFrame, rockets: DataFrame, launchpads: DataFrame) -> DataFrame:
    """Launches whose rocket or launchpad id matches no known one; '' is an orphan, NULL is not."""
    r = launches.where(F.col("rocket_id").isNotNull()).join(rockets.select("rocket_id"), "rocket_id", "left_anti")
    p = launches.where(F.col("launchpad_id").isNotNull()).join(launchpads.select("launchpad_id"), "launchpad_id",
                                                                "left_anti")
    return r.select("launch_id", F.lit("rocket").alias("kind"), F.col("rocket_id").alias("missing_id"),
                    "is_upcoming").unionByName(
        p.select("launch_id", F.lit("launchpad").alias("kind"), F.col("launchpad_id").alias("missing_id"),
                 "is_upcoming"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and distinct non-NULL counts for every column of every table, one pass per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
                     *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _n{i}, _d{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(f"'{name}' AS table_name", "_rows AS row_count",
                                    f"stack({len(cols)}, {stack}) AS (column_name, null_count, distinct_count)"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"))


def rocket_stated_vs_observed(rockets: DataFrame, by_rocket: DataFrame) -> DataFrame:
    obs = by_rocket.select("rocket_id", F.col("success_rate_pct").alias("observed_pct"), "total_launches")
    j = rockets.join(obs, "rocket_id", "left")
    return j.select("rocket_id", "rocket_name", F.col("success_rate_pct").alias("stated_pct"), "observed_pct",
                    F.coalesce("total_launches", F.lit(0)).cast("bigint").alias("total_launches"),
                    (F.col("observed_pct") - F.col("success_rate_pct").cast("double")).alias("gap_pct"))


def first_flight_consistency(rockets: DataFrame, launches: DataFrame) -> DataFrame:
    first = completed(launches).groupBy("rocket_id").agg(
        F.to_date(F.min("launch_date_utc")).alias("first_launch_date"))
    j = rockets.select("rocket_id", "first_flight_date").join(first, "rocket_id", "inner")
    j = j.where(F.col("first_flight_date").isNotNull() & F.col("first_launch_date").isNotNull()
                & (F.col("first_flight_date") != F.col("first_launch_date")))
    return j.select("rocket_id", "first_flight_date", "first_launch_date",
                    F.datediff("first_launch_date", "first_flight_date").cast("int").alias("days_apart"))


def active_rockets_without_launches(rockets: DataFrame, launches: DataFrame) -> DataFrame:
    done = completed(launches).select("rocket_id")
    active = rockets.where(F.col("is_active") == F.lit(True)).join(done, "rocket_id", "left_anti")
    upcoming = launches.where(F.col("is_upcoming") == F.lit(True)).groupBy("rocket_id").agg(
        F.count(F.lit(1)).alias("n_upcoming"))
    return active.join(upcoming, "rocket_id", "left").select(
        "rocket_id", "rocket_name", F.coalesce("n_upcoming", F.lit(0)).cast("bigint").alias("n_upcoming"))


# -- ordered per-rocket and per-launchpad analyses (hot keys: see skyledger.operators.sequence) ----------

_ORDER = ["launch_date_utc", "launch_id"]


def _day():
    return F.to_date("launch_date_utc")


def rocket_success_streaks(enriched: DataFrame) -> DataFrame:
    """Longest and current run of successes per rocket, as aggregations over sequence numbers.

    ``breaks`` counts the non-successes before each launch; successes sharing a ``breaks`` value
    form one run, so run lengths are a grouped count instead of a scan over each rocket.
    """
    base = completed(enriched).select(R.or_empty("rocket_id").alias("rocket_id"), *_ORDER, "is_success")
    ok = F.col("is_success") == F.lit(True)
    numbered = sequence.number(base, "rocket_id", _ORDER, _day(),
                               {"breaks": F.when(ok, 0).otherwise(1)})
    runs = numbered.where(ok).groupBy("rocket_id", "breaks").agg(F.count(F.lit(1)).alias("run"))
    longest = runs.groupBy("rocket_id").agg(F.max("run").alias("longest_streak"))
    per = numbered.groupBy("rocket_id").agg(
        F.count(F.lit(1)).alias("completed"),
        F.max(F.when(~ok | F.col("is_success").isNull(), F.col("seq"))).alias("_last_break"))
    current = F.col("completed") - F.coalesce(F.col("_last_break"), F.lit(-1)) - 1
    return per.join(longest, "rocket_id", "left").select(
        "rocket_id", "completed", F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak"),
        current.cast("int").alias("current_streak"))


def rolling_rocket_success_rate(launches: DataFrame, window: int = 10) -> DataFrame:
    """Each completed launch with its rocket's success rate over the previous ``window`` launches.

    Running success counts come from :func:`sequence.number`; the count ``window`` launches back
    is fetched with an equi-join on ``(rocket_id, seq)``.
    """
    base = completed(launches).select("rocket_id", *_ORDER, "is_success")
    numbered = sequence.number(base, "rocket_id", _ORDER, _day(),
                               {"wins": F.when(F.col("is_success") == F.lit(True), 1).otherwise(0)})
    j = sequence.previous(numbered, "rocket_id", ["wins"], back=window, suffix="_back")
    prior = F.least(F.col("seq"), F.lit(window))
    wins = F.col("wins") - F.coalesce(F.col("wins_back"), F.lit(0))
    rate = F.when(prior > 0, wins.cast("double") / prior * F.lit(100.0))
    return j.select("launch_id", "rocket_id", prior.cast("int").alias("prior_launches"),
                    rate.alias("prior_success_rate_pct"))


def rocket_first_success(launches: DataFrame) -> DataFrame:
    """Completed attempts before each rocket's first success, by aggregation over sequence numbers."""
    base = completed(launches).select("rocket_id", *_ORDER, "is_success")
    numbered = sequence.number(base, "rocket_id", _ORDER, _day())
    ok = F.col("is_success") == F.lit(True)
    g = numbered.groupBy("rocket_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(ok, F.col("seq"))).alias("_first"),
        F.min_by(F.col("launch_date_utc"), F.when(ok, F.col("seq"))).alias("_at"))
    return g.select("rocket_id", F.coalesce("_first", "_n").cast("bigint").alias("attempts_before_success"),
                    F.when(F.col("_first").isNotNull(), F.col("_at")).alias("first_success_at"))


def launchpad_turnaround(launches: DataFrame) -> DataFrame:
    """Gaps in days between consecutive completed launches per launchpad, and their statistics.

    Consecutive launches meet by an equi-join on sequence numbers. The exact median is a rank
    selection: gaps are numbered by value within their pad (bucketed by minute, so a busy pad
    spreads over many groups) and the one or two middle ranks are joined back, so no pad's gaps
    are ever gathered into one buffer.
    """
    base = _pads(completed(launches)).select("launchpad_id", *_ORDER)
    numbered = sequence.number(base, "launchpad_id", _ORDER, _day())
    j = sequence.previous(numbered, "launchpad_id", ["launch_date_utc"]).where(
        F.col("launch_date_utc_prev").isNotNull())
    gap = (F.unix_micros("launch_date_utc") - F.unix_micros("launch_date_utc_prev")).cast("double") / F.lit(86400e6)
    gaps = j.select("launchpad_id", "launch_id", gap.alias("gap"))
    stats = gaps.groupBy("launchpad_id").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.min("gap").alias("min_gap_days"), F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"))
    ranked = sequence.number(gaps, "launchpad_id", ["gap", "launch_id"], F.floor(F.col("gap") * F.lit(1440.0)))
    middle = ranked.join(stats.select("launchpad_id", "n_gaps"), "launchpad_id").where(
        (F.col("seq") == F.floor((F.col("n_gaps") - 1) / 2)) | (F.col("seq") == F.ceil((F.col("n_gaps") - 1) / 2)))
    median = middle.groupBy("launchpad_id").agg(F.avg("gap").alias("median_gap_days"))
    return stats.join(median, "launchpad_id").select(
        "launchpad_id", "n_gaps", "min_gap_days", "median_gap_days", "mean_gap_days", "max_gap_days")


def _pads(df: DataFrame) -> DataFrame:
    return df.where(F.col("launchpad_id").isNotNull() & (F.col("launchpad_id") != ""))
