"""Approximate reports, a fitted shrinkage model, a monthly forecast and name collisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import json as J
from skyledger.functions import rates as R
from skyledger.functions.text import normalized_name
from skyledger.operators.acceptance import distinct_elements


def approx_distinct_launches_by_month(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct launch ids per fetch month, next to the exact row count.

    ``rsd`` 0.01 keeps the relative standard error near 1%, well inside a 5% tolerance, with
    sketches of a few kilobytes merged map-side.
    """
    month = F.trunc(F.to_date("fetched_at"), "month").alias("month")
    return distinct_elements(accepted.select("fetch_id", "pos", "fetched_at", "id")).groupBy(month).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_launches_est"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_latency_quantiles(latency: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per rocket: exact count and approximate 50th, 90th and 99th percentile of reporting latency."""
    q = F.percentile_approx("latency_hours", [0.5, 0.9, 0.99], accuracy)
    g = latency.groupBy("rocket_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("rocket_id", "n", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                    F.col("_q")[2].alias("p99_hours"))


def top_rockets_by_records(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rocket ids referenced by the most accepted launch elements (a top-k report).

    Counting is a grouped aggregate that combines map-side, so the hot rocket id costs one
    partial count per task; only the ``k`` largest counts reach the driver-side top-k step.
    """
    v = F.col("payload")
    refs = accepted.select("fetch_id", "pos", J.string_field(v, "rocket").alias("rocket_id")).where("rocket_id is not null")
    counts = distinct_elements(refs).groupBy("rocket_id").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    top = counts.orderBy(F.desc("est_rows"), F.asc("rocket_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("est_rows"), F.asc("rocket_id"))).cast("int")
                      .alias("rank"), "rocket_id", "est_rows")


def mission_name_collisions(launches: DataFrame) -> DataFrame:
    named = launches.where(F.col("mission_name").isNotNull()).select(
        "launch_id", "mission_name", normalized_name("mission_name").alias("normalized_name"))
    g = named.groupBy("normalized_name").agg(
        F.count_distinct("launch_id").alias("n_launches"), F.count_distinct("mission_name").alias("n_spellings"))
    return g.where(F.col("n_launches") >= 2)


# -- beta-binomial shrinkage ---------------------------------------------------------------------


def _count_table(groups: DataFrame) -> DataFrame:
    """Sufficient statistics of the beta-binomial likelihood over groups ``(n, s)``.

    log B(s+a, n-s+b) - log B(a, b) = sum_{i<s} log(a+i) + sum_{j<n-s} log(b+j) - sum_{k<n} log(a+b+k),
    so the total over groups needs only, for each offset i, how many groups have s > i (``ca``),
    n - s > i (``cb``) and n > i (``cab``). The table has one row per offset up to the largest n.
    """
    g = groups.withColumn("f", F.col("n") - F.col("s"))

    def offsets(bound, name):
        return g.where(F.col(bound) > 0).select(F.explode(F.sequence(F.lit(0), F.col(bound) - 1)).alias("i")) \
            .groupBy("i").agg(F.count(F.lit(1)).alias(name))
    t = offsets("n", "cab").join(offsets("s", "ca"), "i", "left").join(offsets("f", "cb"), "i", "left")
    return t.select(F.col("i").cast("double").alias("i"), *[F.coalesce(c, F.lit(0)).cast("double").alias(c)
                                                             for c in ("ca", "cb", "cab")])


_STEPS = tuple(0.5 ** k for k in range(12))


def _clip(x: float, limit: float = 3.0) -> float:
    """Bound a step in log space, so one iteration changes a parameter by at most e**3."""
    return max(min(x, limit), -limit)


def _evaluate(table: DataFrame, points: list[tuple[float, float]]) -> list[tuple[float, ...]]:
    """Log-likelihood, gradient and Hessian in (a, b) at each point, in one pass over the count table."""
    # The points are data, not constants in the expressions, so all iterations share one compiled plan.
    tried = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(a).alias("a"), F.lit(b).alias("b")) for k, (a, b) in enumerate(points)))
    ca, cb, cab = (F.col(c) for c in ("ca", "cb", "cab"))
    xa, xb, xab = F.col("i") + F.col("a"), F.col("i") + F.col("b"), F.col("i") + F.col("a") + F.col("b")
    sums = (ca * F.log(xa) + cb * F.log(xb) - cab * F.log(xab), ca / xa - cab / xab, cb / xb - cab / xab,
            cab / (xab * xab) - ca / (xa * xa), cab / (xab * xab) - cb / (xb * xb), cab / (xab * xab))
    rows = table.select("*", F.inline(tried)).groupBy("k").agg(*(F.sum(x) for x in sums)).collect()
    found = {row[0]: tuple(float(x or 0.0) for x in row[1:]) for row in rows}
    return [found.get(k, (0.0,) * len(sums)) for k in range(len(points))]


def fit_beta_binomial(groups: DataFrame, max_iter: int = 200, cap: float = 1e9) -> tuple[float, float]:
    """Maximum-likelihood (alpha, beta) of a beta-binomial model over groups with ``n`` and ``s``.

    Newton steps in (log alpha, log beta) with a line search; every iteration is one aggregation
    over the count table that evaluates all candidate step lengths with their derivatives, and
    the table's size is bounded by the largest group, not by the number of launches. When the
    groups show no extra-binomial spread the likelihood keeps rising as alpha + beta grows with
    alpha / (alpha + beta) fixed; the search stops once alpha + beta passes ``cap``, which is
    that limit for every practical purpose (all rates pooled to the fleet rate).

    Raises when ``max_iter`` iterations don't reach a maximum.
    """
    table = _count_table(groups).cache()
    try:
        m = groups.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
        p = min(max((m.s or 0) / max(m.n or 1, 1), 1e-3), 1 - 1e-3)
        a, b = 2.0 * p, 2.0 * (1 - p)
        ll, ga, gb, haa, hbb, hab = _evaluate(table, [(a, b)])[0]
        for _ in range(max_iter):
            gu, gv = a * ga, b * gb
            huu, hvv, huv = a * a * haa + a * ga, b * b * hbb + b * gb, a * b * hab
            det = huu * hvv - huv * huv
            if huu < 0 and det > 0:
                du, dv = -(hvv * gu - huv * gv) / det, -(huu * gv - huv * gu) / det
            else:
                scale = abs(gu) + abs(gv) + 1e-300
                du, dv = gu / scale, gv / scale
            points = [(a * math.exp(_clip(t * du)), b * math.exp(_clip(t * dv))) for t in _STEPS]
            evaluated = _evaluate(table, points)
            chosen = next((k for k, e in enumerate(evaluated) if e[0] > ll), None)
            if chosen is None:
                break
            (na, nb), (nll, *grads) = points[chosen], evaluated[chosen]
            small = abs(nll - ll) <= 1e-13 * (1 + abs(ll)) and max(abs(na / a - 1), abs(nb / b - 1)) < 1e-10
            a, b, ll = na, nb, nll
            ga, gb, haa, hbb, hab = grads
            if small or a + b > cap:
                break
        else:
            raise RuntimeError(f"the beta-binomial fit did not converge in {max_iter} iterations")
        return a, b
    finally:
        table.unpersist()


def success_rate_shrinkage(by_rocket: DataFrame) -> DataFrame:
    """Per-rocket success rates shrunk toward the fleet with a fitted beta-binomial prior."""
    groups = by_rocket.select(
        "rocket_id", "rocket_name", (F.col("successful_launches") + F.col("failed_launches")).alias("n"),
        F.col("successful_launches").alias("s")).where(F.col("n") >= 1).checkpoint()
    a, b = fit_beta_binomial(groups)
    return groups.select(
        "rocket_id", "rocket_name", F.col("n").cast("bigint"), F.col("s").cast("bigint"),
        F.lit(a).alias("alpha"), F.lit(b).alias("beta"),
        ((F.col("s") + F.lit(a)) / (F.col("n") + F.lit(a + b)) * F.lit(100.0)).alias("shrunk_rate_pct"))


# -- monthly forecast ------------------------------------------------------------------------------


def monthly_completed(enriched: DataFrame) -> DataFrame:
    """Completed launches per calendar month, with empty months between the first and last as 0."""
    done = enriched.where(R.completed()).select(R.utc_month("launch_date_utc").alias("month"))
    counts = done.groupBy("month").agg(F.count(F.lit(1)).alias("launches"))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(counts, "month", "left").select("month", F.coalesce("launches", F.lit(0)).alias("launches"))


def forecast_months(history: DataFrame, horizon: int = 12, window: int = 12, damping: float = 0.8) -> DataFrame:
    """Damped level-and-trend forecast of the next ``horizon`` months of a monthly series.

    The level is the mean of the last ``window`` months and the trend the change from the
    ``window`` months before, per month, damped by ``damping`` for each step ahead, so the
    forecast follows recent cadence without extrapolating noise. The series has one row per
    calendar month, so both means are one small aggregation at any data volume.
    """
    last = history.agg(F.max("month")).first()[0]
    age = F.months_between(F.lit(last), F.col("month"))
    s = history.agg(
        F.avg(F.when(age < window, F.col("launches").cast("double"))).alias("level"),
        F.avg(F.when((age >= window) & (age < 2 * window), F.col("launches").cast("double"))).alias("before"),
    ).first()
    level = s.level or 0.0
    trend = (level - s.before) / window if s.before is not None else 0.0
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    future = history.sparkSession.range(1).select(steps)
    # Sum of damping ** i for i = 1..k: how much of the trend the k-th month ahead carries.
    carried = F.lit(damping) * (F.lit(1.0) - F.pow(F.lit(damping), F.col("k"))) / F.lit(1.0 - damping)
    value = F.greatest(F.lit(0.0), F.lit(level) + F.lit(trend) * carried)
    return future.select(F.add_months(F.lit(last), F.col("k").cast("int")).alias("month"),
                         F.lit(level).alias("level"), F.lit(trend).alias("trend"),
                         value.alias("forecast_launches")).orderBy("month")
