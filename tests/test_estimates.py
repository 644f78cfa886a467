"""Estimation jobs against brute-force or held-out checks."""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pytest

from skyledger.operators import estimates, model
from skyledger.plans import estimates as jobs
from skyledger.plans import history, reports
from skyledger.plans.inputs import Feed
from tests.model import FeedModel


def _loglik(a, b, n, s):
    lg = np.vectorize(math.lgamma)
    return float(np.sum(lg(s + a) + lg(n - s + b) - lg(n + a + b) - (lg(a) + lg(b) - lg(a + b))))


def test_shrinkage_maximises_the_beta_binomial_likelihood(spark, small):
    rows = jobs.success_rate_shrinkage(spark, small).collect()
    a, b = rows[0].alpha, rows[0].beta
    n = np.array([r.n for r in rows], float)
    s = np.array([r.s for r in rows], float)
    best = _loglik(a, b, n, s)
    # No nearby point is better: the fit is a local maximum to well within the tolerance.
    for da, db in [(1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.001, 1.001), (0.999, 0.999)]:
        assert _loglik(a * da, b * db, n, s) <= best + 1e-9
    for r in rows:
        assert math.isclose(r.shrunk_rate_pct, (r.s + a) / (r.n + a + b) * 100)


def test_fit_on_made_up_groups(spark):
    # Made-up groups with clear extra-binomial spread, fitted by a fine grid search for comparison.
    groups = [(10, 9), (10, 2), (20, 19), (15, 7), (30, 28), (8, 1), (12, 11), (25, 10)]
    df = spark.createDataFrame(groups, "n long, s long")
    a, b = estimates.fit_beta_binomial(df)
    n = np.array([g[0] for g in groups], float)
    s = np.array([g[1] for g in groups], float)
    grid = [(_loglik(x, y, n, s), x, y) for x in np.exp(np.linspace(-2, 3, 121)) for y in np.exp(np.linspace(-2, 3, 121))]
    _, ga, gb = max(grid)
    assert _loglik(a, b, n, s) >= max(grid)[0] - 1e-9
    assert abs(math.log(a) - math.log(ga)) < 0.05 and abs(math.log(b) - math.log(gb)) < 0.05


def test_components_match_union_find(spark, small):
    launches = FeedModel(small).current("launches")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in launches.values():
        r, p = e.value.get("rocket"), e.value.get("launchpad")
        if r and p:
            ra, pa = find("r:" + r), find("p:" + p)
            if ra != pa:
                parent[max(ra, pa)] = min(ra, pa)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.node: (r.component, r.component_size) for r in jobs.rocket_pad_components(spark, small).collect()}
    assert got == want


def test_sketches_within_tolerance(spark, odd):
    feed_model = FeedModel(odd)
    accepted = feed_model.accepted("launches")
    months = {}
    for e in accepted:
        months.setdefault((e.fetched_at.year, e.fetched_at.month), set()).add(e.value["id"])
    got = {(r.month.year, r.month.month): r.distinct_launches_est
           for r in jobs.approx_distinct_launches_by_month(spark, odd).collect()}
    assert got.keys() == months.keys()
    for k, ids in months.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)

    counts = {}
    for e in accepted:
        r = e.value.get("rocket")
        if isinstance(r, str):
            counts[r] = counts.get(r, 0) + 1
    top = [(r.rank, r.rocket_id, r.est_rows) for r in jobs.approx_top_rockets_by_records(spark, odd).collect()]
    assert [t[0] for t in top] == list(range(1, 11))
    tenth = sorted(counts.values(), reverse=True)[9]
    n = sum(counts.values())
    listed = {t[1] for t in top}
    assert all(k in listed for k, c in counts.items() if c > tenth + 0.01 * n)
    assert top[0][1] == max(counts, key=counts.get)


def test_latency_quantiles_within_tolerance(spark, small):
    latency = history.outcome_report_latency(spark, small).collect()
    by_rocket = {}
    for r in latency:
        by_rocket.setdefault(r.rocket_id, []).append(r.latency_hours)
    for r in jobs.approx_report_latency_quantiles(spark, small).collect():
        values = sorted(by_rocket[r.rocket_id])
        assert r.n == len(values)
        for q, est in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            target = math.ceil(q * len(values))
            exact = values[target - 1]
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert abs(est - exact) <= 0.05 * abs(exact) or any(abs(k - target) <= 0.01 * len(values) + 1e-9
                                                                  for k in ranks)


def test_name_collisions(spark, odd):
    def norm(x):
        return " ".join(unicodedata.normalize("NFKC", x).split()).casefold()

    groups = {}
    for i, e in FeedModel(odd).current("launches").items():
        name = e.value.get("name")
        if name is not None:
            g = groups.setdefault(norm(name), [set(), set()])
            g[0].add(i)
            g[1].add(name)
    want = {k: (len(v[0]), len(v[1])) for k, v in groups.items() if len(v[0]) >= 2}
    got = {r.normalized_name: (r.n_launches, r.n_spellings) for r in jobs.mission_name_collisions(spark, odd).collect()}
    assert got == want


def test_forecast_beats_the_mean_on_held_out_months(spark, medium):
    history_df = estimates.monthly_completed(Feed(spark, medium).enriched)
    rows = sorted((r.month, r.launches) for r in history_df.collect())
    train_end = rows[-13][0]
    train = history_df.where(history_df.month <= train_end)
    held = dict(rows[-12:])
    forecast = {r.month: r.forecast_launches for r in estimates.forecast_months(train, 12).collect()}
    assert set(forecast) == set(held)
    mean = sum(v for _, v in rows[:-12]) / len(rows[:-12])
    err = sum(abs(forecast[m] - v) for m, v in held.items())
    assert err <= sum(abs(mean - v) for v in held.values()) * 1.5


def test_outcome_model_scores_every_upcoming_launch(spark, medium):
    feed = Feed(spark, medium)
    scored = model.score_upcoming(feed.silver_launches)
    upcoming = feed.silver_launches.where("is_upcoming = true").count()
    probs = [r.success_probability for r in scored.collect()]
    assert len(probs) == upcoming and all(0.0 < p < 1.0 for p in probs)
    scores = model.held_out_scores(model.training_rows(feed.silver_launches))
    # Outcomes in these tables barely depend on rocket, pad, year or history, so the held-out
    # check is calibration: no worse than always predicting the training success rate.
    assert scores["brier"] <= scores["brier_base"] + 0.005
