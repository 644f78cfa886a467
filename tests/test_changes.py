"""Loads of saved responses, restated counts, prices and causes of failure, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from skyledger.operators import changes

RESPONSE = "fetch_id long, endpoint string, run_id string, fetched_at timestamp, http_status int, body string"


def _page(fetch_id, run_id, body, status=200, endpoint="launches"):
    return fetch_id, endpoint, run_id, dt.datetime(2024, 1, fetch_id), status, body


def _raw(spark, payloads):
    texts = spark.createDataFrame([(k, json.dumps(v)) for k, v in payloads.items()], "id string, payload string")
    return texts.withColumn("payload", F.parse_json("payload"))


def _launch(year, success, upcoming=False, **more):
    return {"date_utc": f"{year}-05-01T00:00:00Z", "success": success, "upcoming": upcoming, **more}


def test_restated_years(spark):
    old = _raw(spark, {"a": _launch(2020, True), "b": _launch(2020, None), "c": _launch(2020, True), "d": _launch(2021, None, True)})
    new = _raw(spark, {"a": _launch(2020, True), "b": _launch(2020, False), "c": _launch(2021, True), "d": _launch(2021, "maybe"),
                       "e": {**_launch(2021, True), "date_utc": "TBD"}})
    got = {tuple(r) for r in changes.yearly_restatement(old, new).collect()}
    assert got == {(2020, 3, 2, 2, 1, 0, 1, 1), (2021, 0, 2, 0, 1, 2, 0, 0)}


def test_failure_causes(spark):
    raw = _raw(spark, {
        "a": _launch(2020, False, rocket="r", failures=[{"reason": "leak"}, {"reason": "leak"}, {"reason": "fire"}, {"reason": 5}, "x", None]),
        "b": _launch(2021, False, rocket="r", failures=[]), "c": _launch(2022, False, failures="leak"), "d": _launch(2022, True, rocket="r")})
    got = {(r.rocket_id, r.cause): (r.launches, r.share_pct, r.first_at.year) for r in changes.failure_causes(raw).collect()}
    assert got == {("r", "leak"): (1, 50.0, 2020), ("r", "fire"): (1, 50.0, 2020), ("r", None): (1, 50.0, 2021), ("", None): (1, 100.0, 2022)}


def test_cost_trend(spark):
    costs = ["100", None, "150", "3000000000", "0", "7"]
    versions = spark.createDataFrame([("r", k + 1, None, None, c) for k, c in enumerate(costs)],
                                     "rocket_id string, version int, valid_from timestamp, valid_to timestamp, cost_per_launch string")
    got = [(r.cost_per_launch, r.previous_cost, r.change_pct) for r in changes.cost_trend(versions).orderBy("version").collect()]
    assert got == [(100, None, None), (None, 100, None), (150, 100, 50.0), (None, 150, None), (0, 150, -100.0), (7, 0, None)]
