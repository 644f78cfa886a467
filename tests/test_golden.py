"""A hand-made feed with hand-derived summaries, and the failure paths of the daily job.

All records below are made up for the test: three rockets, three launchpads and eleven launches
in two loads, chosen so that each row pins one rule (time zones, NULL outcomes, orphans, NULL and
empty keys, last element wins, quoted scalars, missing ``upcoming``).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.functions import rates as R

ROCKETS = [
    {"id": "r1", "name": "Sparrow", "country": "Atlantis", "cost_per_launch": 7000000, "first_flight": "2019-03-24",
     "active": False, "success_rate_pct": 40},
    {"id": "r2", "name": "Heron", "country": "Lemuria", "cost_per_launch": 50000000, "first_flight": "2020-06-04",
     "active": True, "success_rate_pct": 98, "stages": [{"n": 1}, {"n": 2}]},
    {"id": "r3", "name": "Condor", "country": "Lemuria", "cost_per_launch": None, "active": False},
]
PADS = [
    {"id": "p1", "name": "North", "full_name": "North Pad", "locality": "Alder", "region": "Coast",
     "latitude": 28.1234567, "longitude": -80.654321, "status": "active"},
    {"id": "p2", "name": "South", "full_name": "South Pad", "locality": "Birch", "region": "Coast", "latitude": 9.5,
     "longitude": 167.25, "status": "retired"},
    {"id": "p3", "name": "West", "full_name": "West Pad", "locality": "Cedar", "region": "Desert", "latitude": None,
     "status": "planned"},
]


def _launch(i, n, date, success, upcoming, rocket, pad, **extra):
    rec = {"id": f"l{i}", "name": n, "flight_number": i, "date_utc": date, "success": success, "rocket": rocket,
           "launchpad": pad}
    if upcoming is not ...:
        rec["upcoming"] = upcoming
    rec.update(extra)
    return rec


FIRST = [
    _launch(1, "One", "2019-03-24T22:30:00.000Z", False, False, "r1", "p1", details='valve "B" stuck'),
    _launch(2, "Two", "2019-09-28T23:15:00.000Z", True, False, "r1", "p1", details=None),
    _launch(3, "Three", "2020-06-04T18:45:00.000Z", True, False, "r2", "p2"),
    _launch(4, "Four", "2020-12-31T23:30:00-05:00", True, False, "r2", "p2"),
    _launch(5, "Five", "2021-03-01T00:00:00.000Z", None, False, "r2", "p2"),
    _launch(6, "Six", "2021-05-01T00:00:00.000Z", True, False, "r9", "p9"),
    _launch(7, "Seven", "2021-07-01T00:00:00.000Z", False, False, "r2", None),
    _launch(8, "Eight", "2022-01-15T00:00:00.000Z", None, True, "r2", "p1", details="planned"),
    _launch(9, "Nine", "2022-02-01T00:00:00.000Z", True, ..., "r2", "p1"),
]
SECOND = [
    _launch(8, "Eight", "2022-01-15T00:00:00.000Z", False, False, "r2", "p1"),
    _launch(8, "Eight", "2022-01-15T00:00:00.000Z", True, False, "r2", "p1"),
    {"id": "l10", "name": "Ten", "flight_number": "10", "date_utc": "2022-03-01T00:00:00.000Z", "success": "true",
     "upcoming": False, "rocket": "r2", "launchpad": ""},
    _launch(11, "Eleven", "2023-01-01T00:00:00.000Z", None, True, "r3", "p3"),
]

YEARS = [(2019, 2, 1, 1, 50.0), (2020, 1, 1, 0, 100.0), (2021, 4, 2, 1, 50.0), (2022, 2, 2, 0, 100.0)]
T = dt.datetime
BY_ROCKET = [
    ("r1", "Sparrow", 2, 1, 1, 50.0, T(2019, 3, 24, 22, 30), T(2019, 9, 28, 23, 15)),
    ("r2", "Heron", 6, 4, 1, 66.67, T(2020, 6, 4, 18, 45), T(2022, 3, 1)),
    ("r9", "", 1, 1, 0, 100.0, T(2021, 5, 1), T(2021, 5, 1)),
]
BY_PAD = [
    ("", "", "", 2, 1, 50.0, T(2021, 7, 1), T(2022, 3, 1)),
    ("p1", "North", "Coast", 3, 2, 66.67, T(2019, 3, 24, 22, 30), T(2022, 1, 15)),
    ("p2", "South", "Coast", 3, 2, 66.67, T(2020, 6, 4, 18, 45), T(2021, 3, 1)),
    ("p9", "", "", 1, 1, 100.0, T(2021, 5, 1), T(2021, 5, 1)),
]


def write_feed(launch_loads: list[list[dict]], rockets=ROCKETS, pads=PADS) -> str:
    """Write the five feed tables for the given loads; load k is run ``run-k`` on day k."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = {"launch_records": [], "rocket_records": [], "launchpad_records": []}
    log, runs, fid = [], [], 0
    for k, launches in enumerate(launch_loads, 1):
        at = pd.Timestamp(f"2024-01-0{k}T06:00:00", tz="UTC")
        run = f"run-{k}"
        runs.append((run, "manual", at, at, at, "success"))
        pages = [("launches", "launch_records", launches)]
        if k == 1:
            pages += [("rockets", "rocket_records", rockets), ("launchpads", "launchpad_records", pads)]
        for endpoint, table, items in pages:
            fid += 1
            ts = at + pd.Timedelta(seconds=fid)
            log.append((fid, run, endpoint, 1, ts, 200, None))
            recs[table] += [(fid, p, ts, json.dumps(r)) for p, r in enumerate(items)]
    for table, rows in recs.items():
        pd.DataFrame(rows, columns=["fetch_id", "pos", "fetched_at", "record"]).astype(
            {"fetch_id": "int64", "pos": "int32"}).to_parquet(os.path.join(folder, f"{table}.parquet"), index=False, coerce_timestamps="us")
    pd.DataFrame(log, columns=["fetch_id", "run_id", "endpoint", "page", "fetched_at", "http_status", "error"]).astype(
        {"page": "int32", "http_status": "Int32"}).to_parquet(os.path.join(folder, "fetch_log.parquet"), index=False, coerce_timestamps="us")
    pd.DataFrame(runs, columns=["run_id", "run_type", "logical_date", "started_at", "ended_at", "state"]).to_parquet(
        os.path.join(folder, "load_runs.parquet"), index=False, coerce_timestamps="us")
    return folder


@pytest.fixture(scope="module")
def golden():
    return write_feed([FIRST, SECOND])


def test_rounding_ties_to_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(1, 32), (23, 4000), (176, 179)], "k long, n long")
    got = [r[0] for r in df.select(R.percent(F.col("k"), F.col("n"))).collect()]
    assert got == [3.12, 0.57, 98.32]
