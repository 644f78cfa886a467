"""From requested pages to raw tables, and what the stored tables allow.

Pages and records that are not read from the test tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.plans import history, raw
from skyledger.sources.store import TableStore
from tests.model import TABLES, FeedModel, reason, text

PAGES = "url string, endpoint string, run_id string, fetch_id long, fetched_at timestamp"


def _served(folder, name, body):
    with open(os.path.join(folder, name), "w") as f:
        f.write(body)
    return f"file://{folder}/{name}"


def test_an_update_leaves_other_buckets_alone(spark, scratch):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    store = TableStore(spark, scratch)
    first = spark.range(200).select(F.col("id").cast("string").alias("id"), F.lit(0).cast("long").alias("n"))
    before = set(store.update("t", first, lambda old: first, schema).inputFiles())
    change = spark.createDataFrame([("7", 1), ("new", 2)], schema)
    merge = lambda old: old.join(change.select("id"), "id", "left_anti").unionByName(change)
    after = store.update("t", change, merge, schema)
    assert {r.id: r.n for r in after.collect()} == {str(k): int(k == 7) for k in range(200)} | {"new": 2}
    assert len(before & set(after.inputFiles())) >= len(before) * 0.8
    try:
        store.update("t", change, lambda old: merge(old).withColumn("n", F.raise_error(F.lit("stopped")).cast("long")), schema)
    except Exception:
        pass
    assert TableStore(spark, scratch).read("t").count() == 201


def test_lost_records_are_requested_again(spark, odd):
    model, want = FeedModel(odd), {}
    for endpoint in ("launches", "rockets", "launchpads"):
        elements = model.elements(endpoint)
        rejected = {e.fetch_id for e in elements if reason(e.record)}
        current, lost = model.current(endpoint), {}
        for e in sorted((e for e in elements if e.fetch_id in rejected and not reason(e.record)), key=lambda e: e.key):
            lost[e.value["id"]] = e
        for i, e in lost.items():
            if i not in current or (current[i].key < e.key and current[i].value != e.value):
                want[endpoint, i] = ("outdated" if i in current else "missing", e.fetch_id, e.pos)
    got = {(r.endpoint, r.id): (r.state, r.fetch_id, r.pos) for r in raw.records_to_refetch(spark, odd).collect()}
    assert got == want and want


def test_launches_cost_what_was_stated_when_they_flew(spark, odd, monkeypatch):
    monkeypatch.setitem(TABLES, "archive", "rocket_archive")
    model = FeedModel(odd)
    prices = {}
    for rank, endpoint in enumerate(("archive", "rockets")):
        for e in model.accepted(endpoint):
            stated = text(e.value.get("cost_per_launch"))
            if stated is not None and stated.strip().lstrip("+-").isdigit() and -2**31 <= int(stated) < 2**31:
                prices.setdefault(e.value["id"], []).append(((*e.key, rank), int(stated)))
    rows = history.launch_cost_at_launch_date(spark, odd).collect()
    done = {i for i, e in model.current("launches").items() if text(e.value.get("upcoming")) == "false"}
    assert {r.launch_id for r in rows} == done and len(rows) == len(done)
    for r in rows:
        at = r.launch_date_utc and pd.Timestamp(r.launch_date_utc, tz="UTC")
        known = [p for p in prices.get(r.rocket_id, []) if at is not None and p[0][0].tz_convert("UTC") <= at]
        place, cost = max(known, default=((None,), None))
        assert r.cost_at_launch == cost and (r.stated_at and pd.Timestamp(r.stated_at, tz="UTC")) == place[0]
    assert any(r.cost_at_launch for r in rows) and any(r.cost_at_launch is None for r in rows)
