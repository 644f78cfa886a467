"""Raw tables, validation reports and the incremental loads against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.plans import history, loads, raw
from skyledger.sources.store import TableStore
from tests.model import FeedModel, reason


def _state(df):
    return {r.id: (json.loads(r.payload), r.dag_run_id) for r in df.collect()}


def _expected(model: FeedModel, endpoint: str, until=None):
    return {i: (e.value, model.run_of[e.fetch_id]) for i, e in model.current(endpoint, until).items()}


@pytest.mark.parametrize("endpoint", ["launches", "rockets", "launchpads"])
def test_raw_load_keeps_latest_accepted_element(spark, odd, scratch, endpoint):
    job = {"launches": raw.bronze_launches, "rockets": raw.bronze_rockets, "launchpads": raw.bronze_launchpads}
    df = job[endpoint](spark, odd, root=scratch)
    assert df.columns == ["id", "payload", "loaded_at", "dag_run_id"]
    assert df.where(F.col("loaded_at").isNull()).count() == 0
    assert _state(df) == _expected(FeedModel(odd), endpoint)


def test_quarantine_reasons(spark, odd, scratch):
    got = {(r.endpoint, r.fetch_id, r.pos): (r.reason, r.record)
           for r in raw.record_quarantine(spark, odd, root=scratch).collect()}
    model = FeedModel(odd)
    want = {}
    for ep in ("launches", "rockets", "launchpads"):
        for e in model.elements(ep):
            why = reason(e.record)
            if why:
                want[(ep, e.fetch_id, e.pos)] = (why, e.record)
    assert got == want and len(want) > 0


def test_replayed_fetch_moves_only_run_stamps(spark, small, scratch):
    df = loads.bronze_replay_idempotent(spark, small, root=scratch)
    model = FeedModel(small)
    want = _expected(model, "launches")
    newest = max((e for e in model.accepted("launches")), key=lambda e: (e.fetched_at, e.fetch_id))
    replayed = {e.value["id"] for e in model.accepted("launches") if e.fetch_id == newest.fetch_id}
    got = _state(df)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    for k, (_, run) in got.items():
        assert run == ("replay" if k in replayed else want[k][1])


def test_resumed_load_equals_one_uninterrupted_load(spark, small, scratch):
    with pytest.raises(loads.LoadInterrupted):
        loads.resume_launch_load(spark, small, root=scratch, period="month", stop_after_batches=2)
    with pytest.raises(loads.LoadInterrupted):
        loads.resume_launch_load(spark, small, root=scratch, period="month", fail_inside_batch=1)
    df = loads.resume_launch_load(spark, small, root=scratch, period="month")
    assert _state(df) == _expected(FeedModel(small), "launches")


def test_as_of_run_cuts_at_the_run(spark, odd):
    run = "scheduled__2025-06-30T06:00:00+00:00"
    model = FeedModel(odd)
    log = model.log
    t = log[(log.run_id == run) & (log.endpoint == "launches")].fetched_at.max()
    if t is None or t is pd.NaT or pd.isna(t):
        t = model.runs[model.runs.run_id == run].started_at.iloc[0]
    got = {r.id: (json.loads(r.payload), r.dag_run_id) for r in history.bronze_as_of_run(spark, odd, run).collect()}
    assert got == _expected(model, "launches", until=t)


def test_non_array_body_fails(spark):
    from skyledger.sources import arrays

    # Made-up response bodies: the second one is an object, not an array.
    bodies = spark.createDataFrame([(1, '[{"id": "a"}]'), (2, '{"id": "b"}')], "fetch_id long, body string")
    with pytest.raises(Exception, match="not a JSON array"):
        arrays.split_array(bodies).collect()


def test_resumed_load_takes_in_new_fetches(spark, small, scratch, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    for name in ("launch_records", "fetch_log", "load_runs"):
        rows = pd.read_parquet(f"{small}/{name}.parquet")
        if "fetch_id" in rows:
            rows = rows[rows.fetched_at < "2025-08-10"]
        rows.to_parquet(feed / f"{name}.parquet", coerce_timestamps="us", index=False)
    loads.resume_launch_load(spark, str(feed), root=scratch)
    with pytest.raises(loads.LoadInterrupted):
        loads.resume_launch_load(spark, small, root=scratch, stop_after_batches=1)
    assert _state(loads.resume_launch_load(spark, small, root=scratch)) == _expected(FeedModel(small), "launches")


def test_resumed_load_writes_each_batch_once(spark, small, scratch):
    rows = loads.resume_launch_load(spark, small, root=scratch, period="month").count()
    written = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").parquet(
        *glob.glob(f"{scratch}/bronze.launches/v-*")).count()
    assert written <= len(list(FeedModel(small).accepted("launches"))) + rows


def test_resumed_load_reads_each_period_alone(spark, scratch, tmp_path):
    # Made-up records: fetch 1 is saved twice, and fetch 2 has its invalid element in another quarter than its valid one.
    winter, spring = dt.datetime(2024, 1, 5), dt.datetime(2024, 4, 5)
    records = [(1, 0, winter, '{"id": "a", "n": 1}'), (1, 0, winter, '{"id": "a", "n": 1}'), (2, 0, winter, '{"id": "b"}'), (2, 1, spring, "{"),
               (3, 0, spring, '{"id": "a", "n": 3}'), (3, 1, spring, '{"id": ""}')]
    log = [("launches", k, at, f"run {k}") for k, at in ((1, winter), (2, winter), (3, spring), (4, dt.datetime(2024, 8, 1)))]
    spark.createDataFrame(records, "fetch_id long, pos int, fetched_at timestamp, record string").write.parquet(f"{tmp_path}/launch_records.parquet")
    spark.createDataFrame(log, "endpoint string, fetch_id long, fetched_at timestamp, run_id string").write.parquet(f"{tmp_path}/fetch_log.parquet")
    got = _state(loads.resume_launch_load(spark, str(tmp_path), root=scratch))
    assert got == {"a": ({"id": "a", "n": 3}, "run 3"), "": ({"id": ""}, "run 3")}
    stored = {k: spark.read.parquet(*glob.glob(f"{scratch}/staging.launch_elements/*/period={k}")) for k in ("2024-01-01", "2024-04-01")}
    assert [sorted({r.fetched_at for r in rows.collect()}) for rows in stored.values()] == [[winter], [spring]]


def test_added_rows_count_by_their_order_until_merged(spark, scratch):
    store, schema = TableStore(spark, scratch), T.StructType.fromDDL("id string, n int, note string")
    store.create_if_absent("t", schema)
    for rows in ([("a", 1, "x"), ("b", 5, "x")], [("a", 2, "y"), ("b", 4, "y")], [("a", 2, "z")]):
        store.add("t", spark.createDataFrame(rows, schema), ("n",))
    want = {("a", 2, "z"), ("b", 5, "x")}
    keys = spark.createDataFrame([("b",)], "id string")
    assert set(map(tuple, store.read("t").collect())) == want
    assert store.rows_of("t", keys).collect() == [("b", 5, "x")]
    assert set(map(tuple, store.merge("t").collect())) == want
    store.add("t", spark.createDataFrame([("b", 6, "w")], schema), ("n",))
    store.update("t", keys, lambda old: old.where("id != 'b'"), schema)
    assert store.read("t").collect() == [("a", 2, "z")]
