"""Streaming jobs end equal to their batch counterparts whatever the arrival order and batch split.

The launch elements of the dirty test table are staged into several files in a shuffled order, so
rows of one fetch arrive in different micro-batches and some arrive after newer fetches; each file
is one micro-batch. The restart test stops after part of the files and resumes from the checkpoint.
"""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pytest

from skyledger.plans import history, raw
from skyledger.streaming import jobs
from skyledger.streaming.runner import ElementState
from tests.model import FeedModel

PARTS = 5


def _stage(folder: str, parts: int = PARTS, seed: int = 7) -> tuple[str, list[pd.DataFrame]]:
    rows = pd.read_parquet(f"{folder}/launch_records.parquet").sample(frac=1.0, random_state=seed)
    chunks = [rows.iloc[i::parts] for i in range(parts)]
    return tempfile.mkdtemp(prefix="run-", dir="/tmp"), chunks


def _write(target: str, chunks: list[pd.DataFrame], start: int = 0) -> None:
    for k, chunk in enumerate(chunks, start):
        chunk.to_parquet(os.path.join(target, f"part-{k:03d}.parquet"), index=False)


@pytest.fixture(scope="module")
def staged(odd):
    target, chunks = _stage(odd)
    _write(target, chunks)
    return target


def _payloads(df):
    return {r.id: (json.loads(r.payload), r.dag_run_id) for r in df.collect()}


def test_stream_upsert_equals_batch_load(spark, odd, staged, scratch):
    got = jobs.stream_bronze_upsert(spark, odd, root=scratch, source=staged, max_files_per_trigger=1)
    want = raw.bronze_launches(spark, odd, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _payloads(got) == _payloads(want)


def test_stream_upsert_survives_restart(spark, odd, scratch):
    target, chunks = _stage(odd, seed=11)
    _write(target, chunks[:2])
    jobs.stream_bronze_upsert(spark, odd, root=scratch, source=target, max_files_per_trigger=1)
    _write(target, chunks[2:], start=2)
    got = jobs.stream_bronze_upsert(spark, odd, root=scratch, source=target, max_files_per_trigger=1)
    model = FeedModel(odd)
    assert _payloads(got) == {i: (e.value, model.run_of[e.fetch_id]) for i, e in model.current("launches").items()}


def test_stream_change_feed_equals_batch(spark, odd, staged, scratch):
    cols = ["fetch_id", "pos", "launch_id", "fetched_at", "run_id", "change_type"]
    got = {tuple(r) for r in jobs.stream_change_feed(spark, odd, root=scratch, source=staged,
                                                      max_files_per_trigger=1).select(*cols).collect()}
    want = {tuple(r) for r in history.change_feed(spark, odd).select(*cols).collect()}
    assert got == want


def test_stream_failure_alerts(spark, odd, staged, scratch):
    model = FeedModel(odd)
    want = {}
    current = model.current("launches")
    for i, rows in model.history("launches").items():
        fails = [e for e in rows if e.value.get("success") in (False, "false")]
        if fails:
            still = current[i].value.get("success") in (False, "false")
            want[i] = (fails[0].fetched_at, fails[0].value.get("name"), still)
    got = {r.launch_id: (pd.Timestamp(r.first_failure_at, tz="UTC"), r.mission_name, r.still_failed)
           for r in jobs.stream_failure_alerts(spark, odd, root=scratch, source=staged,
                                               max_files_per_trigger=1).collect()}
    assert got == want and len(want) > 0


def test_stream_dedup_and_quarantine(spark, odd, staged, scratch):
    dedup = jobs.stream_record_dedup(spark, odd, root=scratch, source=staged, max_files_per_trigger=1)
    stored = pd.read_parquet(f"{odd}/launch_records.parquet")
    assert dedup.count() == len(stored.drop_duplicates(["fetch_id", "pos"])) < len(stored)
    q = jobs.stream_quarantine(spark, odd, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"), source=staged,
                               max_files_per_trigger=1)
    batch = raw.record_quarantine(spark, odd, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    want = {tuple(r) for r in batch.where("endpoint = 'launches'").select("fetch_id", "pos", "reason", "record").collect()}
    assert {tuple(r) for r in q.collect()} == want


def test_stream_fetch_health(spark, odd, scratch):
    log = pd.read_parquet(f"{odd}/fetch_log.parquet").drop_duplicates("fetch_id")
    log["hour"] = log.fetched_at.dt.floor("h")
    log["failed"] = log.http_status.isna() | (log.http_status != 200)
    want = {(pd.Timestamp(h).tz_convert("UTC"), ep): (len(g), int(g.failed.sum())) for (h, ep), g in
            log.groupby(["hour", "endpoint"])}
    got = {(pd.Timestamp(r.window_start, tz="UTC"), r.endpoint): (r.n_requests, r.n_failed)
           for r in jobs.stream_fetch_health(spark, odd, root=scratch).collect()}
    assert got == want


def test_payloads_of_a_first_batch_stay_where_they_are(spark, odd, scratch):
    jobs.stream_bronze_upsert(spark, odd, root=scratch)
    rows = spark.read.parquet(f"{odd}/launch_records.parquet")
    _, accepted = ElementState(spark, f"{scratch}/state/bronze/elements").touched(rows, 0)
    plan = accepted._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_launches_that_arrive_with_their_rockets_are_enriched_once(spark, odd, scratch):
    rows = jobs.stream_launches_enriched(spark, odd, root=scratch).count()
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/silver.launches_enriched/v-*")
    assert written.count() == rows > 0


def test_history_looks_for_rejected_fetches_once(spark, odd, scratch):
    jobs.stream_bronze_upsert(spark, odd, root=scratch)
    _, accepted = ElementState(spark, f"{scratch}/state/bronze/elements").touched(spark.read.parquet(f"{odd}/launch_records.parquet"), 0)
    plan = accepted._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1 and "LeftAnti" in plan


def test_pages_saved_again_later_change_nothing(spark, odd, scratch):
    target, chunks = _stage(odd)
    _write(target, [pd.concat(chunks)])
    first = jobs.stream_launches_by_year(spark, odd, root=scratch, source=target).collect()
    _write(target, chunks[:1], start=1)
    again = jobs.stream_launches_by_year(spark, odd, root=scratch, source=target)
    assert again.collect() == first and len(first) > 0
