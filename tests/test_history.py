"""Feed-history jobs and the run-by-run replay against record-by-record Python statements."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from skyledger.plans import history, loads
from tests.model import FeedModel, reason, text


def _int_ok(t, bits):
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", t):
        return False
    return -(2 ** (bits - 1)) <= int(t) < 2 ** (bits - 1)


def _instant_ok(t):
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
    if not re.fullmatch(pattern, t):
        return False
    try:
        dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return False
    return True


def _date_ok(t):
    try:
        return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t)) and dt.date.fromisoformat(t) is not None
    except ValueError:
        return False


def _decimal_ok(t):
    try:
        Decimal(t.strip())
    except InvalidOperation:
        return False
    return bool(re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", t))


RULES = {
    "launches": {"flight_number": lambda t: _int_ok(t, 16), "date_utc": _instant_ok,
                 "success": lambda t: t in ("true", "false"), "upcoming": lambda t: t in ("true", "false")},
    "rockets": {"cost_per_launch": lambda t: _int_ok(t, 32), "first_flight": _date_ok,
                "active": lambda t: t in ("true", "false"), "success_rate_pct": lambda t: _int_ok(t, 16)},
    "launchpads": {"latitude": _decimal_ok, "longitude": _decimal_ok},
}
SILVER_NAMES = {"flight_number": "flight_number", "date_utc": "launch_date_utc", "success": "is_success",
                "upcoming": "is_upcoming"}


def test_change_feed(spark, odd):
    model = FeedModel(odd)
    want = {}
    for i, rows in model.history("launches").items():
        for k, e in enumerate(rows):
            kind = "insert" if k == 0 else ("unchanged" if e.value == rows[k - 1].value else "update")
            want[(e.fetch_id, e.pos)] = (i, kind, model.run_of[e.fetch_id])
    got = {(r.fetch_id, r.pos): (r.launch_id, r.change_type, r.run_id)
           for r in history.change_feed(spark, odd).collect()}
    assert got == want
    assert sum(1 for v in got.values() if v[1] == "insert") == len(model.current("launches"))


def test_version_history(spark, odd, scratch):
    model = FeedModel(odd)
    want = {}
    for i, rows in model.history("launches").items():
        versions = []
        for e in rows:
            if not versions or versions[-1][1].value != e.value:
                versions.append((e.fetched_at, e))
        for n, (start, e) in enumerate(versions, 1):
            end = versions[n][0] if n < len(versions) else None
            want[(i, n)] = (start, end, n == len(versions), e.value, e.fetch_id)
    got = {(r.launch_id, r.version): (pd.Timestamp(r.valid_from, tz="UTC"),
                                      None if r.valid_to is None else pd.Timestamp(r.valid_to, tz="UTC"),
                                      r.is_current, json.loads(r.payload), r.first_fetch_id)
           for r in history.launch_version_history(spark, odd, root=scratch).collect()}
    assert got == want


def test_outcome_revisions_and_slips(spark, odd):
    model = FeedModel(odd)
    revisions, slips = {}, {}
    for i, rows in model.history("launches").items():
        kept = [(e, text(e.value.get("success"))) for e in rows]
        kept = [(e, t == "true") for e, t in kept if t in ("true", "false")]
        if {v for _, v in kept} == {True, False}:
            changes = [e for k, (e, v) in enumerate(kept) if k > 0 and v != kept[k - 1][1]]
            revisions[i] = (kept[0][1], kept[-1][1], len(changes), changes[-1].fetched_at)
        dates = []
        for e in rows:
            t = text(e.value.get("date_utc"))
            if t is not None and _instant_ok(t):
                dates.append(pd.Timestamp(t).tz_convert("UTC") if pd.Timestamp(t).tzinfo else pd.Timestamp(t, tz="UTC"))
        n = sum(1 for k in range(1, len(dates)) if dates[k] != dates[k - 1])
        if n:
            slips[i] = (n, dates[0], dates[-1], (dates[-1] - dates[0]).total_seconds() / 86400)
    got_r = {r.launch_id: (r.first_value, r.last_value, r.n_changes, pd.Timestamp(r.last_changed_at, tz="UTC"))
             for r in history.outcome_revisions(spark, odd).collect()}
    got_s = {r.launch_id: (r.n_changes, pd.Timestamp(r.first_date_utc, tz="UTC"), pd.Timestamp(r.last_date_utc, tz="UTC"),
                           r.net_slip_days) for r in history.launch_schedule_slips(spark, odd).collect()}
    assert got_r == revisions and len(revisions) > 0
    assert got_s.keys() == slips.keys() and len(slips) > 0
    for k, v in slips.items():
        assert got_s[k][:3] == v[:3] and abs(got_s[k][3] - v[3]) < 1e-9


def test_upcoming_to_completed_by_month(spark, odd):
    model = FeedModel(odd)
    counts: dict = {}
    for _, rows in model.history("launches").items():
        seen_up = False
        for e in rows:
            up = text(e.value.get("upcoming"))
            if up == "false" and seen_up:
                month = dt.date(e.fetched_at.year, e.fetched_at.month, 1)
                c = counts.setdefault(month, [0, 0])
                c[0] += 1
                c[1] += text(e.value.get("success")) in ("true", "false")
                break
            seen_up = seen_up or up == "true"
    got = {r.month: [r.n_completed, r.n_with_outcome] for r in history.upcoming_to_completed_by_month(spark, odd).collect()}
    assert got == counts


def test_payload_key_drift(spark, small):
    model = FeedModel(small)
    want: dict = {}
    for ep in ("launches", "rockets", "launchpads"):
        for e in model.accepted(ep):
            for k, v in e.value.items():
                w = want.setdefault((ep, k), [e.fetched_at, e.fetched_at, 0, 0])
                w[0], w[1] = min(w[0], e.fetched_at), max(w[1], e.fetched_at)
                w[2] += 1
                w[3] += v is None
    got = {(r.endpoint, r.key_name): [pd.Timestamp(r.first_seen, tz="UTC"), pd.Timestamp(r.last_seen, tz="UTC"),
                                      r.n_rows, r.n_null] for r in history.payload_key_drift(spark, small).collect()}
    assert got == want


def test_rocket_version_history(spark, odd):
    model = FeedModel(odd)
    tracked = ("name", "country", "cost_per_launch", "first_flight", "active", "success_rate_pct")
    want = {}
    for i, rows in model.history("rockets").items():
        versions = []
        for e in rows:
            texts = tuple(text(e.value.get(k)) for k in tracked)
            if not versions or versions[-1][1] != texts:
                versions.append((e.fetched_at, texts))
        for n, (start, texts) in enumerate(versions, 1):
            end = versions[n][0] if n < len(versions) else None
            want[(i, n)] = (start, end, texts)
    got = {(r.rocket_id, r.version): (pd.Timestamp(r.valid_from, tz="UTC"),
                                      None if r.valid_to is None else pd.Timestamp(r.valid_to, tz="UTC"),
                                      (r.name, r.country, r.cost_per_launch, r.first_flight, r.active, r.success_rate_pct))
           for r in history.rocket_version_history(spark, odd).collect()}
    assert got == want


def test_cast_violations(spark, odd):
    model = FeedModel(odd)
    current = {(e.fetch_id, e.pos) for e in model.current("launches").values()}
    want = {}
    for e in model.accepted("launches"):
        for key, ok in RULES["launches"].items():
            t = text(e.value.get(key))
            if t is not None and not ok(t):
                want[(e.fetch_id, e.pos, SILVER_NAMES[key])] = (e.value["id"], t, (e.fetch_id, e.pos) in current)
    got = {(r.fetch_id, r.pos, r.column_name): (r.launch_id, r.raw_value, r.is_current)
           for r in history.silver_cast_violations(spark, odd).collect()}
    assert got == want and len(want) > 0


def _status(model: FeedModel) -> dict[int, tuple[str, str, str]]:
    elems = {ep: model.elements(ep) for ep in ("launches", "rockets", "launchpads")}
    out = {}
    for r in model.log.itertuples():
        mine = [e for e in elems[r.endpoint] if e.fetch_id == r.fetch_id]
        if pd.isna(r.http_status) or r.http_status != 200:
            s = "failed"
        elif any(reason(e.record) for e in mine):
            s = "rejected"
        elif not mine:
            s = "empty"
        else:
            s = "accepted"
        out[r.fetch_id] = (r.run_id, r.endpoint, s)
    return out


def test_daily_run_replay_matches_run_by_run_simulation(spark, small):
    model = FeedModel(small)
    status = _status(model)
    accepted = {ep: model.elements(ep) for ep in ("launches", "rockets", "launchpads")}
    state = {ep: {} for ep in accepted}
    want = {}
    for run in model.runs.sort_values(["started_at", "run_id"]).itertuples():
        ok_all = True
        for ep in state:
            fetches = [f for f, (r, e, _) in status.items() if r == run.run_id and e == ep]
            if any(status[f][2] in ("failed", "rejected") for f in fetches):
                ok_all = False
                continue
            for e in sorted((e for e in accepted[ep] if e.fetch_id in fetches), key=lambda e: e.key):
                state[ep][e.value["id"]] = e.value
        built = ok_all and all(ok(t) for ep in state for v in state[ep].values() for key, ok in RULES[ep].items()
                               if (t := text(v.get(key))) is not None)
        checks = None
        if built:
            checks = all(v.get(k) is not None for v in state["launches"].values()
                         for k in ("name", "flight_number", "date_utc", "rocket"))
        want[run.run_id] = (ok_all, built, checks, bool(checks), len(state["launches"]))
    got = {r.run_id: (r.loads_ok, r.silver_built, r.checks_passed, r.gold_published, r.bronze_launch_rows)
           for r in loads.daily_run_replay(spark, small).collect()}
    assert got == want
