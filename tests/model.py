"""A plain-Python statement of the feed rules, used as a brute-force check of the Spark jobs.

It reads the small test tables with pandas and applies the rules record by record: an element is
valid when it is a JSON object whose ``id`` is a string of at most 50 code points; a fetch is
accepted when all its elements are valid; the current element of an id is the accepted one with the
greatest (fetched_at, fetch_id, pos).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd

TABLES = {"launches": "launch_records", "rockets": "rocket_records", "launchpads": "launchpad_records"}


def reason(text: str) -> str | None:
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(value, dict):
        return "not_object"
    if value.get("id") is None:
        return "missing_id"
    if not isinstance(value["id"], str):
        return "bad_id"
    if len(value["id"]) > 50:
        return "id_too_long"
    return None


@dataclass
class Element:
    fetch_id: int
    pos: int
    fetched_at: pd.Timestamp
    record: str
    copies: int

    @property
    def key(self):
        return (self.fetched_at, self.fetch_id, self.pos)

    @property
    def value(self):
        return json.loads(self.record)


class FeedModel:
    def __init__(self, folder: str):
        self.folder = folder
        self.log = pd.read_parquet(f"{folder}/fetch_log.parquet").drop_duplicates("fetch_id")
        self.runs = pd.read_parquet(f"{folder}/load_runs.parquet")
        self.run_of = dict(zip(self.log.fetch_id, self.log.run_id))

    def elements(self, endpoint: str) -> list[Element]:
        df = pd.read_parquet(f"{self.folder}/{TABLES[endpoint]}.parquet")
        out = {}
        for fid, pos, fa, rec in zip(df.fetch_id, df.pos, df.fetched_at, df.record):
            k = (int(fid), int(pos))
            if k in out:
                out[k].copies += 1
            else:
                out[k] = Element(int(fid), int(pos), pd.Timestamp(fa), rec, 1)
        return list(out.values())

    def accepted(self, endpoint: str) -> list[Element]:
        elems = self.elements(endpoint)
        bad = {e.fetch_id for e in elems if reason(e.record) is not None}
        return sorted((e for e in elems if e.fetch_id not in bad), key=lambda e: e.key)

    def current(self, endpoint: str, until=None) -> dict[str, Element]:
        cur = {}
        for e in self.accepted(endpoint):
            if until is not None and e.fetched_at > until:
                continue
            cur[e.value["id"]] = e
        return cur

    def history(self, endpoint: str) -> dict[str, list[Element]]:
        by_id: dict[str, list[Element]] = {}
        for e in self.accepted(endpoint):
            by_id.setdefault(e.value["id"], []).append(e)
        return by_id


def text(value) -> str | None:
    """A field as the jobs read it: strings as is, other JSON values as compact JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))
