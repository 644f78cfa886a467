"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import json
import math

import duckdb
import pandas as pd

FEED_TABLES = ("launch_records", "rocket_records", "launchpad_records", "fetch_log", "load_runs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", round(x, 6) if isinstance(x, float) else str(x))
                 for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when both row lists hold the same rows (floats within ``rel``), else a description."""
    a, e = rows_of(actual), rows_of(expected)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i} widths differ"
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"row {i}: {ra} vs {re_}"
            elif isinstance(x, decimal.Decimal) and y is not None:
                if decimal.Decimal(x) != decimal.Decimal(str(y)):
                    return f"row {i}: {ra} vs {re_}"
            elif x != y:
                return f"row {i}: {ra} vs {re_}"
    return None


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False, json_columns: tuple = ()) -> str | None:
    """Compare a result with reference SQL; texts in ``json_columns`` count as the JSON values they hold."""
    def values(row):
        return tuple(json.dumps(json.loads(x), sort_keys=True) if c in json_columns and x is not None else x
                     for c, x in zip(spark_df.columns, row))

    actual = [values(r) for r in spark_df.collect()]
    expected = [values(r) for r in con.execute(sql).fetchall()]
    return same_rows(actual, expected, ordered=ordered)
