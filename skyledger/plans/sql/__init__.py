"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

``feed.sql`` defines the shared layers as common table expressions over the feed tables
``launch_records``, ``rocket_records``, ``launchpad_records`` and ``fetch_log``; each other file
holds the final query of one job and may add further expressions before its ``SELECT``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "feed")


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``: shared expressions followed by its query."""
    return (_HERE / "feed.sql").read_text() + "\n" + (_HERE / f"{name}.sql").read_text()
