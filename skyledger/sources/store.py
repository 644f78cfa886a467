"""Stored tables that are replaced whole and only on success.

Each table lives in its own folder. A replacement writes the new content to a fresh version folder
and, only after that write has committed, appends one row to the table's ``_commits`` log; readers
take the newest committed version. A failed build therefore leaves the previous version readable.
A table that is updated by key is split into buckets by a hash of the key; its commit names one folder
for each bucket, and an update writes only the buckets it touches. Many small loads in a row add their rows
in folders of their own instead, and readers take the last row of each key until the table is merged. Old
versions are kept; nothing is deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders of a table that is updated by key. Large tables want so many that one holds a few gigabytes.
BUCKETS = 16

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
        T.StructField("buckets", T.StringType()),
    ]
)


class TableStore:
    """Versioned Parquet tables under ``root``, named like ``bronze.launches``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._heads: dict[str, dict] = {}

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.folder(name)}/_commits")
        except AnalysisException:
            return None

    def head(self, name: str) -> dict | None:
        """The newest commit of ``name`` (version, path, note), or None when never published.

        Commits made through this object are remembered; others are read from the commit log.
        """
        if name in self._heads:
            return self._heads[name]
        commits = self._commits(name)
        if commits is None:
            return None
        row = commits.orderBy(F.desc("version")).select("version", "path", "note", "buckets").first()
        if row is None:
            return None
        head = {"version": row.version, "path": row.path, "note": json.loads(row.note) if row.note else None,
                "buckets": json.loads(row.buckets) if row.buckets else None}
        self._heads[name] = head
        return head

    def exists(self, name: str) -> bool:
        return self.head(name) is not None

    def refresh(self) -> None:
        """Forget remembered commits, so the next read sees commits made by other writers."""
        self._heads.clear()

    def read(self, name: str) -> DataFrame:
        head = self.head(name)
        if head is None:
            raise KeyError(f"table {name} has never been published under {self.root}")
        if head["buckets"] is None:
            return self.spark.read.parquet(head["path"])
        return self._read_buckets(head["buckets"])

    def _read_buckets(self, layout: dict, chosen: list[int] | None = None) -> DataFrame:
        folders = [path for k, path in layout["folders"].items() if chosen is None or int(k) in chosen]
        schema = T.StructType.fromJson(layout["schema"])
        rows = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        added = layout.get("added")
        if not added:
            return rows
        rows = rows.withColumn("_turn", F.lit(0))
        for turn, path in enumerate(added["folders"], 1):
            more = self.spark.read.schema(schema).parquet(path).withColumn("_turn", F.lit(turn))
            if chosen is not None:
                more = more.where(F.pmod(F.hash(added["key"]), F.lit(layout["count"])).isin(chosen))
            rows = rows.unionByName(more)
        last = F.max_by(F.struct(*schema.names), F.struct(*added["order"], "_turn")).alias("_last")
        return rows.groupBy(added["key"]).agg(last).select("_last.*")

    def rows_of(self, name: str, keys: DataFrame, key: str = "id") -> DataFrame:
        """The stored rows with one of ``keys``, from the buckets that can hold them."""
        layout = self.head(name)["buckets"]
        held = [r[0] for r in keys.select(F.pmod(F.hash(key), F.lit(layout["count"]))).distinct().collect()]
        return self._read_buckets(layout, held).join(keys.select(key), key, "left_semi")

    def update(self, name: str, changed: DataFrame, merge: Callable[[DataFrame], DataFrame], schema: T.StructType,
               key: str = "id", buckets: int = BUCKETS) -> DataFrame:
        """Publish new content for the buckets that hold a ``key`` of ``changed``; the others keep their files.

        ``merge`` gets the stored rows of those buckets and returns their new content. ``changed`` is read more than
        once, so callers pass rows that are stored. The number of buckets is fixed when the table is created.
        """
        head = self.head(name)
        layout = head["buckets"] if head else {"count": buckets, "schema": schema.jsonValue(), "folders": {}}
        # Spark deals rows to shuffle partitions by the same hash, so after a shuffle by key a task holds few buckets.
        bucket = F.pmod(F.hash(key), F.lit(layout["count"]))
        touched = None
        if layout["folders"] and not layout.get("added"):
            touched = [r[0] for r in changed.select(bucket).distinct().collect()]
        content = merge(self._read_buckets(layout, touched)).select(*schema.names)
        version, path = self._new_version(name)
        content.withColumn("bucket", bucket).write.partitionBy("bucket").parquet(path)
        written = {f.rsplit("/bucket=", 1)[1].split("/")[0] for f in self.spark.read.schema(schema).parquet(path).inputFiles()}
        kept = {k: p for k, p in layout["folders"].items() if touched is not None and int(k) not in touched}
        layout = {k: v for k, v in layout.items() if k != "added"}
        self._commit(name, version, path, None, layout | {"folders": kept | {k: f"{path}/bucket={k}" for k in sorted(written)}})
        return self.read(name)

    def add(self, name: str, rows: DataFrame, order: tuple[str, ...], key: str = "id") -> None:
        """Publish ``rows``, one for each ``key``, beside those of a table that is updated by key.

        Of the rows with one key, readers see the last by ``order``, and of equal ones the one added last. Nothing that the
        table holds is read or written again before the next :meth:`update` or :meth:`merge`.
        """
        layout = self.head(name)["buckets"]
        version, path = self._new_version(name)
        rows.select(*T.StructType.fromJson(layout["schema"]).names).write.parquet(path)
        folders = layout.get("added", {"folders": []})["folders"]
        self._commit(name, version, path, None, layout | {"added": {"key": key, "order": list(order), "folders": [*folders, path]}})

    def merge(self, name: str) -> DataFrame:
        """Bring all rows that were added to ``name`` into its buckets."""
        layout = self.head(name)["buckets"]
        if layout.get("added"):
            schema = T.StructType.fromJson(layout["schema"])
            self.update(name, self.spark.createDataFrame([], schema), lambda rows: rows, schema, layout["added"]["key"])
        return self.read(name)

    def has_rows(self, name: str) -> bool:
        """Whether anything was written to a table that is updated by key."""
        head = self.head(name)
        return head is not None and bool(head["buckets"]["folders"] or head["buckets"].get("added"))

    def _new_version(self, name: str) -> tuple[str, str]:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return version, f"{self.folder(name)}/v-{version}"

    def _commit(self, name: str, version: str, path: str, note: dict | None, buckets: dict | None = None) -> None:
        row = (version, path, None, json.dumps(note) if note is not None else None, json.dumps(buckets) if buckets else None)
        commit = self.spark.createDataFrame([row], _COMMIT_SCHEMA).withColumn("committed_at", F.current_timestamp())
        commit.coalesce(1).write.mode("append").parquet(f"{self.folder(name)}/_commits")
        self._heads[name] = {"version": version, "path": path, "note": note, "buckets": buckets}

    def replace(self, name: str, df: DataFrame, order_by: list[str] | None = None,
                note: dict | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new content of ``name`` and publish it; return the stored rows.

        ``order_by`` stores the rows range-partitioned and sorted by those columns, so files hold
        disjoint key ranges and Parquet min/max statistics prune reads by key; ``partition_by``
        lays the rows out in one folder per value, so a filter on it reads only that folder.
        """
        version, path = self._new_version(name)
        out = df.orderBy(*order_by) if order_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._commit(name, version, path, note)
        return self.spark.read.parquet(path)

    def create_if_absent(self, name: str, schema: T.StructType, buckets: int = BUCKETS) -> DataFrame:
        """Publish an empty table that is updated by key unless ``name`` exists; keep existing rows."""
        if not self.exists(name):
            version, path = self._new_version(name)
            self._commit(name, version, path, None, {"count": buckets, "schema": schema.jsonValue(), "folders": {}})
        return self.read(name)
