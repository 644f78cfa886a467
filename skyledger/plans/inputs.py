"""Shared frames over one feed folder.

The elements of an endpoint are parsed once, when a job first needs them, and stored with their payload as a
variant. Everything behind that is a plan that runs when a job writes or returns it: Catalyst reads only the fields
that the job uses from the stored payloads (a report on launch years never extracts ``details``).
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import acceptance, bronze, silver
from skyledger.session import configure, in_parallel, storage_root
from skyledger.sources import feed

RAW_TABLES = {"launches": "bronze.launches", "rockets": "bronze.rockets", "launchpads": "bronze.launchpads"}


def spread(rows: DataFrame) -> DataFrame:
    """Deal out a table in few large pieces, so that all cores parse it."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


class Elements:
    """Feed rows parsed in one pass and stored at ``path``.

    With ``period``, a column over the parsed rows, they get it as a column and lie in one folder for each of its values.
    """

    def __init__(self, rows: DataFrame, path: str, period: Column | None = None):
        parsed = acceptance.elements(rows)
        if period is None:
            parsed.write.parquet(path)
        else:
            parsed = parsed.withColumn("period", period)
            parsed.write.partitionBy("period").parquet(path)
        self.stored = rows.sparkSession.read.schema(parsed.schema).parquet(path)

    @cached_property
    def accepted(self) -> DataFrame:
        """Elements of accepted fetches, copies included."""
        return acceptance.accepted(self.stored)


class Feed:
    """The feed tables under ``folder`` and the layers derived from them.

    Parsed elements are stored under ``root``, by default in a fresh folder.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark = configure(spark)
        self.folder = folder
        self._root = root
        self._elements: dict[str, Elements] = {}

    # -- raw feed -------------------------------------------------------------------------------
    def records(self, endpoint: str) -> DataFrame:
        return feed.records(self.spark, self.folder, endpoint)

    @cached_property
    def _landing(self) -> str:
        return f"{storage_root(self.spark)}/parsed" if self._root is None else f"{self._root}/parsed/{uuid.uuid4().hex}"

    def load(self, *endpoints: str) -> Feed:
        """Parse and store the elements of the endpoints that are not loaded yet, concurrently."""
        def land(endpoint: str) -> None:
            self._elements[endpoint] = Elements(spread(self.records(endpoint)), f"{landing}/{feed.RECORD_TABLES[endpoint]}")

        landing = self._landing
        in_parallel(lambda ep=ep: land(ep) for ep in endpoints if ep not in self._elements)
        return self

    def elements(self, endpoint: str) -> DataFrame:
        """Every stored row with its parsed payload, validity reason and id."""
        return self.load(endpoint)._elements[endpoint].stored

    def accepted(self, endpoint: str) -> DataFrame:
        """Elements of accepted fetches; an element that was saved twice has two rows."""
        return self.load(endpoint)._elements[endpoint].accepted

    @cached_property
    def log(self) -> DataFrame:
        return feed.fetch_log(self.spark, self.folder)

    @cached_property
    def runs(self) -> DataFrame:
        return feed.load_runs(self.spark, self.folder)

    @cached_property
    def fetch_acceptance(self) -> DataFrame:
        self.load(*feed.ENDPOINTS)
        stats = [acceptance.fetch_stats(self.elements(ep)).withColumn("endpoint", F.lit(ep)) for ep in feed.ENDPOINTS]
        return acceptance.classify_fetches(self.log, reduce(DataFrame.unionByName, stats))

    # -- layers as plans --------------------------------------------------------------------------
    def raw(self, endpoint: str, loaded_at: Column | None = None) -> DataFrame:
        """The raw table one load of every accepted fetch would produce."""
        stamp = loaded_at if loaded_at is not None else F.current_timestamp()
        return bronze.enforce(bronze.stamp(self.accepted(endpoint), self.log, stamp))

    def _current(self, endpoint: str) -> DataFrame:
        """``id, payload`` of the raw table, which is all that the typed tables read."""
        return bronze.current_versions(self.accepted(endpoint))

    @cached_property
    def silver_launches(self) -> DataFrame:
        return silver.launches(self._current("launches"))

    @cached_property
    def silver_rockets(self) -> DataFrame:
        return silver.rockets(self._current("rockets"))

    @cached_property
    def silver_launchpads(self) -> DataFrame:
        return silver.launchpads(self._current("launchpads"))

    @cached_property
    def enriched(self) -> DataFrame:
        self.load(*feed.ENDPOINTS)
        return silver.enrich(self.silver_launches, self.silver_rockets, self.silver_launchpads)
