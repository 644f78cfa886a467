"""The raw feed: fetched elements per endpoint, the request log and the run list.

Each table is a Parquet file ``<name>.parquet`` under one folder. Only the columns a plan uses are
read, because Catalyst prunes the rest from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Endpoint name and the table that holds its fetched elements.
RECORD_TABLES = {
    "launches": "launch_records",
    "rockets": "rocket_records",
    "launchpads": "launchpad_records",
}
ENDPOINTS = tuple(RECORD_TABLES)

# Order of the versions of one entity: later fetch time, then later fetch, then later position.
VERSION_ORDER = ("fetched_at", "fetch_id", "pos")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Every stored element of ``endpoint``: ``fetch_id, pos, fetched_at, record``, copies included."""
    return read_table(spark, folder, RECORD_TABLES[endpoint]).select("fetch_id", "pos", "fetched_at", "record")


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request; log rows written twice are copies and count once."""
    return read_table(spark, folder, "fetch_log").dropDuplicates(["fetch_id"])


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_runs")
