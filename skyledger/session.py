"""Session settings the job relies on, and where it stores its tables."""

from __future__ import annotations

import sys
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every job applies before it builds a plan:
# - UTC session zone, so calendar years and months of launch instants are UTC years and months;
# - ANSI mode, so arithmetic overflow and bad casts raise instead of turning into NULL;
# - last duplicate JSON key wins when a record is parsed, as in common JSON decoders;
# - no search for a common layout of stored payloads, which costs more than it saves as their keys vary;
# - adaptive execution, so small join sides are broadcast only after their runtime size is known,
#   skewed shuffle partitions are split and tiny ones coalesced.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SETTINGS` to the session and return it.

    The package is also registered for pickling by value, so Python code it sends to executors
    (data source readers, Arrow batch functions) works where the package is not installed.
    """
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["skyledger"])
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the job needs a shared folder for its tables and checkpoints"
        )
    return path.rstrip("/")


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder under which a job run stores its tables.

    An explicit ``root`` wins; otherwise each call gets a fresh folder under the session's
    checkpoint directory, so concurrent or repeated runs never share files.
    """
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark)}/skyledger/run-{uuid.uuid4().hex}"


def in_parallel(tasks) -> None:
    """Run independent table builds as concurrent Spark jobs; re-raise the first failure.

    Each build is its own job, so the scheduler overlaps their stages and small builds do not
    wait for each other; every task still publishes or fails on its own.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        for t in tasks:
            t()
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()
