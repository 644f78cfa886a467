"""Stream sources, the micro-batch runner and the stored element state shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import acceptance
from skyledger.session import configure

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_source(folder: str, name: str) -> str:
    """A path a file stream accepts for the single-file table ``name`` under ``folder``.

    File streams take folders or globs; a one-character class turns the file into a glob.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_stream(spark: SparkSession, folder: str, name: str, source: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name``; ``source`` may name another folder or glob of its files."""
    configure(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source or table_source(folder, name))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, checkpointed, then return.

    ``handle`` must be idempotent per batch id: after a failure Spark replays the last batch.
    """
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class ElementState:
    """Every distinct feed element seen so far, one folder per micro-batch.

    A batch folder is overwritten when its batch is replayed, so absorbing is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def seen(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def absorb(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's elements not seen in earlier batches, classified, and return them."""
        elems = acceptance.distinct_elements(acceptance.elements(rows).drop("id_text"))
        seen = self.seen()
        if seen is not None:
            earlier = seen.where(F.col("batch") < batch_id).select("fetch_id", "pos")
            elems = elems.join(earlier, ["fetch_id", "pos"], "left_anti")
        elems.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        return self.spark.read.schema(elems.schema).parquet(f"{self.path}/batch={batch_id}")

    def touched(self, rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Ids whose accepted history may have changed with ``rows``, and that history.

        An id is touched when it occurs in any stored element of a fetch that ``rows`` belong to,
        because a late element can accept or reject its whole fetch. The history holds every
        stored element of those ids whose fetch is, as far as seen, wholly valid. Payloads stay where
        they are while the ids are few, or when all elements came with this batch. Rejected fetches are
        stored, because callers run several plans on the history.
        """
        seen = self.seen()
        only_batch = seen.where(F.col("batch") != batch_id).isEmpty()
        seen = seen.drop("batch")
        concerned = seen if only_batch else seen.join(rows.select("fetch_id").distinct(), "fetch_id", "left_semi")
        ids = concerned.where(F.col("id").isNotNull()).select("id").distinct().checkpoint()
        accepted = acceptance.accepted(seen, acceptance.rejected_fetches(seen).checkpoint()).where(F.col("id").isNotNull())
        if not only_batch:
            few = ids.limit(acceptance.BROADCAST_IDS + 1).count() <= acceptance.BROADCAST_IDS
            accepted = accepted.join(F.broadcast(ids) if few else ids, "id", "left_semi")
        return ids, accepted
