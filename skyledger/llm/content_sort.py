"""Exact duplicates by content sort.

Sampled splitters range-partition the texts, each partition is sorted, and equal texts end up next to
each other. Texts are ordered by their first characters and then by their digest, so the splitters that
Spark samples stay short; neighbours are compared whole. The row identifier is the last sort key, so a
text shared by a large part of all rows spreads over as many partitions as its rows fill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import prepare, stored

SPLITTER_CHARACTERS = 32

_RUNS = "id long, text_sha256 string, part int, leader long, run_size long, edge boolean"


def _runs(rows: list[pa.RecordBatch], starts: list[int], edge: int | None) -> pa.RecordBatch:
    """Give each row its run's first identifier and size; ``edge`` is the run at a partition's border."""
    table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
    sizes = np.diff([*starts, len(table)])
    ids = table.column("id")
    at_edge = np.zeros(len(starts), dtype=bool)
    if edge is not None:
        at_edge[edge] = True
    columns = [ids, table.column("text_sha256"), table.column("part"), ids.take(pa.array(np.repeat(starts, sizes))),
               pa.array(np.repeat(sizes, sizes)), pa.array(np.repeat(at_edge, sizes))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "text_sha256", "part", "leader", "run_size", "edge"])


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace sorted texts by runs of equal neighbours within this partition.

    Only the run that is still open is held back, without its text. The partition's first and last
    run are marked, because they may go on in another partition.
    """
    held: list[pa.RecordBatch] = []
    last_text, first = None, True
    for batch in batches:
        n = len(batch)
        if n == 0:
            continue
        texts, rows = batch.column("content"), batch.select(["id", "text_sha256", "part"])
        starts = np.flatnonzero(np.asarray(pc.not_equal(texts[1:], texts[:-1]))) + 1
        if not held or texts[0].as_py() != last_text:
            starts = np.concatenate(([0], starts))
        last_text = texts[n - 1].as_py()
        if starts.size and (held or starts.size > 1):
            before = sum(map(len, held))
            closed = [0] * bool(held) + (starts[:-1] + before).tolist()
            yield _runs([*held, rows[:starts[-1]]], closed, 0 if first else None)
            first, held = False, []
        held.append(rows[starts[-1]:] if starts.size else rows)
    if held:
        yield _runs(held, [0], 0)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group rows with equal texts; one row for each input row.

    Columns: the identifier, ``keep_id`` (the group's largest identifier), ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when all their characters are; a null text equals an empty one. If
    the kept identifier occurs more than once in its group, all its rows count as kept. An empty table
    gives an empty result. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    content = docs.select(F.col(id_column).cast("long").alias("id"),
                          F.coalesce(F.col(text_column), F.lit("")).alias("content"))
    content = content.select("*", F.left("content", F.lit(SPLITTER_CHARACTERS)).alias("head"), F.sha2("content", 256).alias("text_sha256"))
    order = [F.col("head"), F.col("text_sha256"), F.col("id").desc_nulls_last()]
    ordered = (content.repartitionByRange(*order).sortWithinPartitions(*order)
               .select("id", "content", "text_sha256", F.spark_partition_id().alias("part")))
    runs = stored(ordered.mapInArrow(_mark_runs, _RUNS), "text-runs")
    # A group that spans partitions has a marked run in each of them. There are at most two such runs
    # in a partition, so the table that joins them has no more rows than there are partitions.
    borders = runs.where("edge").groupBy("text_sha256", "part").agg(
        F.max("leader").alias("leader"), F.max("run_size").alias("run_size"))
    spanning = borders.groupBy("text_sha256").agg(
        F.max("leader").alias("whole_leader"), F.sum("run_size").alias("whole_size"),
        F.count(F.lit(1)).alias("pieces")).where("pieces > 1").drop("pieces")
    keep = F.coalesce("whole_leader", "leader")
    return runs.join(F.broadcast(spanning), "text_sha256", "left").select(
        F.col("id").alias(id_column), keep.alias("keep_id"),
        F.coalesce("whole_size", "run_size").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def _run_starts(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """Keep the first of equal neighbours among a partition's sorted rows."""
    last_text = None
    for batch in batches:
        if len(batch) == 0:
            continue
        texts = batch.column("whole").field(text_at).fill_null("")
        starts = np.concatenate(([texts[0].as_py() != last_text], np.asarray(pc.not_equal(texts[1:], texts[:-1]), dtype=bool)))
        last_text = texts[len(texts) - 1].as_py()
        yield batch.filter(pa.array(starts))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the row with the largest identifier of each group of equal texts, with all its columns.

    Each partition first sorts its own rows and keeps one of equal texts, so at most one copy for each input
    partition is shuffled, however often a text occurs. All texts then move once. Of repeated rows with the same
    identifier and text, one stays; a null text equals an empty one. Other columns may have any name. An empty
    table stays empty.
    """
    prepare(docs.sparkSession)
    content, text_at = F.coalesce(F.col(text_column), F.lit("")), docs.columns.index(text_column)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("whole"), F.left(content, F.lit(SPLITTER_CHARACTERS)).alias("head"),
                       F.sha2(content, 256).alias("text_sha256"), F.col(id_column).cast("long").alias("id"))
    order = [F.col("head"), F.col("text_sha256"), F.col("id").desc_nulls_last()]

    def starts(sorted_rows: DataFrame) -> DataFrame:
        return sorted_rows.mapInArrow(lambda batches: _run_starts(batches, text_at), rows.schema)

    own = starts(rows.sortWithinPartitions(*order))
    return starts(own.repartitionByRange("head", "text_sha256").sortWithinPartitions(*order)).select("whole.*")
