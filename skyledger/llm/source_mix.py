"""Mixing documents to target weights by iterative proportional fitting.

Words are counted for each combination of source, language and topic. Raking scales these counts to
the target share of each source, of each language and of each topic in turn until all hold at once.
Documents are then sampled with the probability that their combination's weight calls for.

The combinations stay a distributed table, so each source and each language has its own target, however
many there are and however few words they have.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.text import PADDING, WORD_BYTES, hash_spans, prepare, spans, stored, text_blocks

TOPICS = 8
ROUNDS = 15
BUCKETS = 128
# Vectors are summed as whole numbers of this unit, so the order of the documents does not matter.
UNIT = 2.0 ** -20
TOLERANCE = 1e-4
WHOLE_SHARE = 0.05
RATIO_RANGES = 1024
# Target shares are the present shares to this power, scaled to sum to 1: below 1, small groups gain.
POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def word_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words of each text in each bucket of their hashes."""
    starts, ends, first = spans(data, offsets, WORD_BYTES)
    words = np.diff(first)
    bucket = (hash_spans(data, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(np.repeat(np.arange(len(words)) * BUCKETS, words) + bucket, minlength=len(words) * BUCKETS).reshape(-1, BUCKETS)
    return counts


def word_use(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word count and hashed word frequencies of each text."""
    counts = word_counts(data, offsets)
    return counts.sum(axis=1), frequencies(counts)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Square roots of the shares of each row's counts."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None])


@dataclass(frozen=True)
class Topics:
    """Clusters of word use relative to what is usual in a document's language."""

    usual: dict[str | None, np.ndarray]
    overall: np.ndarray
    centres: np.ndarray

    def relative(self, vectors: np.ndarray, langs: list[str | None]) -> np.ndarray:
        """Word use of each document less what is usual in its language."""
        return vectors - np.stack([self.usual.get(lang, self.overall) for lang in langs])

    def assign(self, vectors: np.ndarray, langs: list[str | None]) -> np.ndarray:
        """The cluster of each document, by the angle between its own and the cluster's word use."""
        return (self.relative(vectors, langs) @ self.centres.T).argmax(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def measure(docs: DataFrame) -> DataFrame:
    """``source, lang, n_words, counts`` of each document with words; ``counts`` are those of :func:`word_counts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch):
                counts = word_counts(data, offsets).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("source")[start:end], batch.column("lang")[start:end], pa.array(counts.sum(axis=1, dtype=np.int64)),
                     pa.array([row.tobytes() for row in counts], pa.binary())], names=["source", "lang", "n_words", "counts"])

    return docs.select("source", "lang", "text").mapInArrow(run, "source string, lang string, n_words long, counts binary").where("n_words > 0")


def _vectors(rows: list[bytes]) -> np.ndarray:
    return frequencies(np.frombuffer(b"".join(rows), dtype=np.int32).reshape(-1, BUCKETS))


Place = Callable[[np.ndarray, list[str | None]], tuple[list[str | None], np.ndarray]]


def _sums(measured: DataFrame, place: Place) -> dict[str | None, np.ndarray]:
    """Sums of vectors by name over all documents, with the number of documents as last entry.

    ``place`` turns word frequencies and languages into names and the vectors to sum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            if len(batch):
                names, vectors = place(_vectors(batch.column("counts").to_pylist()), batch.column("lang").to_pylist())
                index = {name: k for k, name in enumerate(dict.fromkeys(names))}
                member = np.arange(len(index))[:, None] == np.array([index[name] for name in names])
                whole = np.column_stack((np.rint(vectors / UNIT), np.ones(len(names))))
                for name, row in zip(index, (member.astype(float) @ whole).astype(np.int64)):
                    totals[name] = totals.get(name, 0) + row
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array([name for name in totals for _ in range(BUCKETS + 1)], pa.string()),
                 pa.array(np.tile(np.arange(BUCKETS + 1, dtype=np.int32), len(totals))), pa.array(np.concatenate([*totals.values()]))],
                names=["name", "bucket", "total"])

    table = measured.select("lang", "counts").mapInArrow(run, "name string, bucket int, total long").groupBy("name", "bucket").agg(
        F.sum("total").alias("total")).toArrow()
    sums: dict[str | None, np.ndarray] = {}
    for name, bucket, total in zip(*(table.column(c).to_pylist() for c in ("name", "bucket", "total"))):
        sums.setdefault(name, np.zeros(BUCKETS + 1))[bucket] = total if bucket == BUCKETS else total * UNIT
    return sums


def learn_topics(measured: DataFrame, topics: int = TOPICS) -> Topics:
    """Cluster the word use of all documents, given as :func:`measure` returns them."""
    sums = _sums(measured, lambda vectors, langs: (langs, vectors))
    if not sums:
        return Topics({}, np.zeros(BUCKETS), np.zeros((1, BUCKETS)))
    total = sum(sums.values())
    known = Topics({lang: row[:-1] / row[-1] for lang, row in sums.items()}, total[:-1] / total[-1], np.zeros((1, BUCKETS)))
    name = F.xxhash64("lang", "counts")
    names = [row[0] for row in measured.select(name.alias("name")).distinct().orderBy("name").limit(topics).collect()]
    first = measured.where(name.isin(names)).select("lang", "counts").distinct().orderBy(name).collect()
    known = replace(known, centres=_unit(known.relative(_vectors([bytes(r.counts) for r in first]), [r.lang for r in first])))
    for _ in range(ROUNDS):

        def nearest(vectors: np.ndarray, langs: list[str | None], known: Topics = known) -> tuple[list[str | None], np.ndarray]:
            return [*map(str, known.assign(vectors, langs).tolist())], _unit(known.relative(vectors, langs))

        sums = _sums(measured, nearest)
        moved = _unit(np.stack([sums[str(k)][:-1] if str(k) in sums else centre for k, centre in enumerate(known.centres)]))
        if np.allclose(moved, known.centres, atol=1e-6):
            break
        known = replace(known, centres=moved)
    return known


def count_words(measured: DataFrame, topics: Topics) -> DataFrame:
    """``source, lang, topic, words``: all words by combination."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                topic = topics.assign(_vectors(batch.column("counts").to_pylist()), batch.column("lang").to_pylist())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("source", "lang", "n_words")), pa.array(topic.astype(np.int32))],
                                                 names=["source", "lang", "n_words", "topic"])

    return measured.mapInArrow(run, "source string, lang string, n_words long, topic int").groupBy("source", "lang", "topic").agg(
        F.sum("n_words").alias("words"))


def tempered(cells: DataFrame, powers: dict[str, float]) -> DataFrame:
    """Add the target shares ``want_source``, ``want_lang`` and ``want_topic`` to word counts by combination.

    They are the present shares to the axis' power, scaled to sum to 1.
    """
    for axis in POWERS:
        shares = cells.groupBy(F.col(axis).alias("_name")).agg(F.pow(F.sum("words"), F.lit(powers[axis])).alias("_share"))
        total = shares.agg(F.sum("_share")).first()[0] or 1.0
        cells = cells.join(shares, F.col(axis).eqNullSafe(F.col("_name"))).withColumn(f"want_{axis}", F.col("_share") / total).drop("_name", "_share")
    return cells


def rake(cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``weight``: the share of each combination, scaled until the sums along each axis meet its targets.

    A round fits each axis once; rounds go on until no share was off by more than ``tolerance`` of its
    target before it was fitted. Targets that contradict each other cannot all be met: once a round
    comes no closer, its weights stand, and these meet the last axis exactly.
    """
    total = cells.agg(F.sum("words")).first()[0] or 1
    cells, before = stored(cells.withColumn("weight", F.col("words") / F.lit(float(total))), "weights"), math.inf
    while True:
        cells = cells.withColumn("_error", F.lit(0.0))
        for axis in POWERS:
            sums = cells.groupBy(F.col(axis).alias("_name")).agg(F.sum("weight").alias("_have"))
            factor = F.when(F.col("_have") > 0, F.col(f"want_{axis}") / F.col("_have")).otherwise(1.0)
            cells = cells.join(sums, F.col(axis).eqNullSafe(F.col("_name"))).withColumns(
                {"weight": F.col("weight") * factor, "_error": F.greatest("_error", F.abs(factor - 1))}).drop("_name", "_have")
        cells = stored(cells, "weights")
        error = cells.agg(F.max("_error")).first()[0] or 0.0
        if error <= tolerance or error > 0.999 * before:
            return cells.drop("_error")
        before = error


def _ratio_at(cells: DataFrame, room: float) -> float:
    """The highest ``ratio`` down to which combinations hold more than ``room`` words, or the least one.

    Words are summed over ranges of the ratio, and the range that holds the answer is split again.
    """
    low, high = cells.agg(F.min("ratio"), F.max("ratio")).first()
    while low is not None and low < high:
        part = F.floor((F.col("ratio") - low) / F.lit(high - low) * RATIO_RANGES)
        ranges = (cells.where(F.col("ratio").between(low, high)).groupBy(part.alias("part"))
                  .agg(F.sum("words").alias("words"), F.min("ratio").alias("low"), F.max("ratio").alias("high")).orderBy(F.desc("part")).collect())
        for r in ranges:
            low, high = r.low, r.high
            if r.words > room:
                break
            room -= r.words
    return low or 0.0


def probabilities(cells: DataFrame, whole_share: float = WHOLE_SHARE) -> DataFrame:
    """``source, lang, topic, probability``: the sampling probability of each combination.

    Those with the highest weight against their words are taken whole, until they hold more than
    ``whole_share`` of all words; all others follow their weight in proportion.
    """
    cells = cells.withColumn("ratio", F.col("weight") / F.col("words"))
    scale = _ratio_at(cells, whole_share * (cells.agg(F.sum("words")).first()[0] or 0))
    rate = F.least(F.lit(1.0), F.col("ratio") / scale) if scale > 0 else F.lit(0.0)
    return cells.select("source", "lang", "topic", rate.alias("probability"))


@dataclass(frozen=True)
class Mix:
    """Topics, and the sampling probability of each combination of source, language and topic."""

    topics: Topics
    rates: DataFrame


_ADDED = {"_topic": T.IntegerType(), "_n_words": T.LongType()}


def describe(docs: DataFrame, topics: Topics) -> DataFrame:
    """Add ``_topic`` and ``_n_words`` to documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, parts = batch.column("lang").to_pylist(), []
            for start, end, data, offsets in text_blocks(batch):
                words, vectors = word_use(data, offsets)
                parts.append((topics.assign(vectors, langs[start:end]).astype(np.int32), words.astype(np.int64)))
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.concatenate(x)) for x in zip(*parts))],
                                                 names=[*batch.schema.names, *_ADDED])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *(T.StructField(k, v) for k, v in _ADDED.items())]))


def learn_mix(docs: DataFrame, powers: dict[str, float] | None = None) -> Mix:
    """Count all words by source, language and topic, and rake them to tempered shares."""
    powers = POWERS | (powers or {})
    prepare(docs.sparkSession)
    measured = stored(measure(docs), "word-use")
    topics = learn_topics(measured)
    cells = stored(count_words(measured, topics), "word-counts")
    return Mix(topics, stored(probabilities(rake(tempered(cells, powers))), "sampling-rates"))


def sample_documents(docs: DataFrame, mix: Mix, key: str = "doc_id") -> DataFrame:
    """Add ``_topic``, ``_n_words``, ``_probability`` and ``_sampled`` to documents.

    ``docs`` has the columns ``text``, ``source``, ``lang`` and ``key``. Null is a source or language like
    any other. A document without words has the probability 0, and one of a combination that the mix does
    not know has 1. The decision depends on the key's hash
    alone, so repeated runs and repeated rows agree.
    """
    chance = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 40)) / F.lit(1 << 40)
    rates = mix.rates.select(*(F.col(c).alias(f"_rate_{c}") for c in mix.rates.columns))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_rate_{axis}")) for axis, c in (("source", "source"), ("lang", "lang"), ("topic", "_topic"))))
    rate = F.when(F.col("_n_words") > 0, F.coalesce("_rate_probability", F.lit(1.0))).otherwise(0.0)
    described = describe(docs, mix.topics).join(rates, same, "left").withColumn("_probability", rate).drop(*rates.columns)
    return described.withColumn("_sampled", chance < F.col("_probability"))
