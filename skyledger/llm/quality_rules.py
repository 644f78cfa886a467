"""Quality rules: fixed limits on text statistics and boosted trees that judge the rest.

One pass over the bytes of a text gives its statistics. Trees learned from a bounded sample of
labelled documents judge them; more symbols, repeats or repeated lines can never raise a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm import boosted_trees
from skyledger.llm.text import (PADDING, WORD_BYTES, byte_set, hash_spans, labelled_sample, mix, prepare, repeated,
                                spans, sums, text_blocks, windows)

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_SCORE = 0.5
TRAINING_ROWS = 10_000

_SYMBOLS = byte_set(b"#*$%&|<>")
_CAPITALS = byte_set(bytes(range(65, 91)))
_DIGITS = byte_set(b"0123456789")
_LINE_BYTES = byte_set(b"\n", invert=True)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each derived statistic with the direction in which it may move the score (0: either).
_FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_words": -1, "repeated_lines": -1,
             "distinct_words": 0, "capitals": 0, "digits": 0}
_RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, score double")


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the derived features of each text in a block, one row for each text."""
    body = data[:-PADDING]
    starts, ends, first = spans(data, offsets, WORD_BYTES)
    words = np.diff(first)
    text_of = np.repeat(np.arange(len(words), dtype=np.uint64), words)
    hashes = hash_spans(data, starts, ends)
    trail = sums((body & 0xC0) == 0x80, offsets)
    word_bytes = sums(ends - starts, first)

    triples, whole = windows(hashes + mix(text_of), first, 3)
    again = np.zeros(len(triples), dtype=bool)
    again[whole] = repeated(triples[whole])
    covered = again.copy()
    covered[1:] |= again[:-1]
    covered[2:] |= again[:-2]

    line_starts, line_ends, line_first = spans(data, offsets, _LINE_BYTES)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(len(words)), np.diff(line_first))[full]
    lines = hash_spans(data, line_starts[full], line_ends[full]) + mix(line_text.astype(np.uint64))
    once = np.unique(lines, return_index=True)[1]
    counts = np.stack([words, word_bytes - trail, sums(_SYMBOLS[body], offsets),
                       np.bincount(line_text, minlength=len(words)) - np.bincount(line_text[once], minlength=len(words)),
                       sums(covered, first)], axis=1).astype(np.int64)

    least, size = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    single = sums(~repeated(hashes + mix(text_of)), first)
    features = np.stack([np.log1p(words), counts[:, 1] / least, counts[:, 2] / least, counts[:, 4] / least,
                         counts[:, 3] / np.maximum(np.bincount(line_text, minlength=len(words)), 1), single / least,
                         sums(_CAPITALS[body], offsets) / size, sums(_DIGITS[body], offsets) / size], axis=1)
    return counts, features


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> boosted_trees.Trees | None:
    """Fit the trees on at most ``rows`` labelled documents; None if these lack one of the two classes."""
    prepare(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch):
                features = statistics(data, offsets)[1]
                yield pa.RecordBatch.from_arrays([pa.array(features.tolist(), pa.list_(pa.float64())),
                                                  batch.column("label")[start:end].cast(pa.int32())], names=["features", "label"])

    sample = labelled_sample(docs, labels, label, rows).mapInArrow(measure, "features array<double>, label int").toPandas()
    if sample["label"].nunique() < 2:
        return None
    return boosted_trees.fit(np.array(sample["features"].tolist()), sample["label"].to_numpy(dtype=float),
                             np.array(list(_FEATURES.values())))


def _judge(model: boosted_trees.Trees | None) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]:
    def judge(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        counts, features = statistics(data, offsets)
        failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
        score = model.score(features) if model else np.ones(len(counts))
        return counts, failed, ~failed & (score >= KEEP_SCORE), score

    return judge


def judge_documents(docs: DataFrame, model: boosted_trees.Trees | None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics, base verdict, score and final verdict of each row.

    A null or empty text has no words and fails. Without a model, the fixed limits alone decide.
    """
    prepare(docs.sparkSession)
    judge = _judge(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch):
                counts, failed, kept, score = judge(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(kept), pa.array(score)],
                    names=["doc_id", *_COUNTS, "base_failed", "kept", "score"])

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(run, _RESULT)


def keep_good_documents(docs: DataFrame, model: boosted_trees.Trees | None, text_column: str = "text") -> DataFrame:
    """The rows whose texts pass, with all their columns, in one pass without a shuffle."""
    prepare(docs.sparkSession)
    judge = _judge(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(data, offsets)[2] for _, _, data, offsets in text_blocks(batch, text_column)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(run, docs.schema)
