"""Document quality by attention over passages.

A document is a bag of passages. Every passage is encoded from its characters and words, gated
attention learned from document labels weighs the passages, and the weighted mean is scored. One bad
passage can so decide about a long document, although only whole documents were labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.text import (PADDING, WORD_BYTES, hash_spans, labelled_sample, mix, prepare, repeated, spans,
                                sums, text_blocks)

PASSAGE_WORDS = 64
TRAINING_ROWS = 4_000
TRAINING_PASSAGES = 32
GOOD_SCORE = 0.3
HIDDEN = 12

# Kinds of bytes whose neighbour pairs describe a passage's character make-up; all others are kind 0.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:", b"!?",
          b"'\"()-", b"#*", b"$%&", b"|", b"<>[]{}", b"@/\\_=+~^`", bytes(range(128, 256)))
_KIND = np.zeros(256, dtype=np.int64)
for _number, _members in enumerate(_KINDS, 1):
    _KIND[list(_members)] = _number
_PAIRS = (len(_KINDS) + 1) ** 2
WIDTH = _PAIRS + 4


def encode(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all passages and the index of each text's first passage.

    A passage is :data:`PASSAGE_WORDS` words; a text without words has one empty passage.
    """
    starts, ends, first = spans(data, offsets, WORD_BYTES)
    words = np.diff(first)
    passages = np.maximum(-(-words // PASSAGE_WORDS), 1)
    bag = np.concatenate(([0], np.cumsum(passages)))
    text_of = np.repeat(np.arange(len(words)), passages)
    number = np.arange(bag[-1]) - bag[text_of]
    word_first = np.append(first[text_of] + number * PASSAGE_WORDS, len(starts))
    byte_first = np.where(number == 0, offsets[text_of], np.append(starts, offsets[-1])[word_first[:-1]])
    sizes = np.diff(np.append(byte_first, offsets[-1]))
    kinds = _KIND[data[:len(data) - PADDING + 1]]
    keys = kinds[:-1] * (len(_KINDS) + 1) + kinds[1:] + np.repeat(np.arange(bag[-1]) * _PAIRS, sizes)
    pairs = np.bincount(keys, minlength=bag[-1] * _PAIRS).reshape(-1, _PAIRS)
    out = np.zeros((bag[-1], WIDTH), dtype=np.float32)
    out[:, :_PAIRS] = np.sqrt(pairs / np.maximum(sizes, 1)[:, None])

    hashes = hash_spans(data, starts, ends)
    own = mix(np.repeat(np.arange(bag[-1], dtype=np.uint64), np.diff(word_first)))
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    least = np.maximum(np.diff(word_first), 1)
    out[:, _PAIRS] = sums(same, word_first) / least
    out[:, _PAIRS + 1] = sums(repeated(hashes + own), word_first) / least
    out[:, _PAIRS + 2] = np.log1p(sums(ends - starts, word_first) / least)
    out[:, _PAIRS + 3] = np.diff(word_first) / PASSAGE_WORDS
    return out, bag


@dataclass
class Attention:
    """Weights of the passage encoder, the gated attention and the document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, vectors: np.ndarray, bag: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(bag)
        hidden = np.tanh(vectors @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        logit = (value * gate) @ w["attend"]
        grown = np.exp(logit - np.repeat(np.maximum.reduceat(logit, bag[:-1]), sizes))
        share = grown / np.repeat(np.add.reduceat(grown, bag[:-1]), sizes)
        whole = np.add.reduceat(share[:, None] * hidden, bag[:-1])
        score = 1 / (1 + np.exp(-(whole @ w["score"] + w["score_bias"])))
        return {"hidden": hidden, "value": value, "gate": gate, "share": share, "whole": whole, "score": score}

    def score(self, vectors: np.ndarray, bag: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        return self._forward((vectors - self.mean) / self.scale, bag)["score"]

    def _gradient(self, vectors: np.ndarray, bag: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes, x = self.weights, np.diff(bag), self._forward(vectors, bag)
        error = (x["score"] - labels) / len(labels)
        per_passage = np.repeat(error, sizes)[:, None] * w["score"]
        d_share = (x["hidden"] * per_passage).sum(axis=1)
        mean = np.repeat(np.add.reduceat(x["share"] * d_share, bag[:-1]), sizes)
        d_logit = (x["share"] * (d_share - mean))[:, None]
        d_value = d_logit * w["attend"] * x["gate"] * (1 - x["value"] ** 2)
        d_gate = d_logit * w["attend"] * x["value"] * x["gate"] * (1 - x["gate"])
        d_hidden = x["share"][:, None] * per_passage + d_value @ w["value"].T + d_gate @ w["gate"].T
        d_encode = d_hidden * (1 - x["hidden"] ** 2)
        return {"encode": vectors.T @ d_encode, "encode_bias": d_encode.sum(axis=0), "value": x["hidden"].T @ d_value,
                "gate": x["hidden"].T @ d_gate, "attend": (x["value"] * x["gate"]).T @ d_logit[:, 0],
                "score": x["whole"].T @ error, "score_bias": error.sum(keepdims=True)}

    @classmethod
    def fit(cls, vectors: np.ndarray, bag: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.02,
            decay: float = 1e-3, seed: int = 7) -> Attention:
        """Learn all weights together from document labels, by Adam on the logistic loss."""
        random = np.random.default_rng(seed)
        shapes = {"encode": (vectors.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, HIDDEN),
                  "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
        weights = {name: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32) for name, shape in shapes.items()}
        model = cls(vectors.mean(axis=0), vectors.std(axis=0) + 0.02, weights)
        vectors = (vectors - model.mean) / model.scale
        first = {name: np.zeros_like(w) for name, w in weights.items()}
        second = {name: np.zeros_like(w) for name, w in weights.items()}
        for step in range(1, steps + 1):
            for name, slope in model._gradient(vectors, bag, labels).items():
                slope = slope + decay * weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope ** 2
                weights[name] -= (rate * (first[name] / (1 - 0.9 ** step))
                                  / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Attention | None:
    """Fit on at most ``rows`` labelled documents; None if these lack one of the two classes.

    A training document gives up to :data:`TRAINING_PASSAGES` passages, evenly spaced over its whole text.
    """
    prepare(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch):
                vectors, bag = encode(data, offsets)
                chosen = [vectors[np.unique(np.linspace(a, b - 1, min(b - a, TRAINING_PASSAGES)).astype(int))]
                          for a, b in zip(bag[:-1].tolist(), bag[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in chosen], pa.binary()),
                                                  batch.column("label")[start:end].cast(pa.int32())], names=["passages", "label"])

    sample = labelled_sample(docs, labels, label, rows).mapInArrow(measure, "passages binary, label int").toPandas()
    if sample["label"].nunique() < 2:
        return None
    vectors = [np.frombuffer(x, dtype=np.float32).reshape(-1, WIDTH) for x in sample["passages"]]
    bag = np.concatenate(([0], np.cumsum([len(x) for x in vectors])))
    return Attention.fit(np.concatenate(vectors), bag, sample["label"].to_numpy(dtype=np.float32))


def score_documents(docs: DataFrame, model: Attention | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The identifier, ``score`` and ``predicted`` of each row.

    All passages of a text count. A null text equals an empty one, which is one empty passage. Without
    a model every score is 0.5.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch):
                score = model.score(*encode(data, offsets)).astype(np.float64) if model else np.full(end - start, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], pa.array(score), pa.array((score >= GOOD_SCORE).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(
        run, "doc_id long, score double, predicted int")
