"""Language identification by cross-parsing.

A suffix automaton of sample text for each language knows every substring of that text. Parsing a
document greedily into the longest phrases that a language's sample holds takes few phrases where the
language fits; the language whose phrases cost the fewest bits wins. All pieces of many documents step
through the automata of all languages at once, as array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import PADDING, byte_set, prepare, text_blocks

SAMPLE_BYTES = 30_000
SAMPLE_TEXTS = 60
TEXT_PIECES = 8
PIECE_BYTES = 256
UNKNOWN = "und"

_SPACE = 32
_LETTERS = byte_set(bytes(range(97, 123)) + bytes(range(128, 256)))


def suffix_automaton(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions of the automaton of all substrings, one row for each state, -1 where none exists."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols.tolist():
        new, at = len(step), last
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
        last = new
    table = np.full((len(step), alphabet), -1, dtype=np.int64)
    for state, targets in enumerate(step):
        table[state, list(targets)] = list(targets.values())
    return table


@dataclass(frozen=True)
class Languages:
    """Automata of all languages in one table.

    An entry is twice the next state's position, plus one where a phrase ended before this symbol.
    """

    names: list[str]
    codes: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    phrase_cost: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, bytes]) -> Languages:
        """Build the automata from normalised text of each language."""
        names = sorted(samples)
        used = np.unique(np.frombuffer(b"".join(samples.values()), dtype=np.uint8))
        codes = np.full(256, len(used), dtype=np.uint8)
        codes[used] = np.arange(len(used))
        parts, roots, width, size = [], [], len(used) + 1, 0
        for name in names:
            table = suffix_automaton(codes[np.frombuffer(samples[name], dtype=np.uint8)], width)
            ended = table < 0
            restart = np.maximum(table[0], 0)
            moves = np.where(ended, restart, table) * width + size
            parts.append((2 * moves + ended).ravel())
            roots.append(size)
            size += table.size
        kind = np.int32 if 2 * size < 2 ** 31 else np.int64
        cost = np.log([max(len(samples[name]), 2) for name in names])
        return cls(names, codes, np.concatenate(parts).astype(kind), np.array(roots, dtype=kind), cost)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that ended in each text, by language. Texts are parsed in pieces of bounded length."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE_BYTES)
        text_of = np.repeat(np.arange(len(sizes)), pieces)
        number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = offsets[text_of] + number * PIECE_BYTES
        lengths = np.minimum(sizes[text_of] - number * PIECE_BYTES, PIECE_BYTES)
        order = np.argsort(-lengths, kind="stable")
        starts, text_of = starts[order], text_of[order]
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(PIECE_BYTES), side="right")
        codes = self.codes[data]
        state = np.repeat(self.roots[:, None], len(starts), axis=1)
        ended = np.zeros(state.shape, dtype=np.int32)
        for at, count in enumerate(active.tolist()):
            if count == 0:
                break
            entry = self.table[state[:, :count] + codes[starts[:count] + at]]
            ended[:, :count] += entry & 1
            state[:, :count] = entry >> 1
        return np.stack([np.bincount(text_of, row, len(sizes)) for row in ended], axis=1)


def normalise(texts: pa.Array) -> pa.RecordBatch:
    """Lower-case texts with a space at both ends."""
    lower = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    return pa.RecordBatch.from_arrays([pc.binary_join_element_wise(" ", lower, " ", "")], names=["text"])


def letters_only(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of bytes that are no letters by one space."""
    letter = _LETTERS[data[:-PADDING]]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[offsets[:-1]] = True
    upto = np.concatenate(([0], np.cumsum(keep)))
    return np.where(letter, data[:-PADDING], _SPACE)[keep], upto[offsets]


def learn(docs: DataFrame, lang_column: str = "lang", id_column: str = "doc_id", text_column: str = "text") -> Languages | None:
    """Learn from about :data:`SAMPLE_TEXTS` texts of each language, chosen by their identifier's hash.

    The automaton of a language takes :data:`SAMPLE_BYTES` bytes, in equal parts from up to
    :data:`TEXT_PIECES` pieces of each text, which are spread evenly over it.
    Rows without a language or text are left out; without any other, there is no model.
    """
    prepare(docs.sparkSession)
    known = docs.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and length(text) > 0")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30) < F.lit(SAMPLE_TEXTS) / F.col("n")
    size = 4 * SAMPLE_BYTES // SAMPLE_TEXTS // TEXT_PIECES
    pieces = F.least(F.ceil(F.length("text") / size), F.lit(TEXT_PIECES))
    part = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda k: F.substring(
        F.col("text"), (F.floor(k * F.length("text") / pieces) + 1).cast("int"), F.lit(size))))
    chosen = known.join(F.broadcast(counts), "lang").where(share).select("lang", part.alias("text")).toPandas()
    samples = {}
    for name, texts in chosen.groupby("lang")["text"]:
        batch = normalise(pa.array(texts))
        parts = [letters_only(data, offsets) for _, _, data, offsets in text_blocks(batch)]
        room = -(-SAMPLE_BYTES // len(texts))
        samples[name] = b"".join(data[a:min(b, a + room)].tobytes() for data, offsets in parts
                                 for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    return Languages.learn(samples) if samples else None


def identify(docs: DataFrame, languages: Languages | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The identifier, ``lang_pred`` and ``score``, the share of the winner when phrase costs are read as code lengths.

    A null text, one without letters, and every text if no language was learned gets ``und`` and 0.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(normalise(batch.column("text"))):
                letters, bounds = letters_only(data, offsets)
                ids, texts = batch.column("doc_id")[start:end], batch.column("text")[start:end]
                if languages is None:
                    names, score = [UNKNOWN] * len(ids), np.zeros(len(ids))
                else:
                    cost = languages.phrases(letters, bounds) * languages.phrase_cost
                    best = cost.argmin(axis=1)
                    score = 1 / np.exp(cost.min(axis=1)[:, None] - cost).sum(axis=1)
                    names = [languages.names[i] for i in best.tolist()]
                    plain = np.add.reduceat((letters >= 97) & (letters < 123), bounds[:-1])
                    for i in np.flatnonzero(plain == 0).tolist():
                        if not any(map(str.isalpha, texts[i].as_py() or "")):
                            names[i], score[i] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(score)],
                                                 names=["doc_id", "lang_pred", "score"])

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")
