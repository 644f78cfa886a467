"""Packing of tokenised documents into fixed-length training sequences.

Documents are placed online by the sum-of-squares rule: a level array counts the partly filled
sequences at each fill level, and a piece goes to the level that leaves the smallest sum of squared
counts. This keeps the fill levels varied, so a piece that completes a sequence is usually at hand.
Each task packs the documents of its own input partition, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.llm.text import PADDING, byte_set, hash_spans, prepare, text_blocks

END_ID = 1
SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
CACHED_WORDS = 500_000

# The split pattern that belongs to the vocabulary's rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Each vocabulary adds this token behind its ranked ones.
ADDED_TOKEN = b"<|endoftext|>"

_LETTERS = byte_set(bytes(range(65, 91)) + bytes(range(97, 123)))
_MARKS = byte_set(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a text may be cut without changing its token ids.

    The split pattern never joins a letter with a following space or punctuation mark, so each text
    is cut before such characters (and at its own ends).
    """
    body = data[:-PADDING]
    spaces = np.flatnonzero(body == 32)
    spaces = spaces[spaces > 1]
    before, lead = body[spaces - 1], body[spaces - 2]
    # Two-byte characters from U+00C0 on hold no white space; longer ones may.
    plain = (before > 32) & (before < 127) | (before >= 128) & (before < 192) & (lead >= 0xC3) & (lead < 0xE0)
    marks = np.flatnonzero(_MARKS[body[1:]] & _LETTERS[body[:-1]]) + 1 if len(body) else spaces
    return np.unique(np.concatenate((offsets, spaces[plain], marks)))


def added_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where :data:`ADDED_TOKEN` starts, never across two texts."""
    found = np.array([m.start() for m in re.finditer(re.escape(ADDED_TOKEN), data.tobytes())], dtype=np.int64)
    return found[np.searchsorted(offsets, found, side="right") == np.searchsorted(offsets, found + len(ADDED_TOKEN), side="left")]


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    Texts are cut at the added token, which has its own id.

    ``path`` is a byte-level vocabulary's rank file. Distinct words are kept until there are
    :data:`CACHED_WORDS` of them; then the store starts anew.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._added_id = len(ranks)
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[int, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._bounds = np.zeros(1, dtype=np.int64)

    def _find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rows of distinct words in the store; unknown words are encoded first."""
        rows = self._rows
        found = np.array([rows.get(key, -1) for key in keys.tolist()], dtype=np.int64)
        new = np.flatnonzero(found < 0)
        if new.size:
            raw, encode = data.tobytes(), self._encoding.encode_ordinary
            words = (raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist()))
            ids = [[self._added_id] if word == ADDED_TOKEN else encode(word.decode()) for word in words]
            found[new] = np.arange(len(rows), len(rows) + len(new))
            rows.update(zip(keys[new].tolist(), found[new].tolist()))
            ends_ = np.cumsum([len(x) for x in ids]) + self._bounds[-1]
            self._bounds = np.concatenate((self._bounds, ends_))
            self._ids = np.concatenate((self._ids, np.array([i for x in ids for i in x], dtype=np.uint32)))
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a block and each text's offset in them."""
        if len(self._rows) > CACHED_WORDS:
            self._clear()
        cuts, added = word_cuts(data, offsets), added_tokens(data, offsets)
        if added.size:
            last = added[np.maximum(np.searchsorted(added, cuts, side="right") - 1, 0)]
            outside = (cuts <= last) | (cuts >= last + len(ADDED_TOKEN))
            cuts = np.unique(np.concatenate((cuts[outside], added, added + len(ADDED_TOKEN))))
        starts, ends = cuts[:-1], cuts[1:]
        codes, keys = pd.factorize(hash_spans(data, starts, ends))
        example = np.zeros(len(keys), dtype=np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        rows = self._find(data, starts[example], ends[example], keys)[codes]
        begin, count = self._bounds[rows], self._bounds[rows + 1] - self._bounds[rows]
        upto = np.concatenate(([0], np.cumsum(count)))
        ids = self._ids[np.repeat(begin - upto[:-1], count) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(cuts, offsets)]


class SequencePacker:
    """Sum-of-squares placement into sequences of ``size`` tokens.

    Documents longer than a sequence are cut into full sequences first. When more than
    :data:`OPEN_SEQUENCES` are partly filled, and at the end, :meth:`drain` joins these by cutting
    pieces, so at most one sequence of a task stays partly filled for good.
    """

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.levels = np.zeros(size, dtype=np.int64)  # partly filled sequences by fill level
        self.open: dict[int, list[list[tuple]]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def _level(self, length: int) -> int:
        """The fill level (0: a new sequence) that adds least to the sum of squared counts."""
        counts = self.levels
        used = np.flatnonzero(counts[1:self.size - length + 1]) + 1
        new = 2 * counts[length] + 1
        if used.size == 0:
            return 0
        after = used + length
        arriving = np.where(after < self.size, 2 * counts[after % self.size] + 1, 0)
        change = arriving - 2 * counts[used] + 1
        best = len(change) - 1 - int(np.argmin(change[::-1]))
        return int(used[best]) if change[best] <= new else 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place all ids of one document."""
        full = len(ids) - len(ids) % self.size
        for start in range(0, full, self.size):
            self._close([(doc_id, start, ids[start:start + self.size], len(ids))])
        rest = ids[full:]
        if len(rest) == 0:
            return
        level = self._level(len(rest))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append((doc_id, full, rest, len(ids)))
        level += len(rest)
        if level == self.size:
            self._close(pieces)
        else:
            self.levels[level] += 1
            self.open.setdefault(level, []).append(pieces)
            if self.levels.sum() > OPEN_SEQUENCES:
                self.drain()

    def drain(self) -> None:
        """Join all partly filled sequences into full ones and one rest."""
        current, room = [], self.size
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                for doc_id, start, ids, doc_tokens in pieces:
                    while len(ids):
                        part = ids[:room]
                        current.append((doc_id, start, part, doc_tokens))
                        ids, start, room = ids[len(part):], start + len(part), room - len(part)
                        if room == 0:
                            self._close(current)
                            current, room = [], self.size
        if current:
            self._close(current)
        self.levels[:] = 0
        self.open.clear()

    def take(self) -> pa.RecordBatch:
        """The pieces placed for good since the last call."""
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*self.rows)) or [[]] * len(kinds)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=[part.split()[0] for part in _PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``size`` tokens.

    One row for each piece of a document: the identifier, ``start`` (its document's ids before it),
    ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Each document ends with id 1, so a null or empty text is that id alone. Each id
    lies in exactly one piece. Repeated rows are packed as often as they occur. ``tokenizer_path`` is a
    rank file; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    prepare(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        packer = SequencePacker(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, last, data, offsets in text_blocks(batch):
                ids, bounds = tokenizer.encode(data, offsets)
                for i, begin, end in zip(range(first, last), bounds[:-1].tolist(), bounds[1:].tolist()):
                    packer.add(names[i], np.append(ids[begin:end], np.uint32(END_ID)))
                yield packer.take()
        packer.drain()
        yield packer.take()

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(pack, _PIECES)
