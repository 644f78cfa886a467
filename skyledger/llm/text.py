"""Shared helpers: whole texts as byte arrays, word spans and hashes, and tables kept between steps.

Python tasks receive Arrow batches. The helpers read the UTF-8 bytes of a text column in place and
find and hash words with numpy, without a Python object per text or word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import checkpoint_dir, configure

BLOCK_BYTES = 2 << 20
BATCH_ROWS = 1000
PADDING = 8

WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"


def byte_set(members: bytes, invert: bool = False) -> np.ndarray:
    """A 256-entry lookup table that is True for ``members`` (or for all others)."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return ~table if invert else table


WORD_BYTES = byte_set(WHITE_SPACE, invert=True)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, with Arrow batches small enough for long texts."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = f"{checkpoint_dir(df.sparkSession)}/skyledger/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a batch into runs of whole texts: ``(first row, last row + 1, bytes, offsets)``.

    A run holds about ``size`` bytes, or a single longer text. Null texts count as empty. The byte
    array ends with :data:`PADDING` zero bytes that belong to no text.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        own = offsets[first:last + 1]
        block = np.zeros(int(own[-1] - own[0]) + PADDING, dtype=np.uint8)
        block[:-PADDING] = data[own[0]:own[-1]]
        yield first, last, block, own - own[0]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of bytes in the set ``member``, never across two texts.

    Returns their starts, their ends, and for each text the index of its first run (one entry more
    than texts, so runs of text ``i`` are ``first[i]:first[i + 1]``).
    """
    n = int(offsets[-1])
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = member[data[:n]]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if cuts.size:
        edges = np.insert(edges, np.repeat(np.searchsorted(edges, cuts), 2), np.repeat(cuts, 2))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight bytes at a time."""
    view = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    out = mix((ends - starts).astype(np.uint64))
    rows, at, left = slice(None), starts, ends - starts
    while at.size:
        unused = np.uint64(8) * (np.uint64(8) - np.clip(left, 1, 8).astype(np.uint64))
        part = (view[at] << unused) >> unused
        out[rows] = mix(out[rows] ^ part)
        longer = np.flatnonzero(left > 8)
        rows = longer if isinstance(rows, slice) else rows[longer]
        at, left = at[longer] + 8, left[longer] - 8
    return out


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` neighbouring words of one text.

    Returns for each word position the hash of the run starting there, and whether such a run exists.
    """
    n = len(hashes)
    out = np.zeros(n, dtype=np.uint64)
    if n >= width:
        for k in range(width):
            out[:n - width + 1] = mix(out[:n - width + 1] + hashes[k:n - width + 1 + k])
    ends = np.repeat(first[1:], np.diff(first))
    return out, np.arange(n) + width <= ends


def repeated(values: np.ndarray) -> np.ndarray:
    """True for each value that occurs more than once in the array."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if twice.size == 0:
        return np.zeros(len(values), dtype=bool)
    twice = twice[np.concatenate(([True], twice[1:] != twice[:-1]))]
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each range ``first[i]:first[i + 1]`` (0 for an empty range)."""
    total = np.zeros(len(values) + 1, dtype=np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """At most ``rows`` labelled identifiers, chosen by their hash, with their texts: ``id, text, label``.

    Repeated labels of one identifier count once, by their smallest value; null ones are left out.
    """
    chosen = (labels.where(F.col(label).isNotNull()).groupBy(F.col(id_column).alias("id"))
              .agg(F.min(label).alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id")
