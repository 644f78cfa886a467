"""Near-duplicate documents by an exact Jaccard join on word shingles.

Each shingle of a document flips one bit of a very wide sketch. The Hamming distance of two sketches is
at most the number of shingles that only one document has, and a similarity threshold limits that number
for documents of given sizes. If a sketch is cut into more bands than that, two similar documents must
agree in a band, so a join on bands misses none of them. As most bits are 0, a band is carried as the
exclusive or of its flipped bits' positions. Documents that share a band are compared by a narrow sketch,
and those whose Hamming distance allows it are verified on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import LOWER, WORD_BYTES, hash_spans, mix, prepare, spans, stored, text_blocks, windows
from skyledger.operators.graph import component_labels

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
SKETCH_BITS = 1024
BLOCK_ROWS = 4096
# Keys are shuffled with this many bits. Documents that meet by chance are told apart by their sketches.
KEY_BITS = 48


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; with fewer words than ``width``, all words are one."""
    lower = LOWER[data]
    starts, ends, first = spans(lower, offsets, WORD_BYTES)
    words = hash_spans(lower, starts, ends)
    shingles, _ = windows(words, first, width)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(shingles[a:b - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif a < b:
            yield windows(words[a:b], np.array([0, b - a]), b - a)[0][:1] ^ np.uint64(b - a)
        else:
            yield words[:0]


class Bands:
    """Cuts sketches into bands by size class.

    Sizes of similar documents differ by less than the ratio of two neighbouring class limits, so each
    document is filed under its own class and the next. All bands of a class have spare ones: at least
    one more than ``spare`` agree for similar documents. A document with at most ``spare`` thin bands,
    which hold fewer than two shingles, can therefore leave these out; otherwise it leaves out the empty
    ones if they are that few. Bands that agree are equally thin, so one that both file remains.
    """

    def __init__(self, percent: int):
        self.percent, self.limits = percent, [1]
        self._cuts: dict[int, tuple[np.ndarray, int]] = {}

    def size_class(self, size: int) -> int:
        while self.limits[-1] <= size:
            self.limits.append(max(self.limits[-1] + 1, -(-self.limits[-1] * 100 // self.percent)))
        return int(np.searchsorted(self.limits, size, side="right"))

    def cuts(self, group: int) -> tuple[np.ndarray, int]:
        """Borders of the bands of a class and the number of spare bands."""
        if group not in self._cuts:
            while len(self.limits) <= group:
                self.size_class(self.limits[-1])
            largest = self.limits[group] - 1
            apart = 2 * largest * (100 - self.percent) // (100 + self.percent)
            spare = 1 + apart // 10 if apart else 0
            borders = [(k << 64) // (apart + 1 + spare) for k in range(1, apart + 1 + spare)]
            self._cuts[group] = np.array(borders, dtype=np.uint64), spare
        return self._cuts[group]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Join keys of one document. Sets too small to differ and still be similar have none."""
        out = []
        parity = np.zeros(len(shingles) + 1, dtype=np.uint64)
        np.bitwise_xor.accumulate(shingles, out=parity[1:])
        own = self.size_class(len(shingles))
        for group in (own, own + 1):
            borders, spare = self.cuts(group)
            if borders.size:
                at = np.concatenate(([0], np.searchsorted(shingles, borders), [len(shingles)]))
                held = np.diff(at)
                least = next((n for n in (2, 1) if np.count_nonzero(held < n) <= spare), 0)
                band = np.flatnonzero(held >= least)
                out.append(mix((parity[at[1:]] ^ parity[at[:-1]])[band] + mix(band.astype(np.uint64) + np.uint64(group << 32))))
        return np.concatenate(out) if out else shingles[:0]


def _signature(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles)).astype(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles that fall on each of :data:`SKETCH_BITS` bits."""
    return np.packbits(np.bincount(shingles % np.uint64(SKETCH_BITS), minlength=SKETCH_BITS) & 1).tobytes()


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, signature, sketch`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch):
                sets = list(shingle_sets(data, offsets, width))
                columns = [batch.column("doc_id")[start:end], pa.array(list(map(len, sets)), pa.int64()),
                           pa.array(list(map(_signature, sets)), pa.int64()), pa.array(list(map(_sketch, sets)), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "signature", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, signature long, sketch binary")


def _filed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``key, doc_id`` for each key of each distinct set of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch):
                keys, names = [], []
                for doc_id, shingles in zip(batch.column("doc_id")[start:end].to_pylist(), shingle_sets(data, offsets, width)):
                    if len(shingles) and (name := _signature(shingles)) not in seen:
                        seen.add(name)
                        keys.append(bands.keys(shingles))
                        names.append(np.full(len(keys[-1]), doc_id, np.int64))
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array((np.concatenate(keys) >> np.uint64(64 - KEY_BITS)).astype(np.int64)), pa.array(np.concatenate(names))],
                                                     names=["key", "doc_id"])

    return docs.where("doc_id is not null").mapInArrow(run, "key long, doc_id long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, drop those whose key occurs once."""
    held, before = None, False
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if len(batch) == 0:
            continue
        keys = batch.column("key").to_numpy()
        same = keys[1:] == keys[:-1]
        as_before = np.concatenate(([before], same))
        yield batch[:-1].filter(pa.array(as_before[:-1] | same))
        held, before = batch[-1:], bool(as_before[-1])
    if held is not None and before:
        yield held


def _verify(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose shingle sets are similar enough.

    Texts travel to their pairs, because they take less room than their shingles' hashes. The pairs of one ``src`` lie
    together in blocks of bounded size, and its text is sent once to each block. The identifiers are written before they
    meet the texts, so Spark knows their size: while they are few, texts without a pair stay where they are.
    """
    pairs = stored(pairs, "candidates")
    sizes = pairs.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    blocks = sizes.select("src", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    members = pairs.join(sizes, "src").select("src", F.pmod(F.xxhash64("dst"), "blocks").alias("block"), "dst")
    wanted = stored(members.unionByName(blocks, allowMissingColumns=True), "wanted-texts").withColumn("doc_id", F.coalesce("dst", "src"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, before = None, None
        for batch in batches:
            sets = (s for _, _, data, offsets in text_blocks(batch) for s in shingle_sets(data, offsets, width))
            found = []
            for src, block, dst, own in zip(*(batch.column(c).to_pylist() for c in ("src", "block", "dst")), sets):
                # An identifier that several rows have counts once.
                if before == (before := (src, block, dst)):
                    continue
                if dst is None:
                    hub = own
                    continue
                both = np.sort(np.concatenate((hub, own)))
                common = np.count_nonzero(both[1:] == both[:-1])
                if 100 * common >= percent * (len(both) - common):
                    found.append((src, dst))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["src", "dst"])

    together = texts.join(wanted, "doc_id").select("src", "block", "dst", "text").repartition("src", "block")
    return together.sortWithinPartitions("src", "block", F.col("dst").asc_nulls_first()).mapInArrow(run, "src long, dst long")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose narrow sketches allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint64).reshape(len(batch), SKETCH_BITS // 64) for c in ("a", "b")]
            distance = np.bitwise_count(sketches[0] ^ sketches[1]).sum(axis=1, dtype=np.int64)
            near = distance * (100 + percent) <= batch.column("size").to_numpy() * (100 - percent)
            yield batch.select(["src", "dst"]).filter(pa.array(near))

    first = sets.select(F.col("doc_id").alias("src"), F.col("n_shingles").alias("n"), F.col("sketch").alias("a"))
    second = sets.select(F.col("doc_id").alias("dst"), F.col("n_shingles").alias("m"), F.col("sketch").alias("b"))
    return pairs.join(first, "src").join(second, "dst").select("src", "dst", "a", "b", (F.col("n") + F.col("m")).alias("size")).mapInArrow(
        run, "src long, dst long")


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs ``src, dst`` of other components within each group of equal ``key, block``.

    Rows come sorted by group. All groups at hand are compared at once: each row with the next one, then
    with the one after that, until no group is that long.
    """

    def pairs(table: pa.RecordBatch) -> pa.RecordBatch:
        key, block, doc_id, component, size = (table.column(c).to_numpy() for c in ("key", "block", "doc_id", "component", "n_shingles"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(key), -1)
        last = np.flatnonzero(np.append((key[1:] != key[:-1]) | (block[1:] != block[:-1]), True))
        end = last[np.searchsorted(last, np.arange(len(key)))]
        found, rows, step = [], np.arange(len(key)), 1
        while (rows := rows[rows + step <= end[rows]]).size:
            other = rows + step
            a = rows[component[rows] != component[other]]
            b = a + step
            distance = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
            near = distance * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
            found.append(np.stack([doc_id[a[near]], doc_id[b[near]]]))
            step += 1
        found = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["src", "dst"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch) == 0:
            continue
        key, block = batch.column("key").to_numpy(), batch.column("block").to_numpy()
        start = len(batch) - int(np.argmax(np.append((key[::-1] != key[-1]) | (block[::-1] != block[-1]), True)))
        if start or held and (held[-1].column("key")[-1].as_py(), held[-1].column("block")[-1].as_py()) != (key[0], block[0]):
            yield pairs(pa.Table.from_batches([*held, batch[:start]]).combine_chunks().to_batches()[0])
            held = []
        held.append(batch[start:])
    if held:
        yield pairs(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _links(members: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, component`` of all documents that share a key with another.

    Every bucket has a hub, the member that shares most keys with others. First each document is compared with the
    hub of one of its buckets, then with the hubs that are not in its component by then. Buckets that still hold
    several components compare all members of different ones by their narrow sketches, in blocks of bounded size, so
    no link that joins two components is missed.
    """
    size = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rank = members.join(size, "key").groupBy("doc_id").agg(F.sum("n").alias("rank"))
    hubs = members.join(rank, "doc_id").groupBy("key").agg(F.max(F.struct("rank", "doc_id")).alias("hub"))
    stars = stored(members.join(hubs, "key").where("doc_id != hub.doc_id").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("keys")), "stars")
    best = stars.groupBy("doc_id").agg(F.max_by("hub.doc_id", F.struct("keys", "hub")).alias("hub"))
    documents = sets.select("doc_id")
    links = stored(_verify(_possible(best.selectExpr("hub src", "doc_id dst"), sets, percent), texts, width, percent), "links")
    labels = stored(_label(documents, links), "components")

    hub_labels = labels.select(F.col("doc_id").alias("hub_id"), F.col("component").alias("hub_component"))
    apart = (stars.select("doc_id", F.col("hub.doc_id").alias("hub_id")).join(labels, "doc_id").join(hub_labels, "hub_id")
             .where("component != hub_component").selectExpr("hub_id src", "doc_id dst"))
    links = links.unionByName(stored(_verify(_possible(apart, sets, percent), texts, width, percent), "links"))
    labels = stored(_label(documents, links), "components")

    now = members.join(labels, "doc_id")
    open_ = now.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    block = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other)))
    groups = (now.join(open_.select("key", "n"), "key").select("key", block.alias("block"), "doc_id", "component")
              .join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    near = groups.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(
        lambda batches: _compare(batches, percent), "src long, dst long").distinct()
    more = stored(_verify(near, texts, width, percent), "links")
    return _label(documents, links.unionByName(more))


def _label(documents: DataFrame, links: DataFrame) -> DataFrame:
    joined = component_labels(links).withColumnRenamed("node", "doc_id")
    return documents.join(joined, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row.

    Two documents are linked when their sets of ``words``-word shingles (A-Z in lower case) have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest identifier that links
    lead to. A text with fewer words is one shingle. Null texts and texts without words have no shingle
    and no link. Equal sets are compared once.
    """
    prepare(docs.sparkSession)
    texts = docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text")
    sets = stored(_sets(texts, words), "shingle-sets")
    first = sets.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first_id"))
    shared = _filed(texts, words, percent).repartition("key").sortWithinPartitions("key").mapInArrow(_shared, "key long, doc_id long")
    names = sets.join(first, "signature").select("doc_id", "first_id").distinct()
    members = stored(shared.join(names, "doc_id").select("key", F.col("first_id").alias("doc_id")).distinct(), "shared-keys")
    candidates = stored(sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                        .select("doc_id", "n_shingles", "sketch"), "candidate-sketches")
    labels = _links(members, candidates, texts, words, percent).select(F.col("doc_id").alias("first_id"), F.col("component"))
    named = first.join(labels, "first_id", "left").select("signature", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(named, "signature", "left").select(
        F.col("doc_id").alias(id_column), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT, id_column: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest identifier of each component, with all its columns.

    Other columns may have any name. The dropped identifiers are written first, so Spark knows their size when it
    chooses between broadcasting them and shuffling both sides.
    """
    groups = near_duplicates(docs, words, percent, id_column)
    dropped = stored(groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("dropped")).distinct(), "near-copies")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("whole"))
    return whole.join(dropped, F.col("whole")[id_column] == F.col("dropped"), "left_anti").select("whole.*")
