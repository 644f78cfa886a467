"""Near-duplicate lines across documents, by MinHash on character shingles.

Everything runs as DataFrame functions. Each distinct line gets one minimum for each of
:data:`ORDERS` orders of its shingles' hashes; lines that agree in all minima of a band are candidates,
their shingle sets are compared exactly, and connected components of similar lines keep their first
line. Each candidate is first compared with the closest line, by short sketches, among the central line of
its bucket and a few others. Buckets that still hold several components compare all lines of different ones
by sketches. Of the pairs that these allow, each line's closest one is compared exactly first, then all that
still join two components, so none is missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import prepare, stored
from skyledger.operators.graph import component_labels

SHINGLE_CHARS = 9
WIDTH = 4
STEP_SHINGLES = 8
CHUNK_SHINGLES = 64
# Each band joins this many neighbouring minima, and the last ones continue with the first, so there are
# as many bands as orders. They miss under 2 % of the pairs with a similarity of 0.8.
ORDERS = 12
BAND_ROWS = 3
LEAST_PERCENT = 80
SKETCH_WORDS = 16
BLOCK_LINES = 1024
GROUP_LINES = 16


def _characters(line: Column) -> Column:
    """A line with :data:`WIDTH` bytes for each character, so that a shingle is cut out without counting from the start."""
    return F.encode(line, "UTF-32")


def _last_start(characters: Column) -> Column:
    return F.shiftright(F.length(characters), 2) - (SHINGLE_CHARS - 1)


def _hash(characters: Column, start: Column) -> Column:
    """The hash of the shingle that begins with character ``start``, counted from 1."""
    return F.xxhash64(F.substring(characters, start * WIDTH - (WIDTH - 1), F.lit(SHINGLE_CHARS * WIDTH)))


def _shingles(line: Column) -> Column:
    """Hashes of a line's distinct runs of :data:`SHINGLE_CHARS` characters; the line is at least that long."""
    return F.array_distinct(F.flatten(F.transform(F.array(_characters(line)), lambda c: F.transform(
        F.sequence(F.lit(1), _last_start(c)), lambda start: _hash(c, start)))))


def _pieces(lines: DataFrame) -> DataFrame:
    """``line_id, piece, extra``: parts of each line with ``extra`` more characters than a shingle, at most :data:`STEP_SHINGLES` - 1. Each shingle lies in one."""
    line, longest = F.col("line"), CHUNK_SHINGLES + SHINGLE_CHARS - 1
    # Characters of one byte are found at once, others by counting from the start, so lines with longer ones are cut into chunks first.
    cut = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE_CHARS},{longest}}})).{{1,{CHUNK_SHINGLES}}}"), F.lit(1))
    chunks = lines.select("line_id", F.explode(F.when(F.octet_length(line) == F.length(line), F.array(line)).otherwise(cut)).alias("chunk"))
    chunks = chunks.select("line_id", "chunk", F.col("chunk").cast("binary").alias("bytes"), (F.length("chunk") - SHINGLE_CHARS).alias("last")).where("last >= 0")
    starts = chunks.select("*", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(STEP_SHINGLES))).alias("start"))
    at, size = F.col("start") + 1, F.lit(STEP_SHINGLES + SHINGLE_CHARS - 1)
    piece = F.when(F.length("bytes") == F.col("last") + SHINGLE_CHARS, F.substring("bytes", at, size)).otherwise(F.substring("chunk", at, size).cast("binary"))
    return starts.select("line_id", piece.alias("piece"), F.least(F.col("last") - F.col("start"), F.lit(STEP_SHINGLES - 1)).alias("extra"))


def _band_keys(lines: DataFrame) -> DataFrame:
    """``key, line_id``: one row for each band of each distinct line. Texts never leave their tasks."""
    hashes = [f"h{i}" for i in range(STEP_SHINGLES)]
    single, size = F.length("piece") == F.col("extra") + SHINGLE_CHARS, F.lit(SHINGLE_CHARS)
    # A short piece repeats its last shingle, which changes no minimum.
    starts = [F.least(F.lit(i), F.col("extra")) + 1 for i in range(STEP_SHINGLES)]
    hashed = _pieces(lines).select("line_id", *(F.when(single, F.xxhash64(F.substring("piece", at, size))).otherwise(
        F.xxhash64(F.substring(F.col("piece").cast("string"), at, size))).alias(h) for at, h in zip(starts, hashes)))
    # The exclusive or with a constant reorders hashed values, and each constant gives another order.
    seeds = [(k * 0x9E3779B97F4A7C15 + 0x2545F4914F6CDD1D) % (1 << 64) - (1 << 63) for k in range(1, ORDERS + 1)]
    least = hashed.groupBy("line_id").agg(*(
        F.min(F.least(*(F.col(h).bitwiseXOR(F.lit(seed)) for h in hashes))).alias(f"m{k}") for k, seed in enumerate(seeds)))
    bands = [F.xxhash64(F.lit(b), *(f"m{(b + k) % ORDERS}" for k in range(BAND_ROWS))) for b in range(ORDERS)]
    return least.select("line_id", F.explode(F.array(*bands)).alias("key"))


def _merged_buckets(members: DataFrame) -> DataFrame:
    """``key, line_id`` with one bucket in place of those that hold the same lines, as those of close copies do.

    Buckets with the same size, first and last line are taken as one, so lines that share a bucket still do.
    """
    same = members.groupBy("key").agg(F.xxhash64(F.min("line_id"), F.max("line_id"), F.count(F.lit(1))).alias("bucket"))
    return members.join(same, "key").select(F.col("bucket").alias("key"), "line_id").distinct()


def _similar(first: Column, second: Column, percent: int) -> Column:
    """Whether two lines' shingle sets have a Jaccard similarity of at least ``percent`` hundredths."""
    sets = F.array(F.struct(_shingles(first).alias("a"), _shingles(second).alias("b")))
    sizes = F.transform(sets, lambda s: F.struct((F.size(s.a) + F.size(s.b)).alias("total"), F.size(F.array_intersect(s.a, s.b)).alias("common")))
    return F.exists(sizes, lambda n: 100 * n.common >= percent * (n.total - n.common))


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose lines ``src`` and ``dst`` are similar."""
    first, second = (texts.select(F.col("line_id").alias(c), F.col("line").alias(f"{c}_line")) for c in ("src", "dst"))
    return pairs.join(first, "src").join(second, "dst").where(_similar(F.col("src_line"), F.col("dst_line"), percent)).select(*pairs.columns)


def _sketches(texts: DataFrame) -> DataFrame:
    """``line_id, size, s0, ...``: the number of a line's shingles and the parity of those that fall on each bit."""
    hashes = texts.select("line_id", F.explode(_shingles(F.col("line"))).alias("h"))
    bit, word = F.expr("shiftleft(1L, cast(h & 63 as int))"), F.pmod(F.shiftright("h", 6), F.lit(SKETCH_WORDS))
    words = hashes.groupBy("line_id", word.alias("word")).agg(F.count(F.lit(1)).alias("size"), F.bit_xor(bit).alias("bits"))
    return words.groupBy("line_id").agg(F.sum("size").alias("size"), *(
        F.coalesce(F.max(F.when(F.col("word") == k, F.col("bits"))), F.lit(0).cast("long")).alias(f"s{k}") for k in range(SKETCH_WORDS)))


def _distance() -> Column:
    return reduce(Column.__add__, (F.bit_count(F.col(f"a_s{k}").bitwiseXOR(F.col(f"b_s{k}"))) for k in range(SKETCH_WORDS)))


def _near(percent: int) -> Column:
    """Whether the sketches ``a_*`` and ``b_*`` allow two lines to be similar: they differ in at most as many bits as shingles that only one line has."""
    return _distance() * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)


def _with_hub(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``src, dst, distance`` of a bucket's hub and its other lines, if their sketches allow them to be similar.

    The hub is the line that meets most others in all its buckets.
    """
    hubs = members.groupBy("key").agg(F.max(F.struct("rank", "line_id")).alias("hub"))
    pairs = members.join(hubs, "key").where("line_id != hub.line_id").select(F.col("hub.line_id").alias("src"), F.col("line_id").alias("dst")).distinct()
    for side, column in (("a", "src"), ("b", "dst")):
        pairs = pairs.join(sketches.select(F.col("line_id").alias(column), *(F.col(c).alias(f"{side}_{c}") for c in sketches.columns[1:])), column)
    return pairs.where(_near(percent)).select("src", "dst", _distance().alias("distance"))


def _in_groups(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``src, dst, distance`` of lines that share a group and whose sketches allow them to be similar.

    Each bucket is dealt into groups of about :data:`GROUP_LINES` lines, so their number grows with the bucket and not with its square.
    """
    groups = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / GROUP_LINES).alias("groups"))
    rows = members.join(groups, "key").select("key", F.pmod(F.xxhash64("line_id", "key"), "groups").alias("part"), "line_id").join(sketches, "line_id")
    first, second = (rows.select("key", "part", *(F.col(c).alias(f"{side}_{c}") for c in sketches.columns)) for side in "ab")
    return first.join(second, ["key", "part"]).where((F.col("a_line_id") < F.col("b_line_id")) & _near(percent)).select(
        F.col("a_line_id").alias("src"), F.col("b_line_id").alias("dst"), _distance().alias("distance"))


def _across(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs ``src, dst, distance`` of lines that share a bucket but no component, and whose sketches allow them to be similar.

    Large buckets are compared in blocks of about :data:`BLOCK_LINES` lines.
    """
    several = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("key", F.ceil(F.col("n") / BLOCK_LINES).alias("blocks")))
    rows = members.join(several, "key").withColumn("own", F.pmod(F.xxhash64("line_id"), "blocks")).join(sketches, "line_id")
    values = ("line_id", "component", *sketches.columns[1:])
    first = rows.select("key", F.col("own").alias("row"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("column"),
                        *(F.col(c).alias(f"a_{c}") for c in values))
    second = rows.select("key", F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("row"), F.col("own").alias("column"),
                         *(F.col(c).alias(f"b_{c}") for c in values))
    same_block = reduce(Column.__and__, (first[c] == second[c] for c in ("key", "row", "column")))
    ordered = (first["row"] < first["column"]) | (F.col("a_line_id") < F.col("b_line_id"))
    return first.join(second, same_block & ordered & (F.col("a_component") != F.col("b_component")) & _near(percent)).select(
        F.least("a_line_id", "b_line_id").alias("src"), F.greatest("a_line_id", "b_line_id").alias("dst"), _distance().alias("distance")).distinct()


def _closest(pairs: DataFrame) -> DataFrame:
    """Each line ``dst`` with its closest ``src``."""
    return pairs.groupBy("dst").agg(F.min_by("src", F.struct("distance", "src")).alias("src"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after the components that ``links`` join have become one."""
    first, second = (labels.select(F.col("line_id").alias(c), F.col("component").alias(f"{c}_component")) for c in ("src", "dst"))
    joined = stored(links.join(first, "src").join(second, "dst").select(
        F.col("src_component").alias("src"), F.col("dst_component").alias("dst")).distinct(), "line-links")
    merged = component_labels(joined).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return stored(labels.join(merged, "component", "left").select("line_id", F.coalesce("merged", "component").alias("component")), "line-components")


def _components(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``line_id, component`` of all lines that share a bucket; ``members`` has ``key, line_id, rank``."""
    sketches = stored(_sketches(texts), "line-sketches")
    labels = texts.select("line_id", F.col("line_id").alias("component"))
    first = _with_hub(members, sketches, percent).union(_in_groups(members, sketches, percent))
    labels = _merged(labels, _linked(stored(_closest(first), "line-pairs"), texts, percent))
    near = stored(_across(members.join(labels, "line_id"), sketches, percent), "line-pairs")
    closest = stored(_closest(near), "line-pairs")
    labels = _merged(labels, _linked(closest, texts, percent))
    first, second = (labels.select(F.col("line_id").alias(c), F.col("component").alias(f"{c}_component")) for c in ("src", "dst"))
    apart = near.join(first, "src").join(second, "dst").where("src_component != dst_component").select("src", "dst")
    return _merged(labels, _linked(stored(apart, "line-pairs"), texts, percent))


def near_duplicate_lines(docs: DataFrame, percent: int = LEAST_PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each line that holds more than white space.

    Columns: the document's identifier, ``line_no`` from 0, ``component`` (a number that equal and
    similar lines share) and ``kept``, true for the component's first line by identifier and number.
    Lines under :data:`SHINGLE_CHARS` characters are only grouped with equal ones. Null and empty texts
    have no lines. Equal lines are compared once, so a line that thousands of documents share costs no
    more than its copies.
    """
    prepare(docs.sparkSession)
    lines = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.posexplode(F.split(text_column, "\n")).alias("line_no", "line"))
             .where(F.ltrim("line", F.lit(" \t\r")) != "").withColumn("line_id", F.xxhash64("line")))
    keys = stored(_band_keys(lines), "line-bands")
    # Few keys are shared. They are written first, so Spark knows their size when it chooses how to join them; so are the lines that have them.
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "line-shared-keys")
    members = stored(keys.join(shared, "key"), "line-buckets")
    ranks = stored(members.groupBy("line_id").agg(F.sum("n").alias("rank")), "line-ranks")
    texts = stored(lines.join(ranks, "line_id", "left_semi").groupBy("line_id").agg(F.first("line").alias("line")), "line-texts")
    labels = _components(stored(_merged_buckets(members).join(ranks, "line_id"), "line-buckets"), texts, percent)
    placed = stored(lines.drop("line").join(labels, "line_id", "left").select(
        "doc_id", "line_no", F.coalesce("component", "line_id").alias("component")), "line-places")
    place = ("component", "doc_id", "line_no")
    first = placed.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first")).select("component", "first.*")
    first = first.select(*(F.col(c).alias(f"first_{c}") for c in place), F.lit(True).alias("kept"))
    # Joining on the whole place spreads the lines of a component that most documents share.
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in place))
    return placed.join(first, same, "left").select(F.col("doc_id").alias(id_column), "line_no", "component", F.coalesce("kept", F.lit(False)).alias("kept"))
