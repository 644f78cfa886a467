"""Repair of the turn structure of conversations.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn. The
cheapest edits that turn a damaged conversation into a sound one are found by iterative-deepening A*: a
depth-first search tries the edits of each turn in ASCII order of their letters under a bound on the total
cost, and the bound rises to the least cost that went over it until a path is accepted. States that failed
are remembered with the cost they had left.

The search sees one letter for each turn, never texts. Long conversations are cut into segments of
:data:`SEGMENT` turns, which are searched on their own for each pair of states at their borders and then
joined, so the turns of one conversation can lie in many partitions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import prepare

SEGMENT = 32
HEAD = 24
SPACE = " \t\n\x0b\x0c\r"

# What a conversation may hold next: nothing seen, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = "-sua"
FOLLOWS = {(START, "s"), (START, "u"), (SYSTEM, "u"), (USER, "a"), (ASSISTANT, "u")}
REACHABLE = {START: "-sua", SYSTEM: "sua", USER: "ua", ASSISTANT: "ua"}
KEY = ("id", "turn", "role", "head", "digest")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
ROLES = {"u": "user", "a": "assistant"}

# Letters of turns: s, u, a and x (any other role), in upper case when the text breaks off; b and d must go.
FAULTS = {"b": "blank", "d": "duplicate", "S": "truncated", "U": "truncated", "A": "truncated", "X": "truncated"}


class Costs(NamedTuple):
    """Cost of each edit, and of a turn that stays although its text breaks off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def expected(state: str) -> str:
    """The role that a new or changed turn gets in ``state``."""
    return "a" if state == USER else "u"


def cheapest_edits(turns: str, costs: Costs = Costs(), entry: str = START, leave: str | None = None) -> tuple[int, str] | None:
    """Cost and letters (D, I, K, R) of the cheapest edits of ``turns``, the ASCII-least of equal ones.

    Without ``leave`` the conversation must be complete at the end. With it the turns are a segment that ends in
    that state, and no turn is inserted behind the last; None means that no edits lead there.
    """
    least = [0]
    for turn in reversed(turns):
        stay = (costs.rerole if turn in "xX" else 0) + (costs.truncated if turn.isupper() else 0)
        least.append(least[-1] + (costs.delete if turn in "bd" else min(costs.delete, stay)))
    least.reverse()
    end, path = len(turns), []
    bound = least[0]
    while bound < math.inf:
        over, failed = math.inf, {}

        def search(at: int, state: str, spent: int) -> bool:
            nonlocal over
            if spent + least[at] > bound:
                over = min(over, spent + least[at])
                return False
            if leave is not None and leave not in REACHABLE[state]:
                return False
            if at == end and (state in (START, ASSISTANT) if leave is None else state == leave):
                return True
            if failed.get((at, state), -1) >= bound - spent:
                return False
            new = expected(state)
            edits = []
            if at < end:
                edits.append(("D", costs.delete, at + 1, state))
            if at < end or leave is None:
                edits.append(("I", costs.insert, at, new))
            if at < end and turns[at] not in "bd":
                role, kept = turns[at].lower(), costs.truncated if turns[at].isupper() else 0
                if (state, role) in FOLLOWS:
                    edits.append(("K", kept, at + 1, role))
                edits.append(("R", costs.rerole + kept, at + 1, new))
            for letter, cost, following, then in edits:
                path.append(letter)
                if search(following, then, spent + cost):
                    return True
                path.pop()
            failed[at, state] = bound - spent
            return False

        if search(0, entry, 0):
            return bound, "".join(path)
        bound = over
    return None


def segment_links(turns: str, plan) -> list[dict]:
    """The cheapest edits of a segment for each pair of states at its borders."""
    pairs = [(entry, leave) for entry in REACHABLE for leave in REACHABLE[entry]]
    found = [(entry, leave, plan(turns, entry, leave)) for entry, leave in pairs]
    return [{"entry": e, "leave": s, "cost": f[0], "edits": f[1]} for e, s, f in found if f is not None]


def join_segments(segments: list[list[dict]], costs: Costs) -> str:
    """Letters of the cheapest edits of a whole conversation from the links of its segments.

    For each state only the best way there goes on. Ways to different states differ in a letter before either
    ends, so their order never changes later and a rank stands for their letters.
    """
    best = {START: (0, 0, None)}
    for links in segments:
        ways: dict[str, tuple] = {}
        for link in links:
            if link["entry"] in best:
                cost, rank, before = best[link["entry"]]
                way = (cost + link["cost"], rank, link["edits"], before)
                if link["leave"] not in ways or way[:3] < ways[link["leave"]][:3]:
                    ways[link["leave"]] = way
        order = sorted(ways, key=lambda state: ways[state][1:3])
        best = {s: (ways[s][0], order.index(s), (ways[s][3], ways[s][2])) for s in ways}
    missing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    state = min(best, key=lambda s: (best[s][0] + costs.insert * len(missing[s]), best[s][1]))
    parts, way = [missing[state]], best[state][2]
    while way is not None:
        way, edits = way
        parts.append(edits)
    return "".join(reversed(parts))


def _letter(role: Column, text: Column) -> Column:
    """The letter of a turn by its role and text alone."""
    first = F.left(role, F.lit(1))
    letter = F.when(first.isin("s", "u", "a"), first).otherwise("x")
    content = F.rtrim(text, F.lit(SPACE))
    return (F.when(content == "", "b").when(F.right(content, F.lit(1)).isin(".", "!", "?"), letter)
            .otherwise(F.upper(letter)))


def _segments(costs: Costs):
    """Cut sorted turns into segments; those that may not be a whole conversation get their links."""
    links = pa.list_(pa.struct([("entry", pa.string()), ("leave", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = lru_cache(100_000)(lambda turns, entry, leave: cheapest_edits(turns, costs, entry, leave))
        out, place, first, letters = [], 0, None, ""
        # The first and last conversation of a partition may go on in another one.
        is_open, schema = True, None

        def close(may_go_on: bool) -> None:
            nonlocal place
            place += 1
            out.append({**first, "place": place, "letters": letters, "links": segment_links(letters, plan) if may_go_on else None})

        for batch in batches:
            if schema is None:
                schema = pa.schema([*(batch.schema.field(c) for c in KEY), ("place", pa.int64()), ("letters", pa.string()), ("links", links)])
            for row in batch.to_pylist():
                copies, repeat, letter = row.pop("copies"), row.pop("repeat"), row.pop("letter")
                if first is not None and row["id"] != first["id"]:
                    close(is_open)
                    first, letters, is_open = None, "", False
                # Copies of one turn stand next to each other and only the first can stay.
                own = letter if letter == "b" or not repeat else "d"
                while copies:
                    if len(letters) == SEGMENT:
                        is_open = True
                        close(True)
                        first, letters = None, ""
                    first = first or row
                    added = 1 if own not in "bd" else min(copies, SEGMENT - len(letters))
                    letters += own * added
                    copies -= added
                    own = own if own == "b" else "d"
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        if first is not None:
            close(True)
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def _apply(costs: Costs):
    """Give each turn its edit. A conversation's segments come before its turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = lru_cache(100_000)(lambda letters: cheapest_edits(letters, costs)[1])
        schema, current, segments, out = None, None, [], []
        edits = letters = iter(())
        step, state = 0, START

        def emit(edit: str, row: dict | None, letter: str) -> None:
            nonlocal step, state
            role = None
            if edit != "D":
                state = letter.lower() if edit == "K" else expected(state)
                role = row["role"] if edit == "K" else ROLES[state]
            price = {"D": costs.delete, "I": costs.insert, "K": 0, "R": costs.rerole}[edit]
            price += costs.truncated if edit in "KR" and letter.isupper() else 0
            out.append({"id": current[0], "step": step, "turn": row and row["turn"], "edit": edit, "fault": FAULTS.get(letter),
                        "old_role": row and row["role"], "role": role, "cost": price,
                        "text": None if edit == "D" else row["text"] if row else ""})
            step += 1

        def finish() -> None:
            for edit in edits:
                emit(edit, None, "")

        for batch in batches:
            if schema is None:
                schema = pa.schema([batch.schema.field("id"), ("step", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
                                    ("fault", pa.string()), ("old_role", pa.string()), ("role", pa.string()),
                                    ("text", pa.string()), ("cost", pa.int64())])
            for row in batch.to_pylist():
                if current is None or row["id"] != current[0]:
                    finish()
                    current, segments, step, state = (row["id"],), [], 0, START
                    edits = iter(())
                if row["letters"] is not None:
                    segments.append(row)
                    continue
                if segments:
                    letters = iter("".join(s["letters"] for s in segments))
                    edits = iter(plan(segments[0]["letters"]) if len(segments) == 1 else join_segments([s["links"] for s in segments], costs))
                    segments = []
                edit = next(edits)
                while edit == "I":
                    emit(edit, None, "")
                    edit = next(edits)
                emit(edit, row, next(letters))
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        finish()
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def repair_conversations(turns: DataFrame, costs: Costs = Costs(), id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The cheapest edits that leave each conversation with an optional system turn and user-assistant pairs.

    One row for each old or inserted turn: the identifier, ``step`` (from 0), ``turn``, ``edit`` (Delete, Insert, Keep
    or Rerole by its first letter), ``fault`` (blank, duplicate or truncated), ``old_role``, the repaired ``role`` and
    ``text`` (null when deleted) and ``cost``. The rows of a conversation lie in one partition, in order.

    Turns are ordered by number, nulls first, then by role and text. A turn is blank without a character other than
    white space, a duplicate if role and text came before, and truncated if it ends in none of ``.!?``; only the
    first of these counts. Blank and duplicate turns are always deleted. A role counts by its first letter. Null roles
    and texts are empty, and rows without an identifier form one conversation. An empty table gives an empty result.
    Other columns are ignored.
    """
    prepare(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.select("id", "turn", "role", F.left("text", F.lit(HEAD)).alias("head"), F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    counted = rows.groupBy(*KEY, _letter(F.col("role"), F.col("text")).alias("letter")).agg(F.count(F.lit(1)).alias("copies"))
    again = counted.groupBy(F.col("id").alias("same_id"), F.col("role").alias("same_role"), F.col("digest").alias("same_digest")).agg(
        F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.col("id").eqNullSafe(F.col("same_id")) & (F.col("role") == F.col("same_role")) & (F.col("digest") == F.col("same_digest"))
    marked = counted.join(again, same, "left").select(
        *KEY, "letter", "copies", (F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))).alias("repeat"))
    id_type = rows.schema["id"].dataType.simpleString()
    key = f"id {id_type}, turn long, role string, head string, digest binary"
    segments = marked.repartitionByRange(*KEY).sortWithinPartitions(*KEY).mapInArrow(
        _segments(costs), f"{key}, place long, letters string, links array<struct<entry:string,leave:string,cost:long,edits:string>>")
    # Segments sort before the turns of their conversation.
    both = segments.withColumn("text", F.lit(None).cast("string")).unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("id").sortWithinPartitions("id", F.col("letters").isNull(), *KEY[1:], "place")
    repaired = ordered.select("id", "turn", "role", "letters", "links", "text").mapInArrow(
        _apply(costs), f"id {id_type}, step long, turn long, edit string, fault string, old_role string, role string, text string, cost long")
    return repaired.withColumnRenamed("id", id_column)


def _summaries(id_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, current, out = None, None, []
        edits, digest, turns, last_role = [], hashlib.sha256(), [], None

        def close() -> None:
            current["gaps"] = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            current["audit"], current["repaired_sha256"] = "".join(edits), digest.hexdigest()
            out.append(current)

        for batch in batches:
            if schema is None:
                schema = pa.schema([batch.schema.field(id_column), *((c, pa.int64()) for c in COUNTS),
                                    ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for row in batch.to_pylist():
                if row["step"] == 0:
                    if current is not None:
                        close()
                    current = {id_column: row[id_column]} | dict.fromkeys(COUNTS, 0)
                    edits, digest, turns, last_role, empty = [], hashlib.sha256(), [], None, True
                edits.append(row["edit"])
                current["cost"] += row["cost"]
                if row["fault"]:
                    current[row["fault"]] += 1
                if row["edit"] != "I":
                    role = row["old_role"][:1]
                    current["illegal"] += last_role is not None and last_role + role not in ("su", "ua", "au")
                    last_role = role
                    if row["turn"] is not None:
                        turns = turns or [row["turn"], None, 0]
                        turns = [turns[0], row["turn"], turns[2] + (row["turn"] != turns[1])]
                if row["edit"] != "D":
                    digest.update(f"{'' if empty else chr(10)}{row['role']}:{row['text']}".encode())
                    empty = False
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        if current is not None:
            close()
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def summarise_repairs(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, whose partitions and order it relies on.

    ``gaps`` (turn numbers missing between the first and last), turns that are ``blank``, ``duplicate`` or ``truncated``,
    ``illegal`` neighbours of roles before the repair, ``cost``, ``audit`` (the letters of the edits) and
    ``repaired_sha256`` of the repaired turns as ``role:text`` lines.
    """
    id_type = repaired.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return repaired.mapInArrow(_summaries(id_column), f"`{id_column}` {id_type}, {counts}, audit string, repaired_sha256 string")
