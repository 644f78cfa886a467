"""Conversation repair against a cheapest-path search over whole conversations.

All conversations in this module are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random

from skyledger.llm.conversation_repair import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn int, role string, text string, id string, letters string, step int"
FOLLOWS = {"-s": "s", "-u": "u", "su": "u", "ua": "a", "au": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Faults, cost, letters and repaired lines by cheapest-first search."""
    seen, faults = set(), []
    for _, role, text in turns:
        content = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not content else "duplicate" if (role, text) in seen else None if content[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "-", ())], set()
    while True:
        cost, letters, at, state, lines = heapq.heappop(heap)
        if at == len(turns) and state in "-a":
            return faults, cost, letters, "\n".join(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        new = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", at, new, (*lines, NAMES[new] + ":")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, state, lines))
            if faults[at] not in ("blank", "duplicate"):
                kept = cost + 5 * (faults[at] == "truncated")
                if state + role[:1] in FOLLOWS:
                    heapq.heappush(heap, (kept, letters + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(heap, (kept + 1, letters + "R", at + 1, new, (*lines, f"{NAMES[new]}:{text}")))


def made_up(rng, conversation, length):
    roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * length
    for turn, role in enumerate(roles[:length]):
        role = role if rng.random() < 0.8 else rng.choice(["user", "tool", "", None, "system"])
        text = rng.choice([f"Turn {turn}.", f"Turn {turn}.", f"Turn {turn}!\n", "Yes.", "cut off", "", " \n", None])
        for _ in range(rng.choice([1, 1, 1, 2])):
            yield conversation, None if rng.random() < 0.05 else turn + turn // 9, role, text


def test_repairs_match_cheapest_path(spark):
    rng = random.Random(5)
    rows = [row for c in range(60) for row in made_up(rng, c if c else None, rng.randint(0, 8))]
    rows += [row for c in (100, 101, 102) for row in made_up(rng, c, 400)]
    rows += [(200, 1, "user", "The same.")] * 100
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*row, "other", "x", 7) for row in rows], SCHEMA).repartition(6)
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(frame)).collect()}
    conversations = {}
    for conversation, turn, role, text in rows:
        conversations.setdefault(conversation, []).append((turn, role or "", text or ""))
    assert set(found) == set(conversations)
    for conversation, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, cost, letters, text = cheapest(turns)
        numbers = [t[0] for t in turns if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert tuple(found[conversation]) == (conversation, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                                              illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest())


def test_repaired_turns_and_empty_table(spark):
    frame = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "user", "Hi."), (1, 2, "user", "")], "talk int, turn int, role string, text string")
    repaired = repair_conversations(frame, id_column="talk").collect()
    assert [(r.edit, r.role, r.text, r.fault) for r in repaired] == [
        ("K", "user", "Hello.", None), ("R", "assistant", "Hi.", None), ("D", None, None, "blank")]
    assert summarise_repairs(repair_conversations(frame.limit(0), id_column="talk"), "talk").count() == 0
