"""Conversation repair against an exhaustive search over all edits. The chats are made up for the tests."""

import hashlib
import heapq
import random
import re

from lodestar.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Dijkstra's search in order of cost, then of the edits so far; the first to arrive wins."""
    marks = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (i, last) in done:
            continue
        done.add((i, last))
        turn = "user" if "u" in FOLLOWS[last] else "assistant"
        heapq.heappush(queue, (cost + 3, audit + "I", i, turn[0], (*out, (turn, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, out))
            if marks[i] in (None, "truncated"):
                more = 3 * (marks[i] == "truncated")
                heapq.heappush(queue, (cost + more + 3, audit + "R", i + 1, turn[0], (*out, (turn, text))))
                if role[:1] and role[0] in FOLLOWS[last]:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, role[0], (*out, (role, text))))


def made_up_chat(rng, turns):
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
             rng.choice(["", " \n", "Hello.", "Why?", "Well, I", f"So {rng.random()}!", f"And {rng.random()}"])) for _ in range(turns)]


def test_block_tables_find_the_cheapest_edits():
    rng = random.Random(4)
    tables = conversations.BlockTables()
    assert len(tables.vectors) < 100
    for _ in range(3000):
        rows = made_up_chat(rng, rng.randint(0, 11))
        turns = []
        for (role, _), fault in zip(rows, faults(rows)):
            turns.append(0 if fault in ("blank", "duplicate") else 1 + ("sua".find(role[0]) % 4) + 4 * (fault == "truncated"))
        assert tables.solve(bytes(turns)) == cheapest(rows)[:2]


def test_repair_of_tables(spark):
    rng = random.Random(5)
    chats = {c: made_up_chat(rng, rng.randint(1, 12)) for c in [None, *range(80)]}
    chats[99] = [("user", "Again."), ("assistant", "Yes.")] * 700  # one conversation with most of the rows
    rows = [(c, i if c != 3 else None, role if role != " " else None, text, "own") for c, chat in chats.items() for i, (role, text) in enumerate(chat)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row string").coalesce(1)
    repaired, report = conversations.repair(table)
    found = {r["conv"]: r for r in report.collect()}
    turns = {}
    for r in repaired.orderBy("conv", "place").collect():
        turns.setdefault(r["conv"], []).append(r)
    assert set(found) == set(chats)
    for conv, chat in chats.items():
        cost, audit, out = cheapest(chat)
        marks, r = faults(chat), found[conv]
        assert (r["cost"], r["audit"], r["gaps"]) == (cost, audit, 0)
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
        mended = turns.get(conv, [])
        assert [(t["role"], t["text"]) for t in mended] == list(out)
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in mended))
        if mended:
            lines = "\n".join(f"{role}:{text}" for role, text in out)
            assert [t["digest"] for t in mended] == [None] * (len(mended) - 1) + [hashlib.sha256(lines.encode()).hexdigest()]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired, report = conversations.repair(empty)
    assert repaired.count() == report.count() == 0
