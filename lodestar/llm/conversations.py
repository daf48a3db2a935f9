"""Repair of chat conversations at the least cost, so that user and assistant take turns.

A repaired conversation may open with a system turn, then holds pairs of a user turn and an
assistant turn. Turns are kept, given another role, deleted or inserted, each at a price. The
least cost from here to the end depends on the last role alone, so a few numbers describe the
rest of any conversation. Taken relative to the smallest, only a few such vectors exist. Tables
list, for each vector and each block of four turns, the vector before the block and what it adds.
Conversations are read from the end by these tables, a block at a time. The blocks are then
expanded again from the front, choosing the alphabetically first of equally cheap edits.

Turns are first reduced to one byte each. What has to lie in one task for one conversation is
its string of edits, which is a single value of the result anyway; texts only stream past it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Places in a repaired conversation: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The place that a user or assistant turn leads to; both have only one that fits.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Role initials that may follow each other.
PAIRS = ("su", "ua", "au")
# What a turn can be: one to delete, or a role (system, user, assistant, other) that is whole or truncated.
TURNS, BLOCK = 9, 4
FAR = 1 << 20
# White space, as a class for Java's regular expressions.
_BLANK = r"[\x20\x09-\x0D]"


def _kept(turn: int, place: int) -> int | None:
    """The place after keeping a turn, None if it doesn't fit."""
    role = (turn - 1) % 4
    if turn and ((role == 0 and place == START) or (role in (1, 2) and role + 1 == NEXT[place])):
        return role + 1
    return None


def _before(after: tuple[int, ...], turn: int | None) -> tuple[int, ...]:
    """Least cost from each place to the end, given the costs after a turn (None: at the end)."""
    if turn is None:
        costs = [0 if place in (START, ASSISTANT) else FAR for place in range(4)]
    else:
        costs = []
        for place in range(4):
            options = [DELETE_COST + after[place]]
            if turn:
                truncated = TRUNCATED_COST * (turn > 4)
                options.append(REROLE_COST + truncated + after[NEXT[place]])
                if (kept := _kept(turn, place)) is not None:
                    options.append(truncated + after[kept])
            costs.append(min(options))
    for _ in range(3):  # inserted turns follow each other at most that often before they repeat
        costs = [min(costs[place], INSERT_COST + costs[NEXT[place]]) for place in range(4)]
    return tuple(costs)


class BlockTables:
    """Transitions between relative cost vectors, for single turns and for blocks of turns."""

    def __init__(self):
        first = _before((), None)
        self.vectors, found = [first], {first: 0}
        step, added = [], []
        for vector in self.vectors:  # grows while it is read
            step.append([]), added.append([])
            for turn in range(TURNS):
                costs = _before(vector, turn)
                least = min(costs)
                relative = tuple(c - least for c in costs)
                if relative not in found:
                    found[relative] = len(self.vectors)
                    self.vectors.append(relative)
                step[-1].append(found[relative])
                added[-1].append(least)
        self.step, self.added = np.array(step), np.array(added)
        # A block's number has its first turn as the highest digit; its last turn is applied first.
        block, cost = self.step, self.added
        for _ in range(BLOCK - 1):
            cost = (cost[:, None, :] + self.added[block].transpose(0, 2, 1)).reshape(len(step), -1)
            block = self.step[block].transpose(0, 2, 1).reshape(len(step), -1)
        self.block, self.block_added = block.tolist(), cost.tolist()
        self.traced: dict[tuple[int, int, int], tuple[str, int]] = {}

    def edits(self, vector: int, turn: int, place: int) -> tuple[str, int]:
        """The first of the cheapest edits for one turn from a place, given the vector after it,
        and the place they lead to."""
        after, edits = self.vectors[vector], ""
        costs = _before(after, turn)
        while True:
            cost, kept = costs[place], _kept(turn, place)
            truncated = TRUNCATED_COST * (turn > 4)
            if cost == DELETE_COST + after[place]:
                return edits + DELETE, place
            if cost == INSERT_COST + costs[NEXT[place]]:
                edits, place = edits + INSERT, NEXT[place]
            elif kept is not None and cost == truncated + after[kept]:
                return edits + KEEP, kept
            else:
                return edits + REROLE, NEXT[place]

    def trace(self, vector: int, block: int, turns: int, place: int) -> tuple[str, int]:
        """Edits for a block of turns from a place, given the vector after the block."""
        key = (vector, block * (BLOCK + 1) + turns, place)
        if key not in self.traced:
            digits = [block // TURNS ** (turns - 1 - i) % TURNS for i in range(turns)]
            after = [vector]
            for turn in reversed(digits[1:]):
                after.append(int(self.step[after[-1], turn]))
            edits = ""
            for turn, vector_after in zip(digits, reversed(after)):
                more, place = self.edits(vector_after, turn, place)
                edits += more
            self.traced[key] = edits, place
        return self.traced[key]

    def solve(self, turns: bytes) -> tuple[int, str]:
        """Least cost and first of the cheapest edits for a whole conversation."""
        digits = np.frombuffer(turns, np.uint8).astype(np.int64)
        odd = len(digits) % BLOCK
        blocks = (digits[odd:].reshape(-1, BLOCK) @ TURNS ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, cost, after = 0, 0, []
        for block in reversed(blocks):
            after.append(vector)
            cost += self.block_added[vector][block]
            vector = self.block[vector][block]
        if odd:
            blocks.insert(0, int(digits[:odd] @ TURNS ** np.arange(odd - 1, -1, -1)))
            after.append(vector)
            for turn in reversed(digits[:odd].tolist()):
                cost, vector = cost + int(self.added[vector, turn]), int(self.step[vector, turn])
        place, edits = START, []
        for i, block in enumerate(blocks):
            more, place = self.trace(after.pop(), block, odd if odd and not i else BLOCK, place)
            edits.append(more)
        edits.append({START: "", SYSTEM: 2 * INSERT, USER: INSERT, ASSISTANT: ""}[place])
        return cost + self.vectors[vector][START], "".join(edits)


@lru_cache(1)
def tables() -> BlockTables:
    return BlockTables()


def number_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv, turn, row, role, text, fault): every turn with its first fault, written as a table.

    Turns are ordered by ``turn``, nulls first, and then as the input has them. A turn is ``blank``
    without a character other than white space, a ``duplicate`` if its conversation has the same role
    and text before it, ``truncated`` if it doesn't end in a full stop, an exclamation or a question
    mark. A null role or text counts as one space. Other columns are left out."""
    spark = turns.sparkSession
    rows = materialize(spark, turns.select(
        F.col(f"`{conversation}`").alias("conv"), F.col(f"`{turn}`").cast("bigint").alias("turn"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"),
    ), "conversation_turns")
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    said = F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.concat(F.lit("="), F.col("conv")), F.lit("")), F.length("role"), "role", "text"), 256))
    # Only what is said more than once is looked up again; nulls are the smallest in a struct.
    repeated = rows.where(~blank).groupBy(said.alias("said")).agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("turn", "row"))["row"].alias("first")).where("times > 1")
    marked = rows.withColumn("said", said).join(repeated, "said", "left")
    truncated = ~F.col("text").rlike(rf"[.!?]{_BLANK}*\z")
    return marked.select("conv", "turn", "row", "role", "text", F.when(blank, "blank").when(
        F.col("first") != F.col("row"), "duplicate").when(truncated, "truncated").alias("fault"))


def _turn_codes() -> F.Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    return F.when(F.col("fault").isin("blank", "duplicate"), 0).when(F.col("fault") == "truncated", role + 4).otherwise(role)


def _groups(batches: Iterator[pa.RecordBatch], key: str = "conv") -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """Batches sorted by ``key`` in stretches of one key each: the key, whether it is new, the rows."""
    last = ()
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(key))
        values = column.to_pylist()
        start = 0
        for end in range(1, len(values) + 1):
            if end == len(values) or values[end] != values[start]:
                yield values[start], last != (values[start],), batch.slice(start, end - start)
                last, start = (values[start],), end


def find_edits(numbered: DataFrame) -> DataFrame:
    """(conv, cost, illegal, audit) per conversation, from the turns of ``number_turns``.

    ``audit`` has the initials of the cheapest edits in order (Keep, Rerole, Delete, Insert), the
    alphabetically first of equally cheap ones. ``illegal`` counts neighbouring turns whose roles
    can't follow each other."""
    schema = T.StructType([numbered.schema["conv"], *T._parse_datatype_string("cost bigint, illegal bigint, audit string").fields])
    fits = np.zeros((256, 256), bool)
    for before, after in PAIRS:
        fits[ord(before), ord(after)] = True

    def solve(batches):
        def solved(conv, codes, initials):
            cost, audit = tables().solve(bytes(codes))
            roles = np.frombuffer(bytes(initials), np.uint8)
            return conv, cost, int(np.count_nonzero(~fits[roles[:-1], roles[1:]])), audit

        conv, codes, initials, done = None, bytearray(), bytearray(), []
        for key, new, rows in _groups(batches):
            if new:
                if codes:
                    done.append(solved(conv, codes, initials))
                conv, codes, initials = key, bytearray(), bytearray()
                if len(done) >= 10_000:
                    yield _batch(done, schema)
                    done = []
            codes += rows.column(1).to_numpy().astype(np.uint8).tobytes()
            initials += rows.column(2).to_numpy().astype(np.uint8).tobytes()
        if codes:
            done.append(solved(conv, codes, initials))
        yield _batch(done, schema)

    initial = F.ascii(F.substring("role", 1, 1))
    coded = numbered.select("conv", _turn_codes().cast("int").alias("code"), F.when(initial < 128, initial).otherwise(0).alias("initial"), "turn", "row")
    return coded.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "row").mapInArrow(solve, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = list(zip(*rows)) or [()] * len(schema)
    arrow = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)


def apply_edits(numbered: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: (conv, place, turn, role, text, edit, digest).

    ``place`` counts from 0; an inserted turn has an empty text and a null ``turn``. The last turn
    of a conversation carries the SHA-256 of all its ``role:text`` lines. A conversation whose turns
    are all deleted has no rows."""
    schema = T.StructType([numbered.schema["conv"], *T._parse_datatype_string(
        "place bigint, turn bigint, role string, text string, edit string, digest string").fields])

    def apply(batches):
        done, size, held, conv = [], 0, None, None
        audit, at, place, count, total = "", 0, START, 0, hashlib.sha256()

        def put(edit, turn, role, text):
            # A row is held back until it is known whether it is the last of its conversation.
            nonlocal held, count, size, place
            if held:
                done.append((*held, None))
            total.update(f"{chr(10) if count else ''}{role}:{text}".encode())
            held, count, size = (conv, count, turn, role, text, edit), count + 1, size + len(text)

        def insert():
            nonlocal at, place
            while audit[at : at + 1] == INSERT:
                at, place = at + 1, NEXT[place]
                put(INSERT, None, ROLES[place], "")

        def finish():
            nonlocal held
            insert()
            if held:
                done.append((*held, total.hexdigest()))
            held = None

        for key, new, rows in _groups(batches):
            if new:
                finish()
                conv, at, place, count, total, audit = key, 0, START, 0, hashlib.sha256(), ""
            for turn, role, text, edits in zip(*(rows.column(i).to_pylist() for i in range(1, 5))):
                if edits is not None:  # the edits of a conversation come before its turns
                    audit = edits
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit == KEEP:
                    place = " sua".index(role[0])
                    put(edit, turn, role, text)
                elif edit == REROLE:
                    place = NEXT[place]
                    put(edit, turn, ROLES[place], text)
            if size > 4_000_000 or len(done) >= 10_000:
                yield _batch(done, schema)
                done, size = [], 0
        finish()
        yield _batch(done, schema)

    turns = numbered.select("conv", "turn", "role", "text", F.lit(None).cast("string").alias("edits"), "row")
    first = edits.select("conv", F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), F.col("audit").alias("edits"), F.lit(-1).cast("bigint").alias("row"))
    ordered = turns.unionByName(first).repartition("conv").sortWithinPartitions("conv", F.col("edits").isNull(), F.asc_nulls_first("turn"), "row")
    return ordered.mapInArrow(apply, schema)


def count_faults(numbered: DataFrame) -> DataFrame:
    """(conv, gaps, blank, duplicate, truncated) per conversation; ``gaps`` are turn numbers missing
    between its first and last."""
    turns = F.countDistinct("turn")
    return numbered.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - turns, F.lit(0)).alias("gaps"),
        *[F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")])


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(repaired turns, report per conversation) of a table of chat turns.

    The report has the faults found, the cost of the repair and its edits. An empty table gives two
    empty ones; a null conversation id is a conversation of its own."""
    spark = turns.sparkSession
    numbered = materialize(spark, number_turns(turns, conversation, turn, role, text), "numbered_turns")
    edits = materialize(spark, find_edits(numbered), "conversation_edits")
    report = count_faults(numbered).alias("f").join(edits.alias("e"), F.expr("f.conv <=> e.conv")).select("f.*", "e.cost", "e.illegal", "e.audit")
    return apply_edits(numbered, edits), report
