"""Finds documents that hold a test item, a few edits included.

A text within k edits of an item holds at least one of k + 1 pieces of the item unchanged.
All pieces are looked up in one pass over a document; only around a hit does Myers'
bit-parallel recurrence compute the edit distance. Letter case of ASCII and kinds of white
space don't count. Distances and positions are in UTF-8 bytes.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.columns import add_columns, documents, texts_of
from lodestar.sources.tables import read_table

_FOLDED = bytes(32 if chr(c) in "\t\n\r\v\f" else ord(chr(c).lower()) if c < 128 else c for c in range(256))
# Shorter items must stand in a text unchanged and between other characters than letters and digits.
LEAST_BYTES = 30
# Items with fewer words occur in unrelated texts by chance and are left out.
LEAST_WORDS = 3
# One edit is allowed in so many bytes.
BYTES_PER_EDIT = 20
# Bytes of items that are looked up in one pass, which bounds what a task holds.
BLOCK_BYTES = 8_000_000


def edits_allowed(item: bytes) -> int:
    return len(item) // BYTES_PER_EDIT if len(item) >= LEAST_BYTES else 0


def stands_alone(data: bytes, start: int, end: int) -> bool:
    """Whether no letter or digit touches a stretch of bytes; bytes beyond ASCII count as letters."""
    return not any(b > 127 or chr(b).isalnum() for b in (*data[max(0, start - 1) : start], *data[end : end + 1]))


def folded(text: str) -> bytes:
    return text.encode("utf-8").translate(_FOLDED)


def closest_end(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between the item and any part of the text, and where the first
    such part ends."""
    masks: dict[int, int] = {}
    for i, byte in enumerate(item):
        masks[byte] = masks.get(byte, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best, end = distance, 0
    for at, byte in enumerate(text, 1):
        match = masks.get(byte, 0)
        across = match | down
        diagonal = (((match & up) + up) ^ up) | match
        rise, fall = down | ~(diagonal | up) & every, up & diagonal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | ~(across | rise) & every, rise & across
        if distance < best:
            best, end = distance, at
    return best, end


@lru_cache(4)
def _pieces(items: tuple[tuple[int, bytes], ...]) -> ahocorasick.Automaton:
    automaton, found = ahocorasick.Automaton(), {}
    for number, (_, item) in enumerate(items):
        count = edits_allowed(item) + 1
        cuts = [len(item) * i // count for i in range(count + 1)]
        for start, stop in zip(cuts, cuts[1:]):
            found.setdefault(item[start:stop], []).append((number, start))
    for piece, of in found.items():
        automaton.add_word(piece.decode("latin-1"), (len(piece), of))
    automaton.make_automaton()
    return automaton


def find_items(text: str, items: tuple[tuple[int, bytes], ...]) -> list[tuple[int, int, int]]:
    """(item id, edits, end) of each item that the whole text holds, where it fits best."""
    data, regions, short = folded(text), {}, {}
    for last, (size, of) in _pieces(items).iter(data.decode("latin-1")):
        for number, offset in of:
            edits, length = edits_allowed(items[number][1]), len(items[number][1])
            if length < LEAST_BYTES:
                if number not in short and stands_alone(data, last - size + 1, last + 1):
                    short[number] = last + 1
                continue
            start = last - size + 1 - offset - edits
            spans = regions.setdefault(number, [])
            if spans and start <= spans[-1][1]:
                spans[-1][0], spans[-1][1] = min(spans[-1][0], start), max(spans[-1][1], start + length + 2 * edits)
            else:
                spans.append([start, start + length + 2 * edits])
    found = [(items[number][0], 0, end) for number, end in short.items()]
    for number, spans in regions.items():
        item = items[number][1]
        tried = [(edits, max(0, start) + end) for start, stop in spans for edits, end in [closest_end(item, data[max(0, start) : max(0, stop)])]]
        edits, end = min(tried)
        if edits <= edits_allowed(item):
            found.append((items[number][0], edits, end))
    return sorted(found)


def item_blocks(benchmark: DataFrame):
    """The test items in blocks of bounded size, read one after the other. Items without a text or
    an id can't be reported, and those of fewer than ``LEAST_WORDS`` words say nothing; they are left
    out. Equal rows count once."""
    block, size = [], 0
    usable = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct().orderBy("item_id", "text")
    for number, text in usable.toLocalIterator():
        if len((item := folded(text.strip())).split()) < LEAST_WORDS:
            continue
        if size + len(item) > BLOCK_BYTES and block:
            yield tuple(block)
            block, size = [], 0
        block.append((number, item))
        size += len(item)
    if block:
        yield tuple(block)


def match_items(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``items``, an array of (item_id, edits, end) for the test items that each whole text
    holds. It is empty for null and empty texts, and for all if there are no items."""
    kind = "array<struct<item_id:bigint,edits:int,end:int>>"
    found = docs.withColumn("items", F.array().cast(kind))
    for block in item_blocks(benchmark):
        more = add_columns(found, "_more string", lambda batch, block=block: [[
            ",".join(f"{i}:{edits}:{end}" for i, edits, end in find_items(t, block)) for t in texts_of(batch, text)]])
        part = lambda s, i, to: F.split(s, ":")[i].cast(to)
        listed = F.transform(F.filter(F.split("_more", ","), lambda s: s != ""), lambda s: F.struct(
            part(s, 0, "bigint").alias("item_id"), part(s, 1, "int").alias("edits"), part(s, 2, "int").alias("end")))
        found = more.withColumn("items", F.concat("items", listed)).drop("_more")
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and test item that it holds, over all documents."""
    found = match_items(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.item_id", "item.edits", "item.end")
