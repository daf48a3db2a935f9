"""Near copies of texts, found by order-aware MinHash and confirmed by alignment.

A text's shingles are its runs of five words, each labelled with how often it occurred
before. For each of many hash functions, the two smallest shingles, kept in text order,
make one sketch. Texts with few word edits between them share a sketch; texts that merely
use the same words in another order do not. Texts are linked if edits of at
most a fifth of the words turn one into the other, and groups of links are classes. Each text is
first compared with two of those that share a sketch with it, which joins most classes. Then
all texts that share a sketch and are still in different classes are compared, except those
that are too far apart by their lengths or by the words they hold, whatever the order.
"""

from __future__ import annotations

import hashlib
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm.columns import add_columns, documents
from lodestar.llm.components import connected_components
from lodestar.llm.hashes import mix, stretch_hashes
from lodestar.session import drop_unused_shuffles, materialize

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# With a fifth of the words replaced, 0.8**5 of the shingles stay, which is a fifth of those of both
# texts. Two of them agree in 1 of 26 sketches, so 128 sketches bring 99% of such pairs together.
SKETCHES = 128
SKETCH_SHINGLES = 2
# Sketches are picked from so many hashes of shingles at once: in few steps for a usual text, and never from much memory.
BLOCK_HASHES = 1 << 16
# Bits that sum up which words a text holds.
BAG_BITS = 2048
# More texts with one sketch than this are split into parts, and each two parts are compared by themselves.
PART_TEXTS = 4096

_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))[:, None] | np.uint64(1)


def words_of(text: str) -> np.ndarray:
    """A hash of each word; letter case and ASCII punctuation don't count."""
    codes = np.frombuffer(b" " + text.lower().encode("utf-8").translate(_LETTERS) + b" ", np.uint8)
    turns = np.flatnonzero(np.diff(codes != 32)) + 1
    return stretch_hashes(codes, turns[::2], turns[1::2])


def sketches_of(words: np.ndarray) -> np.ndarray:
    """The sketches of a text, fewer words than a shingle counting as one; none without words."""
    if not len(words):
        return np.zeros(0, np.int64)
    starts = np.arange(max(1, len(words) - SHINGLE_WORDS + 1))
    shingles = stretch_hashes(words, starts, np.minimum(starts + SHINGLE_WORDS, len(words)))
    order = np.argsort(shingles, kind="stable")
    again = np.r_[False, shingles[order[1:]] == shingles[order[:-1]]]
    if again.any():
        run = np.arange(len(order))
        earlier = run - np.maximum.accumulate(np.where(again, 0, run))
        shingles[order] += earlier.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    few, sketches = min(SKETCH_SHINGLES, len(shingles)), []
    functions = max(8, BLOCK_HASHES // len(shingles))
    for start in range(0, SKETCHES, functions):
        seeds = _SEEDS[start : start + functions]
        ranked, least = shingles[None, :] * seeds, []
        for _ in range(few):
            least.append(ranked.argmin(axis=1))
            ranked[np.arange(len(seeds)), least[-1]] = np.iinfo(np.uint64).max
        found = seeds[:, 0]
        for place in np.sort(least, axis=0):
            found = mix(found * np.uint64(31) + shingles[place])
        sketches.append(found)
    return np.concatenate(sketches).view(np.int64)


def aligned_within(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` word edits turn one text into the other."""
    shared = min(len(a), len(b))
    longer = len(a) + len(b) - 2 * shared
    if longer > most:
        return False
    differing = np.flatnonzero(a[:shared] != b[:shared])
    if len(differing) + longer <= most:
        return True
    # Each word without a partner costs an edit, wherever it stands.
    words, number = np.unique(np.concatenate([a, b]), return_inverse=True)
    spare = np.bincount(number[: len(a)], minlength=len(words)) - np.bincount(number[len(a) :], minlength=len(words))
    if max(spare[spare > 0].sum(), -spare[spare < 0].sum()) > most:
        return False
    start = differing[0] if len(differing) else shared
    return word_edits(number[start : len(a)].tolist(), number[len(a) + start :].tolist()) <= most


def word_edits(a: list[int], b: list[int]) -> int:
    """The fewest edits that turn one list into the other. Neighbours in the table of edits differ by
    one at most, so a column is kept as two numbers with a bit for each row that is one more
    (``up``) or less (``down``) than the row above, and a few operations lead to the next column."""
    places: dict[int, int] = {}
    for row, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << row
    rows, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, edits = rows, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        level = equal | down
        across = ((equal & up) + up ^ up | equal) & rows
        more, less = down | (across | up) ^ rows, up & across
        edits += bool(more & last) - bool(less & last) if a else 1
        more, less = (more << 1 | 1) & rows, less << 1 & rows
        up, down = less | (level | more) ^ rows, more & level
    return edits


def similar(a: np.ndarray, b: np.ndarray, least: float = LEAST_SIMILARITY) -> bool:
    return aligned_within(a, b, int((1 - least) * max(len(a), len(b)) + 1e-9))


def bag_of(words: np.ndarray) -> bytes:
    """A bit for each group of words: whether the text holds an odd number of them. An edit changes at most two."""
    return np.packbits((np.bincount((words % np.uint64(BAG_BITS)).astype(np.int64), minlength=BAG_BITS) & 1).astype(bool)).tobytes()


def possible_links(texts: list[tuple], between_parts: bool) -> list[tuple]:
    """Pairs of ids of (id, class, part, size, bag) whose classes differ and whose sizes and bags allow
    for a link; with ``between_parts``, only those of different parts."""
    texts = sorted(texts, key=lambda text: text[3])
    ids, classes, parts, sizes, bags = zip(*texts)
    classes, parts, sizes = np.unique(classes, return_inverse=True)[1], np.array(parts), np.array(sizes)
    bags = np.frombuffer(b"".join(bags), np.uint64).reshape(len(texts), -1)
    most = ((1 - LEAST_SIMILARITY) * sizes + 1e-9).astype(np.int64)
    found = []
    for i, stop in enumerate(np.searchsorted(sizes, sizes / LEAST_SIMILARITY + 1e-6, side="right").tolist()):
        apart = classes[i + 1 : stop] != classes[i]
        if between_parts:
            apart &= parts[i + 1 : stop] != parts[i]
        others = np.flatnonzero(apart) + i + 1
        # With so many edits, the bags differ in two bits for each, less one for each word that a text is longer.
        differing = np.bitwise_count(bags[others] ^ bags[i]).sum(axis=1, dtype=np.int64)
        found += [(ids[i], ids[j]) for j in others[differing + sizes[others] - sizes[i] <= 2 * most[others]].tolist()]
    return found


def _possible_link_rows(batches):
    """What ``possible_links`` finds in each group of rows, which are sorted by the group's three columns."""
    batches = iter(batches)
    for first in batches:
        kind = first.schema.field("id").type
        rows = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (_, low, high), group in groupby(rows, key=lambda row: row[:3]):
            found = possible_links([row[3:] for row in group], low != high)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind) for ids in zip(*found)], names=["a", "b"])


def _pairs_between_classes(met: DataFrame, classes: DataFrame, words: DataFrame) -> DataFrame:
    """All pairs (a, b) of texts that share a sketch, are in different classes and may be similar."""
    members = met.join(classes.toDF("id", "class"), "id", "left").select("sketch", "id", F.coalesce("class", "id").alias("class"))
    mixed = members.groupBy("sketch").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high")) \
        .where("low < high").select("sketch", F.ceil(F.col("texts") / PART_TEXTS).alias("parts"))
    members = members.join(mixed, "sketch").withColumn("part", F.expr("pmod(xxhash64(id), parts)")) \
        .join(words.select("id", "size", "bag"), "id").withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    groups = members.select("sketch", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "class", "part", "size", "bag")
    key = met.schema["id"].dataType
    found = groups.repartition("sketch", "low", "high").sortWithinPartitions("sketch", "low", "high").mapInArrow(
        _possible_link_rows, T.StructType([T.StructField("a", key), T.StructField("b", key)]))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    side = lambda name: words.select(F.col("id").alias(name), F.col("words").alias(f"words_{name}"))
    return add_columns(pairs.join(side("a"), "a").join(side("b"), "b"), "linked boolean", lambda batch: [[
        similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
        for a, b in zip(batch.column("words_a").to_pylist(), batch.column("words_b").to_pylist())]]).where("linked").select("a", "b")


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id, kept): each key of ``docs`` with the smallest key of its class, which is
    the one kept. Equal texts are always in one class, empty ones too. A null text is in a class
    of its own; rows with a null key have a null class and are kept. Other columns play no part."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def sketch(batch):
        digests, sketches = [], []
        for value in batch.column("text").to_pylist():
            digests.append(None if value is None else hashlib.blake2b(value.encode("utf-8"), digest_size=16).digest())
            sketches.append(b"" if value is None else sketches_of(words_of(value)).astype(">i8").tobytes())
        return [digests, sketches]

    known = materialize(spark, add_columns(rows.where("id is not null"), "digest binary, sketches binary", sketch).drop("text"), "sketches")
    first = known.where("digest is not null").groupBy("digest").agg(F.min(F.struct("id", "sketches")).alias("first"))
    first = materialize(spark, first.select("digest", "first.*"), "texts")
    drop_unused_shuffles(spark)
    # Each text meets the smallest and the largest key that share a sketch with it.
    shared = first.select("id", F.explode(F.expr(
        "if(octet_length(sketches) = 0, null, transform(sequence(1, octet_length(sketches), 8), i -> substring(sketches, i, 8)))")).alias("sketch"))
    ends = shared.groupBy("sketch").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    met = materialize(spark, shared.join(ends, "sketch"), "met")
    pairs = met.select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
    pairs = materialize(spark, pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(), "pairs")
    drop_unused_shuffles(spark)

    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    def split(batch):
        texts = [words_of(t or "") for t in batch.column("text").to_pylist()]
        return [[words.tobytes() for words in texts], [len(words) for words in texts], [bag_of(words) for words in texts]]

    words = add_columns(rows.join(wanted.hint("merge"), "id", "left_semi"), "words binary, size int, bag binary", split)
    words = materialize(spark, words.select("id", "words", "size", "bag").dropDuplicates(["id"]), "words")
    classes = materialize(spark, connected_components(_linked(pairs, words)), "classes")
    between = materialize(spark, _pairs_between_classes(met.select("sketch", "id"), classes, words), "pairs_between_classes")
    more = materialize(spark, _linked(between, words), "links_between_classes")
    if not more.isEmpty():
        classes = connected_components(classes.toDF("a", "b").unionByName(more))

    of_text = first.select("digest", F.col("id").alias("node")).join(classes, "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("class_id"))
    found = known.select("id", "digest").join(of_text, "digest", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
    nameless = rows.where("id is null").select("id", F.col("id").alias("class_id"))
    return found.unionByName(nameless).select(F.col("id").alias(key), "class_id", F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copy_classes(documents(spark, folder))
