"""Scores texts with a word n-gram model that is learned from a table of any size.

Documents are dealt into blocks, which hold their texts as numbers into a list of the block's
own words. Counts are summed over all blocks by key: each block sends its own keys, cut into
stretches of the key range, and gets back the totals of just these. So a block knows the counts
of every n-gram it holds, and no task needs the counts of the whole table.

An n-gram of two or three words counts if it was read at least twice. Its probability is its
discounted share of what followed the words before it; what the discounts and the rarer n-grams
leave over goes to the model without the first word. Keys are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.columns import documents, fold
from lodestar.llm.hashes import mix
from lodestar.session import drop_unused_shuffles, materialize

# Stands for the end of a text; no word holds white space.
END = b"\n"
LEAST_COUNT = 2
# Rounds of counting: words and pairs, triples and what follows a word, what follows a pair.
ROUNDS = 3
# Taken off each count of a longer n-gram and left to the shorter ones.
DISCOUNT = 0.5
BLOCK_BYTES = 4_000_000
# The last bit of a key tells words from longer n-grams.
_LONGER = np.uint64(1)
# About how many keys one stretch of the key range gets from all blocks.
STRETCH_KEYS = 1_000_000

_BLOCK = "block string, keys array<bigint>, learn binary, sizes binary, tokens binary, words binary, learned bigint"
_AFTER_WORD, _AFTER_PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return text.encode("utf-8").lower().split()


def pack(values: np.ndarray) -> bytes:
    """The bytes of numbers, all first bytes before all second ones, which compress better."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def number_texts(docs: DataFrame) -> DataFrame:
    """Blocks of the texts of (id, text, learn), each with the hashes of its words and its training tokens."""
    schema = pa.schema([("block", pa.string()), ("keys", pa.list_(pa.int64())), ("learn", pa.binary()), ("sizes", pa.binary()),
                        ("tokens", pa.binary()), ("words", pa.binary()), ("learned", pa.int64())])

    def blocks(batches):
        number = defaultdict()
        number.default_factory = number.__len__
        keys, learn, tokens, size, made = [], [], [], 0, 0

        def block():
            sizes, ids = np.array([len(t) for t in tokens], "<i4"), np.concatenate(tokens)
            flags = np.array(learn, bool)
            hashes = b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in number)
            name = f"{TaskContext.get().partitionId()}-{made}"
            row = [[name], [keys], [flags.tobytes()], [sizes.tobytes()], [pack(ids)], [hashes], [sizes[flags].sum()]]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for key, text, use in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py() or ""
                found = words_of(text)
                found.append(END)
                tokens.append(np.fromiter(map(number.__getitem__, found), "<i4", len(found)))
                keys.append(key.as_py())
                learn.append(use.as_py())
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block()
                    made, size = made + 1, 0
                    number.clear()
                    pa.default_memory_pool().release_unused()
                    keys, learn, tokens = [], [], []
        if keys:
            yield block()

    return docs.select("id", "text", "learn").mapInArrow(blocks, _BLOCK)


class Block:
    """The texts of a block, and what is known of their n-grams after some rounds of counting.

    Arrays over tokens tell of the n-gram that ends there, and are 0 where a text is too short."""

    def __init__(self, learn: bytes, sizes: bytes, tokens: bytes, words: bytes, rounds: list[np.ndarray]):
        self.learn, self.sizes = np.frombuffer(learn, bool), np.frombuffer(sizes, "<i4")
        self.ids, self.words = unpack(tokens, np.int32), np.frombuffer(words, "<u8") & ~_LONGER
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.use = np.repeat(self.learn, self.sizes)
        self.inner = np.ones(len(self.ids), bool)
        self.inner[self.starts] = False
        self.totals: list[np.ndarray] = []
        for sums in rounds:
            self.totals.append(sums[np.unique(self.request()[0], return_inverse=True)[1]])

    @cached_property
    def pair_keys(self) -> np.ndarray:
        """Keys of the pairs that end at each token but the first of the block."""
        hashes = self.words[self.ids]
        return mix(mix(hashes[:-1] + np.uint64(1)) + hashes[1:]) | _LONGER

    @cached_property
    def word_counts(self) -> np.ndarray:
        return self.totals[0][: len(self.words)]

    @cached_property
    def pairs(self) -> np.ndarray:
        found = np.zeros(len(self.ids))
        found[self.inner] = self.totals[0][len(self.words) :]
        return np.where(found >= LEAST_COUNT, found, 0)

    @cached_property
    def triple_at(self) -> np.ndarray:
        """Tokens that end a triple whose two pairs count; no other triple can."""
        return np.flatnonzero((self.pairs[1:] > 0) & (self.pairs[:-1] > 0)) + 1

    @cached_property
    def triples(self) -> np.ndarray:
        found = np.zeros(len(self.ids))
        found[self.triple_at] = self.totals[1][: len(self.triple_at)]
        return np.where(found >= LEAST_COUNT, found, 0)

    def kept_mass(self, counts: np.ndarray) -> np.ndarray:
        """What each training token adds to the discounted counts after the words before it."""
        return np.where(self.use & (counts > 0), 1 - DISCOUNT / np.maximum(counts, 1), 0)

    def request(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the next round of counting, and what the block adds to the total of each."""
        if not self.totals:
            inner = np.flatnonzero(self.inner)
            return (np.concatenate([self.words, self.pair_keys[inner - 1]]),
                    np.concatenate([np.bincount(self.ids, self.use, len(self.words)), self.use[inner].astype(float)]))
        if len(self.totals) == 1:
            at, known = self.triple_at, self.word_counts >= LEAST_COUNT
            after = np.bincount(self.ids[:-1], self.kept_mass(self.pairs)[1:], len(self.words))
            return (np.concatenate([mix(self.pair_keys[at - 2] + self.words[self.ids[at]] * _AFTER_PAIR), mix(self.words[known] ^ _AFTER_WORD)]),
                    np.concatenate([self.use[at].astype(float), after[known]]))
        at = np.flatnonzero(self.pairs)
        return mix(self.pair_keys[at - 1] ^ _AFTER_PAIR), np.append(self.kept_mass(self.triples), 0)[at + 1]

    def scores(self, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each token on its own, and after the two before it."""
        single = ((self.word_counts + 1) / (total + distinct + 1))[self.ids]
        mass = np.zeros(len(self.words))
        mass[self.word_counts >= LEAST_COUNT] = self.totals[1][len(self.triple_at) :]
        chance = single.copy()
        after_pair = np.zeros(len(self.ids))
        after_pair[self.pairs > 0] = self.totals[2]
        before = self.ids[:-1]
        for counts, whole, kept in ((self.pairs, self.word_counts[before], mass[before]), (self.triples, self.pairs[:-1], after_pair[:-1])):
            at = np.flatnonzero(self.inner[1:] & (whole > 0))
            own = np.maximum(counts[at + 1] - DISCOUNT, 0)
            chance[at + 1] = (own + (whole[at] - kept[at]) * chance[at + 1]) / whole[at]
        return np.log10(single), np.log10(chance)


def _blocks_of(batch: pa.RecordBatch, turns: int):
    """The blocks of a batch after some rounds; ``parts`` has the totals of each round and stretch, in order."""
    for learn, sizes, tokens, words, parts in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("learn", "sizes", "tokens", "words", "parts"))):
        rounds = [[np.zeros(0)] for _ in range(turns)]
        for turn, _, sums in zip(*(parts.values.field(i) for i in range(3))) if parts.is_valid else ():
            rounds[turn.as_py()].append(unpack(sums.as_py(), np.float64))
        yield Block(learn.as_py(), sizes.as_py(), tokens.as_py(), words.as_py(), [np.concatenate(r) for r in rounds])


def sum_over_blocks(blocks: DataFrame, stretches: int, turn: int) -> DataFrame:
    """Totals of the keys that blocks ask for next: (block, turn, stretch, sums, words), with the
    number of distinct training words of a stretch in one of its rows."""

    def send(batches):
        for batch in batches:
            for block, label in zip(_blocks_of(batch, turn), batch.column(batch.schema.get_field_index("block")).to_pylist()):
                asked, values = block.request()
                keys, place = np.unique(asked, return_inverse=True)
                sums = np.bincount(place, values, len(keys))
                parts, first = np.unique(((keys >> np.uint64(32)) * np.uint64(stretches)) >> np.uint64(32), return_index=True)
                spans = [slice(a, b) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(keys)])]
                columns = [[label] * len(spans), parts.astype(np.int64), [pack(np.diff(keys[s], prepend=np.uint64(0))) for s in spans], [pack(sums[s]) for s in spans]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary(), pa.binary()))],
                                                 names=["block", "stretch", "keys", "sums"])
                pa.default_memory_pool().release_unused()

    def add(table):
        table = table.sort_by("block")
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        values = np.concatenate([unpack(s, np.float64) for s in table["sums"].to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, values, len(distinct))
        words = [int(((distinct & _LONGER == 0) & (sums > 0)).sum())] + [0] * (len(keys) - 1)
        own = np.split(sums[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": table["block"], "turn": pa.array([turn] * len(keys), pa.int64()), "stretch": table["stretch"],
                         "sums": pa.array([pack(s) for s in own], pa.binary()), "words": pa.array(words, pa.int64())})

    asked = blocks.mapInArrow(send, "block string, stretch bigint, keys binary, sums binary")
    return materialize(blocks.sparkSession, asked.repartition(stretches, "stretch").groupBy("stretch").applyInArrow(
        add, "block string, turn bigint, stretch bigint, sums binary, words bigint"), "n-gram-counts")


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of (id, text, learn) whose ``learn`` is true and score all of them.

    Returns id, learn, n_tokens, n_known, train_tokens, base_score (words on their own) and score
    (after the two words before). Null and empty texts consist of their end; repeated rows count and
    are scored each time. Without training rows every probability is 1. Other columns play no part."""
    spark = docs.sparkSession
    blocks = materialize(spark, number_texts(docs), "blocks")
    count, tokens, total = blocks.agg(F.count("*"), F.coalesce(F.sum(F.expr("octet_length(tokens) div 4")), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    known = blocks.withColumn("parts", F.expr("cast(null as array<struct<turn: bigint, stretch: bigint, sums: binary>>)"))
    # With about one block in a task, a worker holds few of them at a time.
    dealt, sums = blocks.repartition(max(1, count), "block"), None
    for turn in range(ROUNDS):
        found = sum_over_blocks(known, math.ceil((2 * tokens + 1) / STRETCH_KEYS), turn)
        drop_unused_shuffles(spark)
        sums = found if sums is None else sums.unionByName(found)
        known = dealt.join(sums.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("turn", "stretch", "sums"))).alias("parts")), "block", "left")
    distinct = sums.where("turn = 0").agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    result = pa.schema([("id", pa.int64()), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(batches):
        for batch in batches:
            for block, keys in zip(_blocks_of(batch, ROUNDS), batch.column(batch.schema.get_field_index("keys"))):
                single, chance = block.scores(total, distinct)
                add = lambda values: np.add.reduceat(values, block.starts)
                columns = [keys.as_py(), block.learn, block.sizes, add((block.word_counts > 0)[block.ids].astype(int)),
                           np.full(len(block.sizes), total), add(single), add(chance)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, result)], schema=result)
            pa.default_memory_pool().release_unused()

    return known.mapInArrow(score, "id bigint, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a seventh of the ids is held out from learning."""
    docs = documents(spark, folder).select(F.col("doc_id").alias("id"), "text", (fold("doc_id", 7) != 2).alias("learn"))
    return score_texts(docs).select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
