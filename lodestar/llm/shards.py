"""Shuffles rows uniformly into shards whose row counts are equal, at most one apart.

Each input partition is put in random order and written once. How many of its rows go to
each shard is then drawn from the exact distribution that a uniform shuffle of all rows
gives: a row of the communication matrix, hypergeometric given the room left in the shards.
A row's place in its partition decides its shard. After the exchange the rows of a shard are
put in random order again, in blocks that are counted first, so that no task holds a shard.

The matrix has one number for each partition and shard, as many as Spark's own record of the
same exchange; no row passes through the driver.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.columns import documents, without
from lodestar.session import materialize

# Largest number of objects that NumPy's sampler draws from.
_SAMPLER_LIMIT = 1_000_000_000
# A lookup table of at most this many numbers is sent to every executor.
BROADCAST_CELLS = 4_000_000


def draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` objects are good, if they are taken at random from ``good + bad``."""
    if good + bad < _SAMPLER_LIMIT:
        return int(rng.hypergeometric(good, bad, taken)) if good and taken else 0
    low, high = max(0, taken - bad), min(good, taken)
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    middle = min(high, max(low, (good + 1) * (taken + 1) // (good + bad + 2)))
    chance = math.exp(choose(good, middle) + choose(bad, taken - middle) - choose(good + bad, taken))
    # Walk outwards from the likeliest number until the drawn share of probability is used up.
    left, down, up, below, above = rng.random() - chance, middle, middle, chance, chance
    while left > 0 and (down > low or up < high) and below + above > 1e-18:
        if down > low:
            below *= down * (bad - taken + down) / ((good - down + 1) * (taken - down + 1))
            down, left = down - 1, left - below
            if left <= 0:
                return down
        if up < high:
            above *= (good - up) * (taken - up) / ((up + 1) * (bad - taken + up + 1))
            up, left = up + 1, left - above
            if left <= 0:
                return up
    return middle


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard, drawn for a uniform shuffle."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for count in rows:
        sent, rest = [], sum(room)
        for free in room:
            rest -= free
            sent.append(draw(rng, free, rest, count))
            count -= sent[-1]
        room = [free - n for free, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _lookup(spark: SparkSession, rows: list[dict], kind: str, cells: int) -> DataFrame:
    """A small table from the driver; it is broadcast if it is small enough."""
    table = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>")).alias("_r")).select("_r.*")
    return F.broadcast(table) if cells <= BROADCAST_CELLS else table


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 11, rows_per_block: int = 100_000) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2
    and so on within the shard). Equal rows are shuffled as separate rows, nulls play no part,
    an empty table stays empty, and columns already named ``shard`` or ``slot`` are replaced."""
    spark = docs.sparkSession
    plain = without(docs, ["shard", "slot", "_row", "_partition", "_block"])
    columns = plain.columns
    mixed = (plain.withColumn("_row", F.rand(seed)).sortWithinPartitions("_row")
             .withColumn("_row", F.monotonically_increasing_id()))
    staged = materialize(spark, mixed, "shuffled").withColumn("_partition", F.shiftright("_row", 33).cast("int"))
    counts = staged.groupBy("_partition").count().orderBy("_partition").collect()
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    bounds = [{"_partition": p, "_upto": np.cumsum(sent).tolist()} for (p, _), sent in zip(counts, matrix)]
    blocks = max(1, math.ceil(sum(n for _, n in counts) / shards / rows_per_block))

    place = F.col("_row").bitwiseAND((1 << 33) - 1)
    sent = (staged.join(_lookup(spark, bounds, "_partition:int,_upto:array<bigint>", len(bounds) * shards), "_partition")
            .withColumn("shard", F.size(F.filter("_upto", lambda upto: upto <= place)))
            .withColumn("_block", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(blocks)).cast("int")).drop("_upto", "_partition"))
    starts, before = [], {}
    for shard, block, n in sent.groupBy("shard", "_block").count().orderBy("shard", "_block").collect():
        starts.append({"shard": shard, "_block": block, "_start": before.get(shard, 0)})
        before[shard] = before.get(shard, 0) + n
    order = Window.partitionBy("shard", "_block").orderBy(F.xxhash64("_row", F.lit(seed + 1)), "_row")
    return (sent.withColumn("_place", F.row_number().over(order))
            .join(_lookup(spark, starts, "shard:int,_block:int,_start:bigint", len(starts)), ["shard", "_block"])
            .select(*[F.col(f"`{c}`") for c in columns], "shard", (F.col("_start") + F.col("_place") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shuffle all documents into shards with equal row counts; report place, size and digest."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return shuffle_into_shards(documents(spark, folder).select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
