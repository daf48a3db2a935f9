"""Removes passages that occur more than once anywhere in a table of texts, byte for byte.

A passage is a run of ``LENGTH`` bytes. In each, the run of ``SEED`` bytes with the smallest
hash is its anchor, so all copies of a passage have the same anchor at the same place. Only
texts that share anchors are looked at again. The places with one anchor form a group, whose
suffixes from the anchor on are sorted; a stack scan over their common prefixes yields the
intervals of suffixes that agree longest to the right. Within each, the bytes to the left
tell how far the repeat extends and where it differs, which gives every maximal repeat with
all its occurrences. Anchors with more places than one task should hold are settled by
counting hashes of their passages instead, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.columns import add_columns, documents, texts_of
from lodestar.llm.hashes import stretch_hashes, window_hashes
from lodestar.session import materialize

LENGTH = 200
SEED = 40
# Places of one anchor that are sorted in one task.
GROUP_PLACES = 500
# An anchor's hash and place share 64 bits; the low 27 hold the place.
_HASH_PART = np.uint64((1 << 64) - (1 << 27))


def anchors_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of each anchor of a text; none if it is shorter than a passage."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = window_hashes(np.frombuffer(data, np.uint8), SEED)
    # Equal hashes are told apart by place, the first one counts.
    least, width, reach = hashes & _HASH_PART | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - SEED + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    changes = np.flatnonzero(least[1:] != least[:-1]) + 1
    places = (least[np.append(0, changes)] & ~_HASH_PART).astype(np.int64)
    return places, hashes.view(np.int64)[places]


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def prefix_intervals(suffixes: list[bytes]):
    """(common prefix, first, last) of each interval of sorted suffixes that agree on more bytes
    than those around it."""
    stack = [(0, 0)]
    for i in range(1, len(suffixes) + 1):
        shared = common_prefix(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else 0
        first = i - 1
        while stack[-1][0] > shared:
            length, first = stack.pop()
            yield length, first, i - 1
        if stack[-1][0] < shared:
            stack.append((shared, first))


def repeats_in_group(places: list[tuple[bytes, bytes]]) -> list[tuple[int, int, int]]:
    """(place, bytes to the left, bytes to the right) of the repeats of at least ``LENGTH`` bytes
    among places given as reversed text before the anchor and text from the anchor on."""
    order = sorted(range(len(places)), key=lambda i: places[i][1])
    found: dict[tuple[int, int], int] = {}
    for right, first, last in prefix_intervals([places[i][1] for i in order]):
        members = sorted(order[first : last + 1], key=lambda i: places[i][0])
        # Sorted by what is on the left, the longest match stands next to each member.
        for one, other in zip(members, members[1:]):
            left = common_prefix(places[one][0], places[other][0])
            if left + right >= LENGTH:
                for place in (one, other):
                    found[place, right] = max(left, found.get((place, right), 0))
    return [(place, left, right) for (place, right), left in found.items()]


def _group_spans(batches):
    """Spans of repeats from rows that are sorted by anchor, so that groups are contiguous."""
    anchor, rows = None, []

    def spans():
        found = repeats_in_group([(left, right) for _, _, left, right in rows])
        keys = [rows[i][0] for i, _, _ in found]
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array([rows[i][1] - left for i, left, _ in found], pa.int64()),
            pa.array([rows[i][1] + right for i, _, right in found], pa.int64())], names=["key", "start", "end"])

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != anchor:
                if len(rows) > 1:
                    yield spans()
                anchor, rows = row[0], []
            rows.append(row[1:])
    if len(rows) > 1:
        yield spans()


def _window_rows(batches):
    """A hash of every passage that belongs to an anchor with very many places."""
    for batch in batches:
        for key, text, crowded in zip(*(column.to_pylist() for column in batch.columns)):
            places, hashes = anchors_of(text)
            chosen = places[np.isin(hashes, np.array(crowded, np.int64))]
            if len(chosen):
                near = np.unique((chosen[:, None] - np.arange(LENGTH - SEED + 1)).ravel())
                starts = near[(near >= 0) & (near + LENGTH <= len(text))]
                values = stretch_hashes(np.frombuffer(text, np.uint8), starts, starts + LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), key), pa.int64()), pa.array(starts, pa.int64()), pa.array(values)],
                                                 names=["key", "start", "passage"])


def _place_rows(batches):
    """Each place of a shared anchor with the bytes around it."""
    for batch in batches:
        rows = []
        for key, text, shared in zip(*(column.to_pylist() for column in batch.columns)):
            places, hashes = anchors_of(text)
            for place, anchor in zip(*(x[np.isin(hashes, np.array(shared, np.int64))].tolist() for x in (places, hashes))):
                rows.append((anchor, key, place, text[max(0, place - LENGTH + SEED) : place][::-1], text[place : place + LENGTH]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         names=["anchor", "key", "place", "before", "after"])


def _without(text: bytes, spans: list[dict]) -> tuple[int, int, str]:
    """Bytes removed, maximal stretches removed, and the SHA-256 of the rest."""
    kept, at, stretches, removed = hashlib.sha256(), 0, 0, 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > at or not stretches:
            kept.update(text[at : span["start"]])
            stretches, at = stretches + 1, span["start"]
        removed += max(0, span["end"] - at)
        at = max(at, span["end"])
    kept.update(text[at:])
    return removed, stretches, kept.hexdigest()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) for each row: its size, what was removed,
    in how many stretches, and the digest of the bytes left. Equal texts repeat each other as a
    whole, repeated rows too. Null counts as empty; texts under ``LENGTH`` bytes stay whole."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = materialize(spark, add_columns(rows, "digest string, anchors array<bigint>", lambda batch: [list(x) for x in zip(*(
        (hashlib.sha256(data).hexdigest(), anchors_of(data)[1]) for data in (t.encode("utf-8") for t in texts_of(batch))))] or [[], []])
        .select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"), "anchors"), "anchors")
    texts = known.groupBy("digest").agg(F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
    texts = materialize(spark, texts.withColumn("key", F.monotonically_increasing_id()), "texts")

    places = texts.select("key", F.explode("anchors").alias("anchor"))
    shared = places.groupBy("anchor").count().where("count > 1")
    marked = places.join(shared, "anchor").groupBy("key").agg(
        F.collect_set(F.when(F.col("count") <= GROUP_PLACES, F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(F.col("count") > GROUP_PLACES, F.col("anchor"))).alias("crowded"))
    wanted = texts.drop("anchors").join(marked, "key")
    suspects = rows.select(F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.col("text").cast("binary").alias("data")) \
        .join(wanted.hint("merge"), "digest").dropDuplicates(["digest"])
    suspects = materialize(spark, suspects, "suspects")

    around = suspects.where(F.size("shared") > 0).select("key", "data", "shared").mapInArrow(
        _place_rows, "anchor bigint, key bigint, place bigint, before binary, after binary")
    spans = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_group_spans, "key bigint, start bigint, end bigint")
    windows = materialize(spark, suspects.where(F.size("crowded") > 0).select("key", "data", "crowded").mapInArrow(
        _window_rows, "key bigint, start bigint, passage bigint"), "passages")
    again = windows.groupBy("passage").count().where("count > 1").select("passage")
    counted = windows.join(again, "passage", "left_semi").select("key", "start", (F.col("start") + LENGTH).alias("end"))
    spans = spans.unionByName(counted).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    cut = add_columns(suspects.where("copies = 1").select("digest", "key", "data").join(spans, "key"),
                      "n_removed bigint, n_spans bigint, kept_sha256 string",
                      lambda batch: list(zip(*(_without(d, s) for d, s in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist())))))
    whole = texts.where("copies > 1").select("digest", F.lit(True).alias("copied"))
    gone = F.col("copied").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return (known.drop("anchors").join(cut.select("digest", "n_removed", "n_spans", "kept_sha256"), "digest", "left").join(whole, "digest", "left")
            .select(F.col("id").alias(key), "n_bytes",
                    F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(gone, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages found elsewhere are removed."""
    return remove_repeats(documents(spark, folder))
