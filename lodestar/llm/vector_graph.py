"""Links between nearly equal vectors, found by searching a pruned neighbour graph.

Equal vectors are joined first. The others go to the cells of their three nearest centres,
which are fitted on a bounded sample; cells with many rows are dealt out in blocks, and each
block is searched for the rows of each other. A block's graph is built on overlapping
clusters: each gives its vectors a short, robustly pruned list of neighbours, and the lists
are united. A search walks greedily from the clusters' medoids to the query, then spreads
over everything in range. Every link is confirmed by its cosine in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.session import materialize
from lodestar.sources.tables import read_table

LEAST_COSINE = 0.9
# Vectors that centres are fitted on, and the most centres.
SAMPLE_ROWS = 20_000
MOST_CENTRES = 4_096
ROWS_PER_CENTRE = 400
CELLS_PER_VECTOR = 3
BLOCK_ROWS = 1_500
# Length of a neighbour list, and how much nearer a kept neighbour must be to drop another.
NEIGHBOURS = 20
PRUNING = 1.2
# A search spreads from vectors that are this much less alike than a link, too.
SLACK = 0.08


def unit_rows(vectors: list) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, count: int, seed: int = 3, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; a centre that loses all its rows stays where it is."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def pruned_neighbours(alike: np.ndarray, own: int) -> list[int]:
    """Neighbours of a vector, nearest first, without those that a kept one is clearly nearer to."""
    order = np.argsort(-alike[own], kind="stable")[: 4 * NEIGHBOURS]
    order, kept = order[order != own], []
    while len(order) and len(kept) < NEIGHBOURS:
        nearest, order = order[0], order[1:]
        kept.append(int(nearest))
        order = order[PRUNING * (1 - alike[nearest, order]) > 1 - alike[own, order]]
    return kept


def build_graph(rows: np.ndarray, cluster_rows: int = 500) -> tuple[list[np.ndarray], np.ndarray]:
    """Neighbour lists of all rows, united from overlapping clusters, and the medoids."""
    centres = fit_centres(rows, math.ceil(len(rows) / cluster_rows))
    near = np.argsort(-(rows @ centres.T), axis=1)[:, :2]
    lists, medoids = [set() for _ in rows], []
    for cluster in range(len(centres)):
        members = np.flatnonzero((near == cluster).any(axis=1))
        if not len(members):
            continue
        alike = rows[members] @ rows[members].T
        medoids.append(members[(rows[members] @ centres[cluster]).argmax()])
        for i, row in enumerate(members.tolist()):
            for other in members[pruned_neighbours(alike, i)].tolist():
                lists[row].add(other)
                lists[other].add(row)
    return [np.array(sorted(found), np.int64) for found in lists], np.array(medoids)


def search_range(rows: np.ndarray, graph: list[np.ndarray], medoids: np.ndarray, query: np.ndarray, own: int | None) -> np.ndarray:
    """Rows with at least ``LEAST_COSINE`` to the query; ``own`` is its place if it is one of them."""
    alike = rows[medoids] @ query
    at, best = medoids[alike.argmax()], alike.max()
    while len(graph[at]):
        alike = rows[graph[at]] @ query
        if alike.max() <= best:
            break
        at, best = graph[at][alike.argmax()], alike.max()
    seen, found = np.zeros(len(rows), bool), []
    edge = np.unique([at] if own is None else [at, own])
    while len(edge):
        seen[edge] = True
        alike = rows[edge] @ query
        found.append(edge[alike >= LEAST_COSINE])
        edge = edge[alike >= LEAST_COSINE - SLACK]
        if len(edge):
            edge = np.unique(np.concatenate([graph[i] for i in edge]))
            edge = edge[~seen[edge]]
    return np.concatenate(found)


def _block_links(batches):
    """Links of one task: how many vectors each query is linked to, and edges that join them."""
    table = pa.Table.from_batches(batches)
    tasks = {}
    for row in table.to_pylist():
        tasks.setdefault((row["cell"], row["i"], row["j"]), []).append(row)
    for (cell, i, j), members in tasks.items():
        rows = unit_rows([m["embedding"] for m in members])
        keys, copies, cells = (np.array([m[c] for m in members]) for c in ("key", "copies", "cells"))
        index = np.array([k for k, m in enumerate(members) if m["block"] == i], int)
        queries = [k for k, m in enumerate(members) if m["block"] == j]
        if not len(index):
            continue
        graph, medoids = build_graph(rows[index])
        place, root, out = {k: p for p, k in enumerate(index.tolist())}, np.arange(len(members)), []
        for query in queries:
            found = index[search_range(rows[index], graph, medoids, rows[query], place.get(query))]
            found = found[found != query]
            # A pair that shares several cells counts in the first of them.
            common = (cells[found][:, :, None] == cells[query][None, None, :]).any(axis=2)
            found = found[np.where(common, cells[found], np.iinfo(np.int64).max).min(axis=1) == cell] if len(found) else found
            out.append((int(keys[query]), None, int(copies[found].sum())))
            for other in found[np.unique(root[found], return_index=True)[1]].tolist():
                if root[other] != root[query]:
                    out.append((int(keys[query]), int(keys[other]), 0))
                    root[root == root[other]] = root[query]
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], names=["a", "b", "n"])


def link_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for each row. Null, zero and non-finite vectors link with
    nothing; vectors of different lengths don't either. Equal vectors, and repeated rows, link."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = materialize(spark, rows.where(usable & F.col("id").isNotNull()).groupBy("embedding").agg(
        F.min("id").alias("key"), F.count("*").alias("copies")), "vectors")
    found = None
    for width, count in distinct.groupBy(F.size("embedding")).count().orderBy("count").collect():
        some = distinct.where(F.size("embedding") == width)
        sample = some.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).collect()
        centres = fit_centres(unit_rows([r[0] for r in sample]), min(MOST_CENTRES, math.ceil(count / ROWS_PER_CENTRE)))

        def assign(batches, centres=centres):
            for batch in batches:
                if batch.num_rows:
                    near = np.argsort(-(unit_rows(batch.column("embedding").to_pylist()) @ centres.T), axis=1)[:, :CELLS_PER_VECTOR]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near.astype(np.int64)), pa.list_(pa.int64()))],
                                                     names=[*batch.schema.names, "cells"])

        placed = materialize(spark, some.mapInArrow(assign, "embedding array<double>, key bigint, copies bigint, cells array<bigint>"), "cells")
        member = placed.withColumn("cell", F.explode("cells"))
        sizes = member.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
        member = member.join(F.broadcast(sizes), "cell").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        pair = lambda i, j: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))
        others = F.sequence(F.lit(0), F.col("blocks") - 1)
        tasks = F.array_distinct(F.concat(F.transform(others, lambda o: pair(F.col("block"), o)), F.transform(others, lambda o: pair(o, F.col("block")))))
        dealt = member.withColumn("task", F.explode(tasks)).select("cell", "task.i", "task.j", "block", "key", "copies", "cells", "embedding")
        links = dealt.groupBy("cell", "i", "j").applyInArrow(
            lambda table: pa.Table.from_batches(_block_links(table.to_batches()), schema=pa.schema([(c, pa.int64()) for c in "abn"])),
            "a bigint, b bigint, n bigint")
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = spark.createDataFrame([], "a bigint, b bigint, n bigint")
    found = materialize(spark, found, "vector-links")
    classes = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    counted = distinct.join(found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n")), "key", "left").join(classes, "key", "left")
    counted = counted.select("embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "key").alias("component_id"))
    linked = rows.where(usable).join(counted, "embedding", "left").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                                            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def audit_recall(vectors: DataFrame, links: DataFrame, queries: int = 200) -> float:
    """Share of the true links of a few vectors that were found, by comparing these with all rows."""
    some = vectors.where("embedding is not null").orderBy(F.xxhash64("vec_id")).limit(queries).collect()
    with np.errstate(all="ignore"):
        wanted = unit_rows([r["embedding"] for r in some])

    def count(batches):
        for batch in batches:
            with np.errstate(all="ignore"):
                rows = unit_rows([v for v in batch.column("embedding").to_pylist() if v is not None])
                near = (wanted @ rows.T >= LEAST_COSINE).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([r["vec_id"] for r in some], pa.int64()), pa.array(near, pa.int64())], names=["vec_id", "n"])

    true = vectors.select("embedding").mapInArrow(count, "vec_id bigint, n bigint").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    found, all_links = true.join(links, "vec_id").agg(F.sum(F.least("n", "n_links")), F.sum("n")).first()
    return found / all_links if all_links else 1.0


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings; labels play no part."""
    return link_vectors(read_table(spark, folder, "embeddings"))
