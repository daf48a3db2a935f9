"""Connected components of a graph whose edges are a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected edges (a, b); a component is named by
    its smallest node. An edge from a node to itself makes it known, alone if it has no other;
    edges with a null end are left out.

    Nodes are linked in turn to the smallest of their larger and of their smaller neighbours
    until every node hangs on the smallest of its component. Each round is written, and no
    node's neighbours are ever gathered in one row.
    """
    spark = edges.sparkSession
    edges = materialize(spark, edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    current, before = edges.where("a <> b"), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        current = materialize(spark, small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Whatever hangs on no other node is the smallest of its component.
    known = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return known.join(current.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
