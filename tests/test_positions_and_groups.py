"""Positions, tables bound by position, components and purchase sequences on rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lodestar.operators.components import connected_components
from lodestar.operators.graphs import linked_groups
from lodestar.operators.positions import bind_columns, number_rows
from lodestar.operators.sequences import followers


def test_positions_with_ties_and_nulls(spark):
    rng = random.Random(1)
    values = [None, None, *[0] * 3000, *[rng.randint(-50, 50) for _ in range(2000)]]
    rng.shuffle(values)
    df = spark.createDataFrame([(v, i, "own") for i, v in enumerate(values)], "v int, slice int, row string").repartition(5)
    rows = number_rows(df, "v").orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(values) + 1))
    assert [r["v"] for r in rows] == sorted(values, key=lambda v: (v is not None, v or 0))
    assert sorted(r["slice"] for r in rows) == list(range(len(values)))
    down = number_rows(df, F.desc("v")).orderBy("position").collect()
    assert [r["v"] for r in down][:-2] == sorted([v for v in values if v is not None], reverse=True)


def test_binding(spark):
    one, two = spark.range(100).select(F.col("id").alias("a")), spark.range(100, 200).select(F.col("id").alias("b"))
    bound = bind_columns([number_rows(one, "a"), number_rows(two, F.desc("b"))])
    assert sorted(map(tuple, bound.collect())) == [(i + 1, i, 199 - i) for i in range(100)]
    with pytest.raises(ValueError, match="unequal"):
        bind_columns([number_rows(one, "a"), number_rows(two.limit(99), "b")])
    with pytest.raises(ValueError, match="one name"):
        bind_columns([number_rows(one, "a"), number_rows(one, "a")])
    assert bind_columns([number_rows(one.limit(0), "a"), number_rows(two.limit(0), "b")]).count() == 0


def plain_components(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        one, two = sorted((root(a), root(b)))
        parent[two] = one
    return {x: root(x) for x in list(parent)}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(0, i) for i in range(1, 3000)]  # one node tied to thousands
    edges += [(i, i + 1) for i in range(5000, 5300)]  # a long chain
    edges += [(rng.randint(6000, 6400), rng.randint(6000, 6400)) for _ in range(180)] + [(7000, 7000), (5, 0), (0, 5)]
    rng.shuffle(edges)
    df = spark.createDataFrame([*edges, (None, 3), (8000, None)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(df).collect()} == plain_components(edges)
    assert connected_components(df.limit(0)).count() == 0


def test_group_bound_is_exact(spark):
    """With 9 baskets, 1 shared one and 3 and 1 own ones, the lift is exactly 3."""
    pairs = spark.createDataFrame([("a", "b", 1, 3, 1), ("b", "c", 1, 1, 4)], "item_a string, item_b string, baskets long, count_a long, count_b long")
    assert sorted(map(tuple, linked_groups(pairs, 9, 3).collect())) == [("a", "a", 2, 1), ("b", "a", 2, 1)]
    assert linked_groups(pairs, 9, 3.01).count() == 0
    assert sorted(r["links"] for r in linked_groups(pairs, 9, 2.25).collect()) == [1, 1, 2]


def test_followers_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, "a", "b", "c", "d"]), rng.choice([None, 1, 2, 3, 4])) for _ in range(250)]
    rows += [(99, "a", 2)] * 300 + [(99, "e", 2)]  # one buyer with most rows, all at one time
    known = [r for r in rows if None not in r]
    n = len({b for b, _, _ in known})
    buyers = {i: {b for b, x, _ in known if x == i} for i in "abcde"}
    want = {}
    for x in "abcde":
        for y in "abcde":
            both = {b for b, i, t in known if i == x and any(c == b and j == y and u > t for c, j, u in known)}
            if len(both) >= 0.1 * n:
                want[x, y] = (len(both), len(both) / n, len(both) / len(buyers[x]), len(both) * n / len(buyers[x]) / len(buyers[y]))
    found = followers(spark.createDataFrame(rows, "who int, what string, day int"), 0.1, "who", "what", "day").collect()
    assert {(r[0], r[1]): pytest.approx(tuple(r)[2:]) for r in found} == want and want
