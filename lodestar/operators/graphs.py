"""Graph tables drawn from mined rules: node and edge lists for network charts.

Every function returns small DataFrames derived from a rules table; the top-k
selections run as take-ordered limits, so only k rows per task reach the final sort.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.arrays import itemset_label
from lodestar.operators.components import connected_components
from lodestar.operators.rules import lift_order, ranked
from lodestar.session import materialize


def rule_network_edges(flat_rules: DataFrame, min_confidence: float = 0.2,
                       lhs_col: str = "LHSitem0", rhs_col: str = "RHSitem0") -> DataFrame:
    """Edges ``from -> to`` of flattened rules whose confidence is strictly above the bound.

    Only the first antecedent slot is read, so ``{a,b} => c`` and ``a => c`` both give
    an edge ``a -> c``; parallel edges stay.
    """
    return flat_rules.where(F.col("confidence") > F.lit(float(min_confidence))).select(
        F.col(lhs_col).alias("from"), F.col(rhs_col).alias("to"), "confidence"
    )


def edge_nodes(edges: DataFrame, with_label: bool = True) -> DataFrame:
    """Distinct edge ends as nodes ``(id, label, title)`` (or ``(id, title)``), sorted by id."""
    ends = edges.select(F.explode(F.array(F.col("from"), F.col("to"))).alias("id")).where(
        F.col("id").isNotNull()
    ).distinct()
    cols = [F.col("id"), F.col("id").alias("label"), F.col("id").alias("title")] if with_label else [
        F.col("id"), F.col("id").alias("title")
    ]
    return ends.select(*cols).orderBy("id")


def lift_network_edges(rules: DataFrame, k: int = 250) -> DataFrame:
    """The ``k`` one-to-one rules with the highest lift as edges between itemset labels.

    ``rules`` has antecedent and consequent arrays plus support, confidence and lift.
    Columns: from, to, value (the lift), support, confidence.
    """
    labelled = rules.select(
        itemset_label("antecedent").alias("from"), itemset_label("consequent").alias("to"),
        "lift", "support", "confidence",
    )
    top = labelled.orderBy(*lift_order("from", "to")).limit(k)
    return top.select("from", "to", F.col("lift").alias("value"), "support", "confidence")


def linked_groups(pairs: DataFrame, n_baskets: int, min_lift: float) -> DataFrame:
    """Groups of products linked by frequent pairs with a lift of at least ``min_lift``.

    ``pairs`` is the table of ``frequent_pairs``. The bound is compared in whole numbers, so a
    lift that equals it always counts. Columns: item, group_id (the smallest item of the group),
    group_size and links (products linked to the item directly). Items without links are absent.
    """
    bound = Fraction(str(min_lift))
    held, first, second = (F.col(c).cast("decimal(18,0)") for c in ("baskets", "count_a", "count_b"))
    often = held * F.lit(Decimal(n_baskets * bound.denominator)) >= first * second * F.lit(Decimal(bound.numerator))
    links = materialize(pairs.sparkSession, pairs.where(often).select(F.col("item_a").alias("a"), F.col("item_b").alias("b")), "product_links")
    groups = materialize(pairs.sparkSession, connected_components(links), "product_groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    return groups.join(sizes, "component").join(degrees, "node").select(
        F.col("node").alias("item"), F.col("component").alias("group_id"), "group_size", "links")


def item_rule_graph(rules: DataFrame, k: int = 50) -> DataFrame:
    """Item -> rule -> item edges for the ``k`` rules with the highest lift.

    ``rules`` carries LHS, RHS, lift and the antecedent and consequent arrays. A rule
    node is named ``rule_<rank>``; an empty antecedent gives no ``lhs`` edge.
    """
    top = ranked(rules.select("LHS", "RHS", "lift", "antecedent", "consequent"), lift_order(), k, "rule_rank")
    node = F.concat(F.lit("rule_"), F.col("rule_rank").cast("string"))
    lhs = top.select(
        F.explode("antecedent").alias("from"), node.alias("to"), "rule_rank", "lift", F.lit("lhs").alias("kind")
    )
    rhs = top.select(
        node.alias("from"), F.col("consequent")[0].alias("to"), "rule_rank", "lift", F.lit("rhs").alias("kind")
    )
    return lhs.unionByName(rhs)
