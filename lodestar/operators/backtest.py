"""Testing recommendations on later baskets by hiding one product at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.mining import item_counts
from lodestar.operators.positions import number_rows
from lodestar.operators.rules import baskets_by_rule_items, containment_matches
from lodestar.session import materialize


def hidden_ranks(baskets: DataFrame, rules: DataFrame, id_col: str) -> DataFrame:
    """(id_col, rank): the place of each hidden product among the recommendations for the rest of its basket.

    The rules are matched once with each whole basket. A rule still holds after a product is
    hidden unless its antecedent has it, so the place of a product is one more than the number of
    products outside the basket with a better rule that does without it. Products that no rule
    suggests have no row.
    """
    matches = containment_matches(baskets, rules.select("antecedent", "consequent", "lift", "confidence"), id_col)
    order = F.struct((-F.round("lift", 10)).alias("lift"), (-F.round("confidence", 10)).alias("confidence"), F.col("consequent")[0].alias("item"))
    per_basket = matches.groupBy(id_col).agg(
        F.collect_list(F.when(F.col("held"), order)).alias("own"),
        F.collect_list(F.when(~F.col("held"), F.struct(order.alias("order"), "antecedent"))).alias("others"))
    hidden = per_basket.select(id_col, "own", "others", F.explode(F.array_distinct("own.item")).alias("hidden")).select(
        id_col, "others", "hidden", F.expr("array_min(filter(own, o -> o.item = hidden))").alias("best"))
    return hidden.select(id_col, F.expr("""
        1 + size(array_distinct(transform(filter(others, o -> o.order < best AND NOT array_contains(o.antecedent, hidden)),
                                          o -> o.order.item)))""").alias("rank"))


def popular_ranks(baskets: DataFrame, earlier: DataFrame, id_col: str) -> DataFrame:
    """(id_col, rank): the place of each hidden product among the most common products of ``earlier`` baskets
    that the rest of its basket lacks. Products that no earlier basket holds have no row."""
    known = number_rows(item_counts(earlier), F.desc("baskets"), "item", name="place").select("item", "place")
    places = baskets.select(id_col, F.explode("items").alias("item")).join(known, "item")
    # The n-th most common product of a basket has n - 1 others of the basket before it.
    return places.groupBy(id_col).agg(F.array_sort(F.collect_list("place")).alias("places")).select(
        id_col, F.posexplode("places").alias("before", "place")).select(id_col, (F.col("place") - F.col("before")).alias("rank"))


def backtest(earlier: DataFrame, later: DataFrame, rules: DataFrame, most: int = 10) -> DataFrame:
    """Hits among the first k recommendations, for k from 1 to ``most``.

    Columns: k, cases (products hidden, in baskets of two or more), hits, hit_rate (NULL without
    cases) and popular_hits, those of always suggesting the most common products."""
    spark = later.sparkSession
    later = later.where(F.size("items") > 1).select("items")
    cases = later.agg(F.coalesce(F.sum(F.size("items")), F.lit(0)).cast("bigint")).scalar()
    # Equal baskets have equal ranks, so each is ranked once and counts as often as it occurs.
    whole = materialize(spark, later.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).select(
        F.monotonically_increasing_id().alias("basket"), "items", "freq"), "different_baskets")
    cut = baskets_by_rule_items(whole, rules)

    def hits(ranks: DataFrame, ranked: DataFrame, name: str) -> DataFrame:
        ranks = ranks.where(F.col("rank") <= most).groupBy("basket", "rank").agg(F.count(F.lit(1)).alias("times"))
        return ranks.join(ranked.select("basket", "freq"), "basket").groupBy("rank").agg(F.sum(F.col("times") * F.col("freq")).alias("n")).select(
            F.explode(F.sequence(F.col("rank").cast("int"), F.lit(most))).alias("k"), "n").groupBy("k").agg(F.sum("n").alias(name))

    rows = spark.range(1, most + 1).select(F.col("id").cast("int").alias("k"), cases.alias("cases"))
    rows = rows.join(hits(hidden_ranks(cut, rules, "basket"), cut, "hits"), "k", "left").join(
        hits(popular_ranks(whole, earlier, "basket"), whole, "popular_hits"), "k", "left")
    found = F.coalesce("hits", F.lit(0))
    return rows.select("k", "cases", found.alias("hits"), F.when(F.col("cases") > 0, found / F.col("cases")).alias("hit_rate"),
                       F.coalesce("popular_hits", F.lit(0)).alias("popular_hits"))
