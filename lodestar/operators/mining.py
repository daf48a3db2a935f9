"""Frequent itemsets, frequent pairs and association rules over baskets.

Baskets are ``(id, items: array<string>)`` rows with distinct, sorted items (see
``operators.baskets.build_baskets``). Every threshold follows one convention: with N
baskets, an itemset is frequent when its basket count is at least ``ceil(support * N)``,
and a rule is kept when its confidence is at least the minimum. Both bounds are
inclusive.

Itemsets grow one item at a time from baskets cut down to their frequent items, equal ones merged
with their number (``grow_itemsets``), so the work after the first pass follows the number of
different baskets left. Growth stops at the length limit, if there is one: a large basket has few
short subsets but very many long ones. Rules are then derived from the itemsets with
DataFrame joins, which also gives each rule its basket count. For rules of length two,
``frequent_pairs`` counts pairs of frequent items directly and returns the counts of both.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import materialize

# Up to so many frequent items are looked for in each basket directly; more of them are joined.
MOST_LISTED = 500


def check_fraction(name: str, value: float) -> float:
    """Reject thresholds outside [0, 1] (support must also be above 0)."""
    if value is None or not isinstance(value, (int, float)) or math.isnan(value):
        raise ValueError(f"{name} must be a number, got {value!r}")
    if value < 0 or value > 1 or (name == "support" and value == 0):
        raise ValueError(f"{name} must lie in {'(0, 1]' if name == 'support' else '[0, 1]'}, got {value}")
    return float(value)


def min_count(support: float, n_baskets: int) -> int:
    """Smallest basket count that is frequent: ceil(support * N), computed in doubles."""
    return int(math.ceil(support * n_baskets))


def frequent_itemsets(baskets: DataFrame, support: float, max_size: int | None = None) -> DataFrame:
    """All itemsets held by at least ``ceil(support * N)`` baskets: ``(items, freq)``.

    ``items`` is sorted ascending. With ``max_size``, longer itemsets are never made.
    """
    return grow_itemsets(baskets, min_count(check_fraction("support", support), baskets.count()), max_size)


def grow_itemsets(baskets: DataFrame, threshold: int, max_size: int | None = None) -> DataFrame:
    """Itemsets of at most ``max_size`` items (any number by default) held by at least ``threshold`` baskets: ``(items, freq)``.

    Items are numbered from the rarest to the most common. A frequent itemset is extended by
    the later items of the baskets that hold it, so each set is reached in one way only. What
    is left of a basket after a set is cut down to the items that still make a frequent set,
    and equal remainders are merged with their number, most of them before the shuffle. A set
    with ``max_size`` items is counted and never extended.
    """
    spark = baskets.sparkSession
    threshold = max(1, threshold)
    # A frequent item takes a fixed share of all lines, so there are few of them at any input size.
    frequent = item_counts(baskets).where(F.col("baskets") >= threshold)
    items = materialize(spark, frequent.select(
        "item", "baskets", F.row_number().over(Window.orderBy("baskets", "item")).alias("code")), "frequent_items")
    levels = [items.select(F.array("code").alias("codes"), F.col("baskets").alias("freq")).where(F.lit(max_size is None or max_size >= 1))]
    different = baskets.select("items", F.lit(1).cast("bigint").alias("freq"))
    names = [r["item"] for r in items.select("item").limit(MOST_LISTED + 1).collect()]
    if len(names) <= MOST_LISTED:
        different = materialize(spark, merge_baskets(different, names, least=2), "different_baskets")
    numbered = different.select("items", "freq", F.monotonically_increasing_id().alias("basket"))
    lines = numbered.select("basket", "freq", F.explode("items").alias("item"))
    coded = lines.join(items.select("item", "code"), "item").groupBy("basket", "freq").agg(F.array_sort(F.collect_list("code")).alias("rest"))
    left = coded.select(F.array().cast("array<int>").alias("codes"), "rest", "freq")
    for size in count(2) if max_size is None else range(2, max_size + 1):
        # Each set of the level below, with what follows it in the baskets that hold it.
        place = left.where(F.size("rest") > 1).select("codes", "rest", "freq", F.posexplode("rest").alias("place", "code"))
        follows = F.slice("rest", F.col("place") + 2, F.size("rest"))
        left = materialize(spark, place.select(F.concat("codes", F.array("code")).alias("codes"), follows.alias("rest"), "freq").where(
            F.size("rest") > 0).groupBy("codes", "rest").agg(F.sum("freq").alias("freq")), f"itemset_remainders_{size}")
        longer = materialize(spark, left.select("codes", F.explode("rest").alias("code"), "freq").groupBy("codes", "code").agg(
            F.sum("freq").alias("freq")).where(F.col("freq") >= threshold), f"itemsets_{size}")
        if longer.isEmpty():
            break
        levels.append(longer.select(F.concat("codes", F.array("code")).alias("codes"), "freq"))
        extensions = longer.groupBy("codes").agg(F.collect_list("code").alias("next"))
        left = left.join(extensions, "codes").select("codes", F.array_sort(F.array_intersect("rest", "next")).alias("rest"), "freq")
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    named = found.select("codes", "freq", F.explode("codes").alias("code")).join(items.select("code", "item"), "code")
    return materialize(spark, named.groupBy("codes", "freq").agg(F.array_sort(F.collect_list("item")).alias("items")).select(
        "items", "freq"), "frequent_itemsets")


def merge_baskets(baskets: DataFrame, names: list[str], least: int = 0) -> DataFrame:
    """(items, freq): the baskets cut down to the items in ``names``, equal ones merged with their number.

    ``baskets``: items and freq. Baskets with fewer than ``least`` items left are absent."""
    held = F.array_distinct(F.filter("items", lambda item: item.isin(names)))
    return baskets.select(held.alias("items"), "freq").where(F.size("items") >= least).groupBy("items").agg(F.sum("freq").alias("freq"))


def length_profile(itemsets: DataFrame, rules: DataFrame, min_length: int) -> DataFrame:
    """(length, itemsets, rules): frequent itemsets and rules of each length that has an itemset.

    A rule's length is that of its antecedent plus one; rules below ``min_length`` don't count."""
    sets = itemsets.groupBy(F.size("items").alias("length")).agg(F.count(F.lit(1)).alias("itemsets"))
    kept = rules.groupBy((F.size("antecedent") + 1).alias("length")).agg(F.count(F.lit(1)).alias("rules"))
    return sets.join(kept.where(F.col("length") >= min_length), "length", "left").select(
        F.col("length").cast("int").alias("length"), "itemsets", F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """``(item, baskets)``: the number of baskets holding each item.

    The count is partially aggregated before the shuffle, so a product on a third of
    all baskets is summed per task, not moved row by row.
    """
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))


def frequent_pairs(baskets: DataFrame, support: float, n_baskets: int) -> DataFrame:
    """Pairs ``item_a < item_b`` held together by at least ``ceil(support * N)`` baskets.

    Columns: item_a, item_b, baskets, support, count_a, count_b. Only items that are
    frequent on their own can be in a frequent pair, so these are counted and written
    once, baskets are cut down to them, and pairs are formed inside each basket from what
    is left. Pairs stream out one by one, so a basket's pairs are never held together,
    and their counts are combined per task before the shuffle.
    """
    support = check_fraction("support", support)
    threshold = min_count(support, n_baskets)
    counts = materialize(baskets.sparkSession, item_counts(baskets).where(F.col("baskets") >= threshold), "frequent_items")
    lines = baskets.select("items", F.monotonically_increasing_id().alias("_b"))
    exploded = lines.select("_b", F.explode("items").alias("item"))
    kept = exploded.join(counts.select("item"), "item", "left_semi")
    short = kept.groupBy("_b").agg(F.array_sort(F.collect_list("item")).alias("items"))
    firsts = short.select("items", F.posexplode("items").alias("place", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"))
    pair_counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= threshold
    )
    ca = counts.select(F.col("item").alias("item_a"), F.col("baskets").alias("count_a"))
    cb = counts.select(F.col("item").alias("item_b"), F.col("baskets").alias("count_b"))
    return pair_counts.join(ca, "item_a").join(cb, "item_b").select(
        "item_a", "item_b", "baskets",
        (F.col("baskets") / F.lit(float(n_baskets))).alias("support"), "count_a", "count_b",
    )


def rules_from_pairs(pairs: DataFrame, confidence: float, n_baskets: int) -> DataFrame:
    """Both rules ``{a} => {b}`` and ``{b} => {a}`` of each frequent pair, as rules rows."""
    confidence = check_fraction("confidence", confidence)
    n = F.lit(float(n_baskets))
    both = pairs.select(
        F.col("item_a").alias("x"), F.col("item_b").alias("y"), "baskets", F.col("count_a").alias("cx"),
        F.col("count_b").alias("cy"),
    ).unionByName(
        pairs.select(
            F.col("item_b").alias("x"), F.col("item_a").alias("y"), "baskets", F.col("count_b").alias("cx"),
            F.col("count_a").alias("cy"),
        )
    )
    conf = F.col("baskets") / F.col("cx")
    return both.select(
        F.array("x").alias("antecedent"), F.array("y").alias("consequent"),
        (F.col("baskets") / n).alias("support"), conf.alias("confidence"),
        (conf * n / F.col("cy")).alias("lift"), F.col("baskets").alias("count"),
    ).where(F.col("confidence") >= confidence)


def rules_from_itemsets(itemsets: DataFrame, confidence: float, n_baskets: int,
                        max_length: int | None = None, empty_antecedent: bool = False) -> DataFrame:
    """Rules ``X => {y}`` from frequent itemsets, with support, confidence, lift and count.

    Each frequent itemset S of two or more items yields one candidate per item y, with
    X = S minus y. X is frequent too (every subset of a frequent set is), so its count
    comes from an equi-join on the sorted item array; count({y}) comes from the
    single-item sets. ``max_length`` bounds |X| + 1. With ``empty_antecedent`` the rules
    ``{} => {y}`` of length one are added: confidence count({y}) / N and lift 1.

    Columns: antecedent, consequent (sorted arrays), support, confidence, lift, count.
    """
    confidence = check_fraction("confidence", confidence)
    n = F.lit(float(n_baskets))
    sets = itemsets
    if max_length is not None:
        sets = sets.where(F.size("items") <= max_length)
    multi = sets.where(F.size("items") >= 2).select(
        "items", F.col("freq").alias("joint"), F.explode("items").alias("y")
    ).select(F.array_remove("items", F.col("y")).alias("antecedent"), "y", "joint")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    singles = itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("y"), F.col("freq").alias("y_freq"))
    joined = multi.join(ante, "antecedent").join(singles, "y")
    conf = F.col("joint") / F.col("ante_freq")
    rules = joined.select(
        "antecedent", F.array("y").alias("consequent"), (F.col("joint") / n).alias("support"),
        conf.alias("confidence"), (conf * n / F.col("y_freq")).alias("lift"), F.col("joint").alias("count"),
    ).where(F.col("confidence") >= confidence)
    if empty_antecedent and (max_length is None or max_length >= 1):
        lone = singles.select(
            F.array().cast("array<string>").alias("antecedent"), F.array("y").alias("consequent"),
            (F.col("y_freq") / n).alias("support"), (F.col("y_freq") / n).alias("confidence"),
            F.lit(1.0).alias("lift"), F.col("y_freq").alias("count"),
        ).where(F.col("confidence") >= confidence)
        rules = rules.unionByName(lone)
    return rules


def mine_rules(baskets: DataFrame, support: float, confidence: float, n_baskets: int,
               max_length: int | None = None, empty_antecedent: bool = False) -> DataFrame:
    """Frequent itemsets then rules, in one call (see the two functions above)."""
    check_fraction("confidence", confidence)
    sets = frequent_itemsets(baskets, support, max_size=max_length)
    return rules_from_itemsets(sets, confidence, n_baskets, max_length=max_length, empty_antecedent=empty_antecedent)
