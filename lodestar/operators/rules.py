"""Working with mined rules: readable tables, slot columns, rankings and matching.

The containment join answers "which rules have their whole antecedent inside this
basket" as an equi-join on one item of each antecedent, the one that the fewest baskets
hold; an array predicate on its own would plan as a Cartesian product. A basket is copied
only for those of its items that some rule is looked up by. Rules with an empty antecedent
match everywhere and need no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.items import normalize_products
from lodestar.operators.mining import item_counts, merge_baskets
from lodestar.session import materialize


def flatten_rules(rules: DataFrame, n_lhs: int = 2, n_rhs: int = 1, lhs_prefix: str = "LHSitem",
                  rhs_prefix: str = "RHSitem", start: int = 0) -> DataFrame:
    """Rules as slot columns ``LHSitem0..``, ``RHSitem0..`` and confidence.

    Antecedent keys past ``n_lhs`` have no slot, so two rules may flatten to equal rows;
    both are kept. Missing slots are NULL.
    """
    lhs = [F.get(F.col("antecedent"), i).cast("string").alias(f"{lhs_prefix}{i + start}") for i in range(n_lhs)]
    rhs = [F.get(F.col("consequent"), i).cast("string").alias(f"{rhs_prefix}{i + start}") for i in range(n_rhs)]
    return rules.select(*lhs, *rhs, "confidence")


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total order, with their rank 1..k.

    The limit runs as a take-ordered top-k (each task keeps ``k`` rows), and the rank is
    numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def lift_order(lhs: str = "LHS", rhs: str = "RHS") -> list[Column]:
    """Highest lift first, compared after rounding to 10 decimals, then labels ascending."""
    return [F.round("lift", 10).desc(), F.col(lhs).asc(), F.col(rhs).asc()]


def rules_with_any_item(rules: DataFrame, products: list[str]) -> DataFrame:
    """Rules whose antecedent holds at least one of ``products`` (normalised like item keys)."""
    keys = normalize_products(products)
    if not keys:
        return rules.limit(0)
    wanted = F.array(*[F.lit(k) for k in keys])
    return rules.where(F.arrays_overlap(F.col("antecedent"), wanted) & (F.size("antecedent") > 0))


def nonredundant(rules: DataFrame) -> DataFrame:
    """Rules that no rule with the same consequent and a smaller antecedent within theirs covers at
    no less confidence.

    Each rule looks up its own smaller antecedents, at most 511 for rules of up to ten items, so
    rules are never compared with all others. Confidences are compared as fractions of counts.
    """
    # A confidence is the quotient of two whole numbers, so the lower one can be had back from it.
    held = F.round(F.col("count") / F.col("confidence")).cast("decimal(18,0)")
    known = rules.select("antecedent", "consequent", F.col("count").cast("decimal(18,0)").alias("both"), held.alias("held"))
    chosen = F.expr("explode(sequence(0L, shiftleft(1L, size(antecedent)) - 2))")
    longer = known.where(F.size("antecedent") > 0).select("*", chosen.alias("chosen")).select(
        F.col("antecedent").alias("whole"), "consequent", F.col("both").alias("whole_both"), F.col("held").alias("whole_held"),
        F.expr("filter(antecedent, (item, i) -> getbit(chosen, i) = 1)").alias("antecedent"))
    covered = longer.join(known, ["antecedent", "consequent"]).where(F.col("both") * F.col("whole_held") >= F.col("whole_both") * F.col("held"))
    return rules.join(covered.select(F.col("whole").alias("antecedent"), "consequent").distinct(), ["antecedent", "consequent"], "left_anti")


def containment_matches(baskets: DataFrame, rules: DataFrame, id_col: str) -> DataFrame:
    """Every (basket, rule) whose antecedent is a subset of the basket.

    ``baskets``: ``(id_col, items)``; ``rules``: antecedent, consequent and any other
    rule columns. Returns ``id_col``, the rule columns and ``held`` (the consequent is
    already in the basket).

    A rule meets only the baskets that hold its rarest antecedent item. The rest of the
    antecedent and ``held`` are tested on the basket's own item list, so nothing is
    shuffled to count partial hits. Spark ships the rules to the baskets if they are
    small, and splits hot items if they aren't.
    """
    counts = item_counts(baskets)
    parts = rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("item"))
    # An item that no basket holds counts as the rarest: its rules match nothing.
    rarest = parts.join(counts, "item", "left").groupBy("antecedent").agg(
        F.min_by("item", F.struct(F.coalesce("baskets", F.lit(0)), "item")).alias("_key")
    )
    keyed = materialize(baskets.sparkSession, rules.join(rarest, "antecedent"), "keyed_rules")
    # Both lists hold frequent items or rules on one, of which there are few at any input size.
    keys = keyed.agg(F.collect_set("_key")).scalar()
    always = rules.where(F.size("antecedent") == 0).agg(F.collect_list(F.struct(*rules.columns))).scalar()
    held_keys = baskets.select(id_col, "items", F.array_intersect("items", keys).alias("_keys")).select(
        id_col, "items", F.explode("_keys").alias("_key"))
    matched = held_keys.join(keyed, "_key").where(F.size(F.array_except("antecedent", "items")) == 0)
    everywhere = baskets.select(id_col, "items", always.alias("_rules")).select(id_col, "items", F.inline("_rules"))
    return matched.select(id_col, "items", *rules.columns).unionByName(everywhere).select(
        id_col, *rules.columns, F.array_contains("items", F.col("consequent")[0]).alias("held"))


def baskets_by_rule_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """(basket, items, freq): ``baskets`` (items and freq) cut down to the items of the rules, equal ones merged.

    Rules say the same of all baskets that are merged, so each of these is matched once, however many there are.
    """
    # Rules hold frequent items, of which there are few at any input size.
    names = [r["item"] for r in rules.select(F.explode(F.concat("antecedent", "consequent")).alias("item")).distinct().collect()]
    merged = merge_baskets(baskets, names).select(F.monotonically_increasing_id().alias("basket"), "items", "freq")
    return materialize(baskets.sparkSession, merged, "baskets_by_rule_items")


def predict_baskets(baskets: DataFrame, rules: DataFrame, id_col: str) -> DataFrame:
    """Per basket: the distinct consequents of matching rules that it does not hold yet.

    Every basket is kept, with ``[]`` when nothing matches.
    """
    matches = containment_matches(baskets, rules.select("antecedent", "consequent"), id_col)
    preds = matches.where(~F.col("held")).groupBy(id_col).agg(
        F.array_sort(F.collect_set(F.col("consequent")[0])).alias("prediction")
    )
    out = baskets.join(preds, id_col, "left")
    return out.select(
        id_col, "items", F.coalesce("prediction", F.array().cast("array<string>")).alias("prediction")
    )


def recommend(baskets: DataFrame, rules: DataFrame, id_col: str) -> DataFrame:
    """Items to recommend per basket, each scored by its best matching rule.

    For every consequent not already held, the best rule is the one with the highest
    lift, then the highest confidence. Items are ranked 1, 2, ... within the basket by
    lift, confidence, then item. Baskets without matches have no rows.
    """
    matches = containment_matches(baskets, rules.select("antecedent", "consequent", "lift", "confidence"), id_col)
    best = matches.where(~F.col("held")).groupBy(id_col, F.col("consequent")[0].alias("item")).agg(
        F.max(F.struct("lift", "confidence")).alias("best")
    )
    order = Window.partitionBy(id_col).orderBy(F.desc("best.lift"), F.desc("best.confidence"), F.asc("item"))
    return best.select(
        id_col, "item", F.row_number().over(order).cast("int").alias("rank"),
        F.col("best.lift").alias("lift"), F.col("best.confidence").alias("confidence"),
    )


def monthly_measures(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """How often each rule holds in every month that has baskets.

    ``baskets``: month and items. All antecedents, consequents and whole rules are looked up in the
    baskets together. Columns: antecedent, consequent, month, baskets, confidence and lift, the
    latter two NULL where they would divide by nothing.
    """
    spark = baskets.sparkSession
    whole = F.array_sort(F.concat("antecedent", "consequent"))
    sets = rules.select(F.explode(F.array("antecedent", "consequent", whole)).alias("antecedent")).distinct()
    sets = materialize(spark, sets.select("antecedent", F.col("antecedent").alias("consequent")), "rule_itemsets")
    counts = materialize(spark, containment_matches(baskets, sets, "month").groupBy("month", F.col("antecedent").alias("items")).agg(
        F.count(F.lit(1)).alias("n")), "monthly_counts")
    months = baskets.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    every = months.agg(F.collect_list(F.struct("month", "total"))).scalar()
    rows = rules.select("antecedent", "consequent", whole.alias("whole"), every.alias("months")).select(
        "antecedent", "consequent", "whole", F.inline("months"))
    for items, n in (("antecedent", "with_antecedent"), ("consequent", "with_consequent"), ("whole", "baskets")):
        rows = rows.join(counts.select("month", F.col("items").alias(items), F.col("n").alias(n)), ["month", items], "left")
    both = F.coalesce("baskets", F.lit(0))
    confidence = both / F.col("with_antecedent")
    return rows.select("antecedent", "consequent", "month", both.alias("baskets"), confidence.alias("confidence"),
                       (confidence * F.col("total") / F.col("with_consequent")).alias("lift"))


def compare_rules(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every rule of either set with its change (added, dropped or kept) and its measures in both."""
    measures = ("support", "confidence", "lift")
    one, two = (rules.select("antecedent", "consequent", F.lit(True).alias(f"in_{name}"), *[F.col(m).alias(f"{name}_{m}") for m in measures])
                for name, rules in (("old", old), ("new", new)))
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "dropped").otherwise("kept")
    return one.join(two, ["antecedent", "consequent"], "full").select(
        "antecedent", "consequent", change.alias("change"), *[f"{name}_{m}" for m in measures for name in ("old", "new")])


def product_report(baskets: DataFrame, itemsets: DataFrame, rules: DataFrame, n_baskets: int, id_col: str) -> DataFrame:
    """One row per product: its baskets, how often itemsets, rules and predictions hold it, and its
    companion, the product that its own baskets favour most."""
    count = F.count(F.lit(1))
    consequent = F.col("consequent")[0]
    # A basket without an id gets no recommendations.
    merged = baskets_by_rule_items(baskets.where(F.col(id_col).isNotNull()).select("items", F.lit(1).cast("bigint").alias("freq")), rules)
    missing = containment_matches(merged, rules.select("antecedent", "consequent"), "basket").where(~F.col("held")).select(
        "basket", consequent.alias("item")).distinct()
    best = F.min(F.struct((-F.round("lift", 10)).alias("order"), consequent.alias("companion"), F.col("lift").alias("companion_lift")))
    parts = [
        itemsets.select(F.explode("items").alias("item")).groupBy("item").agg(count.alias("itemsets")),
        rules.select(F.explode("antecedent").alias("item")).groupBy("item").agg(count.alias("rules_from")),
        rules.groupBy(consequent.alias("item")).agg(count.alias("rules_to")),
        rules.where(F.size("antecedent") == 1).groupBy(F.col("antecedent")[0].alias("item")).agg(best.alias("best")),
        missing.join(merged.select("basket", "freq"), "basket").groupBy("item").agg(F.sum("freq").alias("recommended")),
    ]
    report = item_counts(baskets)
    for part in parts:
        report = report.join(part, "item", "left")
    known = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return report.select("item", "baskets", (F.col("baskets") / F.lit(float(n_baskets))).alias("share"), known("itemsets"), known("rules_from"),
                         known("rules_to"), "best.companion", "best.companion_lift", known("recommended"))
