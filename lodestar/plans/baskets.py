"""Market-basket jobs over the till log: baskets, itemsets, rules and what uses them.

Two rule sets recur. The co-purchase rules are mined at support 0.01 and confidence
0.01 with non-empty antecedents. The readable rule set is mined at support 0.001,
confidence 0.8 and rule length 1 to 10, and also holds rules with an empty
antecedent. Both start from the same baskets: one sorted set of normalized item keys
per receipt.

Mining is the costly part. Functions that use rules mine them unless ``rules`` is given:
the table that ``co_purchase_rules`` or ``readable_rules`` returned or wrote before, so one
mining run can feed them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.arrays import itemset_label
from lodestar.functions.dates import utc_month
from lodestar.operators import baskets as B
from lodestar.operators import graphs as G
from lodestar.operators import mining as M
from lodestar.operators import rules as R
from lodestar.operators.backtest import backtest
from lodestar.operators.stages import load_stage, query_stage, save_stage
from lodestar.operators.tables import split_valid
from lodestar.session import materialize, work_folder
from lodestar.sources.tables import read_table

FLAT_SUPPORT = 0.01
FLAT_CONFIDENCE = 0.01
READABLE_SUPPORT = 0.001
READABLE_CONFIDENCE = 0.8
READABLE_MAX_LENGTH = 10
NETWORK_SUPPORT = 0.0001
NETWORK_CONFIDENCE = 0.1
DEFAULT_PRODUCTS = ["tuna can value", "honey xl"]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_lines")


def till_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """(trx_id, items) for every receipt, written once for the passes that follow."""
    return materialize(spark, B.build_baskets(lines(spark, folder)), "baskets")


def shopper_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """(shopper_id, items) for every shopper, written once for the passes that follow."""
    return materialize(spark, B.build_baskets(read_table(spark, folder, "shopper_baskets"), id_col="shopper_id"), "shoppers")


def co_purchase_rules(spark: SparkSession, folder: str, support: float = FLAT_SUPPORT,
                      confidence: float = FLAT_CONFIDENCE, baskets: DataFrame | None = None) -> DataFrame:
    """Rules X => y with support, confidence, lift and count, from the till log or its baskets."""
    M.check_fraction("support", support)
    M.check_fraction("confidence", confidence)
    baskets = till_baskets(spark, folder) if baskets is None else baskets
    n = B.count_baskets(baskets)
    return materialize(spark, M.mine_rules(baskets, support, confidence, n), "co_purchase_rules")


def readable_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The 0.001 / 0.8 rule set, length 1 to 10, with LHS and RHS labels and arrays."""
    baskets = till_baskets(spark, folder)
    n = B.count_baskets(baskets)
    rules = M.mine_rules(baskets, READABLE_SUPPORT, READABLE_CONFIDENCE, n, max_length=READABLE_MAX_LENGTH,
                         empty_antecedent=True)
    return materialize(spark, rules.select(
        itemset_label("antecedent").alias("LHS"), itemset_label("consequent").alias("RHS"),
        "support", "confidence", "lift", F.col("count").cast("bigint").alias("count"), "antecedent", "consequent",
    ), "readable_rules")


READABLE_COLUMNS = ["LHS", "RHS", "support", "confidence", "lift", "count"]


# ---- baskets and item summaries -------------------------------------------------------

def basket_build(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted set of distinct normalized item keys per receipt."""
    return B.build_baskets(lines(spark, folder))


def basket_item_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Raw item lists per receipt, repeat scans kept, as stored."""
    return B.basket_item_lists(lines(spark, folder)).select(
        "trx_id", "items", F.col("n_lines").cast("bigint").alias("n_lines")
    )


def line_checks():
    item = F.col("item")
    return [
        (item.isNull(), "null_item"),
        (F.trim(F.regexp_replace(item, r"\s+", " ")) == "", "blank_item"),
        (F.col("ingested_at") < F.col("scanned_at"), "ingested_before_scan"),
    ]


def basket_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without a usable item (or ingested before their scan), with the reason.

    Passing lines are written to a clean table and failing ones to a quarantine table
    in the same job folder; the quarantine table is returned.
    """
    clean, bad = split_valid(lines(spark, folder), line_checks())
    root = work_folder(spark, "basket_lines_checked")
    clean.write.mode("overwrite").parquet(f"{root}/clean")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return B.basket_size_distribution(basket_build(spark, folder))


def item_frequency_top(spark: SparkSession, folder: str, top: int = 35) -> DataFrame:
    baskets = till_baskets(spark, folder)
    return B.item_frequency(baskets, B.count_baskets(baskets), top)


def item_distinct_baskets_approx(spark: SparkSession, folder: str) -> DataFrame:
    return B.item_distinct_baskets_approx(lines(spark, folder), rsd=0.01)


def query_stage_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """A count-per-item query defined as a stage, saved, reloaded and replayed on the
    shopper baskets, which share the item column."""
    stage = query_stage(group_by=["item"], aggregates={"N": "count(*)"})
    stage.transform(lines(spark, folder))  # the stage is defined against the till log
    path = save_stage(stage, work_folder(spark, "item_count_stage"))
    return load_stage(path).transform(read_table(spark, folder, "shopper_baskets"))


# ---- itemsets and rules ----------------------------------------------------------------

def frequent_itemsets(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    return M.frequent_itemsets(till_baskets(spark, folder), support)


# Settings whose mining work is worth knowing beforehand: support, least confidence, shortest and longest rule.
PROFILED_SETTINGS = [
    (FLAT_SUPPORT, FLAT_CONFIDENCE, 2, None),
    (READABLE_SUPPORT, READABLE_CONFIDENCE, 1, READABLE_MAX_LENGTH),
    (NETWORK_SUPPORT, NETWORK_CONFIDENCE, 2, 2),
]


def rule_length_profile(spark: SparkSession, folder: str, settings: list[tuple] | None = None) -> DataFrame:
    """Frequent itemsets and rules per length for each (support, confidence, shortest, longest).

    Itemsets beyond the longest rule are never made, so the profile of a low support is cheap.
    """
    baskets = till_baskets(spark, folder)
    n, profile = B.count_baskets(baskets), None
    for support, confidence, shortest, longest in PROFILED_SETTINGS if settings is None else settings:
        sets = M.frequent_itemsets(baskets, support, max_size=longest)
        rules = M.rules_from_itemsets(sets, confidence, n, empty_antecedent=shortest <= 1)
        part = M.length_profile(sets, rules, shortest).select(F.lit(float(support)).alias("support"), "length", "itemsets", "rules")
        profile = part if profile is None else profile.unionByName(part)
    return profile


def frequent_item_pairs(spark: SparkSession, folder: str, support: float = NETWORK_SUPPORT) -> DataFrame:
    baskets = till_baskets(spark, folder)
    return M.frequent_pairs(baskets, support, B.count_baskets(baskets))


def association_rules(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    rules = co_purchase_rules(spark, folder) if rules is None else rules
    return rules.select("antecedent", "consequent", "confidence", "lift", "support")


def rules_separated_columns(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    rules = association_rules(spark, folder, rules)
    return rules.select(
        "*", F.get(F.col("antecedent"), 0).alias("LHS1"), F.get(F.col("antecedent"), 1).alias("LHS2"),
        F.get(F.col("consequent"), 0).alias("consequent_1"),
    )


def grocery_rules_flat(spark: SparkSession, folder: str, support: float = FLAT_SUPPORT,
                       confidence: float = FLAT_CONFIDENCE, rules: DataFrame | None = None) -> DataFrame:
    """Co-purchase rules flattened to LHSitem0, LHSitem1, RHSitem0 and confidence,
    written as a table."""
    rules = co_purchase_rules(spark, folder, support, confidence) if rules is None else rules
    return materialize(spark, R.flatten_rules(rules, n_lhs=2, n_rhs=1), "grocery_rules_flat")


def grocery_apriori_rules(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """The readable 0.001 / 0.8 rule set, written as a table."""
    return materialize(spark, (readable_rules(spark, folder) if rules is None else rules).select(*READABLE_COLUMNS), "grocery_apriori_rules")


def nonredundant_rules(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    """The readable rules without those that a shorter rule covers at no less confidence."""
    return R.nonredundant(readable_rules(spark, folder) if rules is None else rules).select(*READABLE_COLUMNS)


def rule_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each co-purchase rule in every month of the till log, months in which it never occurs included."""
    baskets = materialize(spark, B.timed_baskets(lines(spark, folder)).select("trx_id", "items", utc_month("first_scan").alias("month")), "dated_baskets")
    return R.monthly_measures(baskets, co_purchase_rules(spark, folder, baskets=baskets))


def recommendation_backtest(spark: SparkSession, folder: str, cut: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Hits of the recommendations on baskets from ``cut`` on, with rules mined from those before."""
    baskets = materialize(spark, B.timed_baskets(lines(spark, folder)).withColumn(
        "late", F.col("first_scan") >= F.lit(cut).cast("timestamp")), "dated_baskets")
    earlier = baskets.where(~F.col("late"))
    return backtest(earlier, baskets.where("late"), co_purchase_rules(spark, folder, baskets=earlier))


def market_basket_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """What each product does in the itemsets, rules and recommendations.

    The till log is mined once. ``root`` (by default a new folder) then holds the ``itemsets``, the
    ``rules`` made from them and the ``report``, which is built from these two and the baskets."""
    root = root or work_folder(spark, "market_basket")
    baskets = till_baskets(spark, folder)
    n = B.count_baskets(baskets)
    M.frequent_itemsets(baskets, FLAT_SUPPORT).write.mode("overwrite").parquet(f"{root}/itemsets")
    itemsets = spark.read.parquet(f"{root}/itemsets")
    M.rules_from_itemsets(itemsets, FLAT_CONFIDENCE, n).write.mode("overwrite").parquet(f"{root}/rules")
    R.product_report(baskets, itemsets, spark.read.parquet(f"{root}/rules"), n, "trx_id").write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def rule_release_changes(spark: SparkSession, folder: str, cut: str = "2026-06-01T00:00:00Z", root: str | None = None) -> DataFrame:
    """Rules added, dropped or kept by the till lines that arrived from ``cut`` on, with old and new measures.

    ``root`` (by default a new folder) then holds ``old_rules``, ``new_rules`` and ``changes``."""
    root = root or work_folder(spark, "rule_release")
    known = lines(spark, folder)
    for name, part in (("old_rules", known.where(F.col("ingested_at") < F.lit(cut).cast("timestamp"))), ("new_rules", known)):
        rules = co_purchase_rules(spark, folder, baskets=materialize(spark, B.build_baskets(part), "baskets"))
        rules.write.mode("overwrite").parquet(f"{root}/{name}")
    R.compare_rules(spark.read.parquet(f"{root}/old_rules"), spark.read.parquet(f"{root}/new_rules")).write.mode("overwrite").parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes")


def top_rules_by_support(spark: SparkSession, folder: str, k: int = 10, rules: DataFrame | None = None) -> DataFrame:
    rules = (readable_rules(spark, folder) if rules is None else rules).select(*READABLE_COLUMNS)
    return R.ranked(rules, [F.desc("support"), F.asc("LHS"), F.asc("RHS")], k)


def rules_with_items(spark: SparkSession, folder: str, products: list[str] | None = None,
                     rules: DataFrame | None = None) -> DataFrame:
    rules = readable_rules(spark, folder) if rules is None else rules
    chosen = R.rules_with_any_item(rules, DEFAULT_PRODUCTS if products is None else products)
    return chosen.select(*READABLE_COLUMNS)


def rule_containment_matches(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    rules = (readable_rules(spark, folder) if rules is None else rules).select("antecedent", "consequent", "LHS", "RHS", "lift")
    matches = R.containment_matches(shopper_baskets(spark, folder), rules, "shopper_id")
    return matches.select("shopper_id", "LHS", "RHS", "lift", "held")


def basket_rule_predictions(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    baskets = till_baskets(spark, folder)
    rules = co_purchase_rules(spark, folder, baskets=baskets) if rules is None else rules
    return R.predict_baskets(baskets, rules, "trx_id")


def shopper_recommendations(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    rules = readable_rules(spark, folder) if rules is None else rules
    return R.recommend(shopper_baskets(spark, folder), rules, "shopper_id").select(
        "shopper_id", "item", "rank", "lift", "confidence"
    )


# ---- chart and graph data --------------------------------------------------------------

def item_rule_graph(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    return G.item_rule_graph(readable_rules(spark, folder) if rules is None else rules, 50)


def rule_scatter_data(spark: SparkSession, folder: str, max_rules: int = 2000, rules: DataFrame | None = None) -> DataFrame:
    rules = (readable_rules(spark, folder) if rules is None else rules).select("LHS", "RHS", "support", "confidence", "lift")
    return rules.orderBy(*R.lift_order()).limit(max_rules)


def rule_two_key_data(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    rules = readable_rules(spark, folder) if rules is None else rules
    return rules.select("LHS", "RHS", "support", "confidence",
                        (F.size("antecedent") + 1).cast("int").alias("rule_order"))


def lift_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    baskets = till_baskets(spark, folder)
    n = B.count_baskets(baskets)
    pairs = M.frequent_pairs(baskets, NETWORK_SUPPORT, n)
    return G.lift_network_edges(M.rules_from_pairs(pairs, NETWORK_CONFIDENCE, n), 250)


def lift_network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return G.edge_nodes(lift_network_edges(spark, folder), with_label=False)


def product_groups(spark: SparkSession, folder: str, support: float = FLAT_SUPPORT, lift: float = 2.0) -> DataFrame:
    """Products tied together, directly or through others, by pairs bought together often enough
    and at least ``lift`` times as often as by chance."""
    baskets = till_baskets(spark, folder)
    n = B.count_baskets(baskets)
    return G.linked_groups(M.frequent_pairs(baskets, support, n), n, lift)


def rule_network_edges(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    return G.rule_network_edges(grocery_rules_flat(spark, folder, rules=rules), 0.2)


def rule_network_nodes(spark: SparkSession, folder: str, rules: DataFrame | None = None) -> DataFrame:
    return G.edge_nodes(rule_network_edges(spark, folder, rules), with_label=True)


# ---- reference SQL (DuckDB, input tables registered as views under their names) --------

# The item key: trimmed, inner white-space runs made one space, lower-cased; blank is NULL.
_KEYED_LINES = r"""
keyed AS (
    SELECT trx_id, line_no,
           nullif(lower(trim(regexp_replace(item, '\s+', ' ', 'g'))), '') AS k
    FROM basket_lines
),
basket_keys AS (SELECT DISTINCT trx_id, k FROM keyed WHERE k IS NOT NULL),
n_baskets AS (SELECT count(DISTINCT trx_id) AS n FROM basket_lines)
"""

BASKET_BUILD_SQL = "WITH " + _KEYED_LINES + r"""
SELECT trx_id,
       coalesce(list_sort(list_distinct(list(k))), []::VARCHAR[]) AS items
FROM keyed GROUP BY trx_id
"""

BASKET_ITEM_LISTS_SQL = r"""
WITH lines AS (
    SELECT trx_id, line_no, max(item) AS item FROM basket_lines GROUP BY trx_id, line_no
)
SELECT trx_id,
       coalesce(list_sort(list(item) FILTER (WHERE item IS NOT NULL)), []::VARCHAR[]) AS items,
       count(*)::BIGINT AS n_lines
FROM lines GROUP BY trx_id
"""

BASKET_LINE_QUARANTINE_SQL = r"""
SELECT * FROM (
    SELECT trx_id, line_no, item, scanned_at, ingested_at,
           CASE WHEN item IS NULL THEN 'null_item'
                WHEN trim(regexp_replace(item, '\s+', ' ', 'g')) = '' THEN 'blank_item'
                WHEN ingested_at < scanned_at THEN 'ingested_before_scan' END AS reason
    FROM basket_lines
) WHERE reason IS NOT NULL
"""

BASKET_SIZE_DISTRIBUTION_SQL = "WITH " + _KEYED_LINES + r""",
sizes AS (SELECT trx_id, count(DISTINCT k) AS size FROM keyed GROUP BY trx_id)
SELECT size::INT AS size, count(*)::BIGINT AS baskets,
       count(*) / (SELECT n FROM n_baskets) AS share
FROM sizes GROUP BY size
"""

ITEM_FREQUENCY_TOP_SQL = "WITH " + _KEYED_LINES + r""",
counts AS (SELECT k AS item, count(*)::BIGINT AS baskets FROM basket_keys GROUP BY k)
SELECT item, baskets, baskets / (SELECT n FROM n_baskets) AS share,
       row_number() OVER (ORDER BY baskets DESC, item)::INT AS rank
FROM counts ORDER BY baskets DESC, item LIMIT 35
"""

QUERY_STAGE_ITEM_COUNTS_SQL = r"""
SELECT item, count(*)::BIGINT AS N FROM shopper_baskets GROUP BY item
"""

FREQUENT_ITEM_PAIRS_SQL = "WITH " + _KEYED_LINES + r""",
counts AS (SELECT k, count(*) AS c FROM basket_keys GROUP BY k),
pairs AS (
    SELECT a.k AS item_a, b.k AS item_b, count(*) AS baskets
    FROM basket_keys a JOIN basket_keys b ON a.trx_id = b.trx_id AND a.k < b.k
    GROUP BY a.k, b.k
    HAVING count(*) >= ceil(0.0001 * (SELECT n FROM n_baskets))
)
SELECT item_a, item_b, baskets::BIGINT AS baskets, baskets / (SELECT n FROM n_baskets) AS support,
       ca.c::BIGINT AS count_a, cb.c::BIGINT AS count_b
FROM pairs JOIN counts ca ON ca.k = item_a JOIN counts cb ON cb.k = item_b
"""

_LIFT_EDGES = "WITH " + _KEYED_LINES + r""",
counts AS (SELECT k, count(*) AS c FROM basket_keys GROUP BY k),
pairs AS (
    SELECT a.k AS x, b.k AS y, count(*) AS xy
    FROM basket_keys a JOIN basket_keys b ON a.trx_id = b.trx_id AND a.k <> b.k
    GROUP BY a.k, b.k
    HAVING count(*) >= ceil(0.0001 * (SELECT n FROM n_baskets))
),
rules AS (
    SELECT '{' || x || '}' AS "from", '{' || y || '}' AS "to",
           xy / cx.c AS confidence, xy / cx.c * (SELECT n FROM n_baskets) / cy.c AS lift,
           xy / (SELECT n FROM n_baskets) AS support
    FROM pairs JOIN counts cx ON cx.k = x JOIN counts cy ON cy.k = y
    WHERE xy / cx.c >= 0.1
),
edges AS (
    SELECT "from", "to", lift AS value, support, confidence FROM rules
    ORDER BY round(lift, 10) DESC, "from", "to" LIMIT 250
)
"""

GROCERY_LIFT_NETWORK_EDGES_SQL = _LIFT_EDGES + "SELECT * FROM edges"

GROCERY_LIFT_NETWORK_NODES_SQL = _LIFT_EDGES + r"""
SELECT DISTINCT id, id AS title FROM (
    SELECT "from" AS id FROM edges UNION SELECT "to" FROM edges
)
"""

PRODUCT_GROUPS_SQL = "WITH RECURSIVE " + _KEYED_LINES + r""",
counts AS (SELECT k, count(*) AS c FROM basket_keys GROUP BY k),
pairs AS (
    SELECT a.k AS a, b.k AS b, count(*) AS both_in
    FROM basket_keys a JOIN basket_keys b ON a.trx_id = b.trx_id AND a.k <> b.k GROUP BY a.k, b.k
),
linked AS (
    SELECT a, b FROM pairs JOIN counts x ON x.k = a JOIN counts y ON y.k = b, n_baskets
    WHERE both_in >= ceil(0.01 * n) AND both_in * n >= 2 * x.c * y.c
),
reached AS (SELECT a, a AS b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a),
groups AS (SELECT a AS item, min(b) AS group_id, count(DISTINCT b)::BIGINT AS group_size FROM reached GROUP BY a)
SELECT item, group_id, group_size, (SELECT count(*) FROM linked WHERE a = item)::BIGINT AS links FROM groups
"""

ITEM_DISTINCT_BASKETS_EXACT_SQL = "WITH " + _KEYED_LINES + r"""
SELECT k AS item, count(*)::BIGINT AS baskets FROM basket_keys GROUP BY k
"""

BASKET_ITEM_COUNTS_SQL = "WITH " + _KEYED_LINES + r"""
SELECT k AS item, count(DISTINCT trx_id)::BIGINT AS baskets,
       count(DISTINCT (trx_id, line_no))::BIGINT AS lines
FROM keyed WHERE k IS NOT NULL GROUP BY k
"""

HOURLY_LINE_COUNTS_SQL = r"""
SELECT date_trunc('hour', scanned_at) AS window_start,
       count(DISTINCT (trx_id, line_no))::BIGINT AS lines,
       count(DISTINCT trx_id)::BIGINT AS baskets
FROM basket_lines GROUP BY 1
"""

BASKET_UPSERT_SQL = "WITH " + _KEYED_LINES + r"""
SELECT b.trx_id,
       coalesce(list_sort(list_distinct(list(k.k))), []::VARCHAR[]) AS items,
       count(DISTINCT b.line_no)::BIGINT AS lines,
       min(b.scanned_at) AS first_scan, max(b.scanned_at) AS last_scan,
       max(b.ingested_at) AS last_ingested
FROM basket_lines b JOIN keyed k ON k.trx_id = b.trx_id AND k.line_no = b.line_no
GROUP BY b.trx_id
"""
