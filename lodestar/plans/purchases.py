"""Jobs over orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators.sequences import followers
from lodestar.sources.tables import read_table


def next_brand_rules(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Which brand customers buy in a later order after buying a given brand."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    parts = read_table(spark, folder, "part").select("p_partkey", "p_brand")
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey")
    bought = lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return followers(bought, support, "o_custkey", "p_brand", "o_orderdate").select(
        F.col("item").alias("brand"), F.col("next_item").alias("next_brand"), F.col("buyers").alias("customers"),
        "support", "confidence", "lift")


# ---- reference SQL (DuckDB, input tables registered as views under their names) --------

NEXT_BRAND_RULES_SQL = """
WITH bought AS (
    SELECT DISTINCT o_custkey AS customer, o_orderdate AS day, p_brand AS brand
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND p_brand IS NOT NULL
),
total AS (SELECT count(DISTINCT customer) AS n FROM bought),
buyers AS (SELECT brand, count(DISTINCT customer) AS c FROM bought GROUP BY brand),
pairs AS (
    SELECT a.brand, b.brand AS next_brand, count(DISTINCT a.customer) AS customers
    FROM bought a JOIN bought b ON a.customer = b.customer AND b.day > a.day
    GROUP BY a.brand, b.brand
)
SELECT p.brand, next_brand, customers::BIGINT AS customers, customers / n AS support, customers / x.c AS confidence,
       customers / x.c * n / y.c AS lift
FROM pairs p JOIN buyers x ON x.brand = p.brand JOIN buyers y ON y.brand = next_brand, total
WHERE customers >= ceil(0.01 * n)
"""
