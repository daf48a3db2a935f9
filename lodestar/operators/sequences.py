"""Purchase sequences: what buyers of one thing buy later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.mining import check_fraction, min_count
from lodestar.session import materialize


def followers(purchases: DataFrame, support: float, buyer: str, item: str, time: str) -> DataFrame:
    """Ordered pairs of items that at least ``ceil(support * N)`` of N buyers bought one after the other.

    Purchases of equal ``time`` don't follow each other, and an item may follow itself. A buyer
    follows one item with another if the first purchase of the one lies before the last of the
    other, so two times per buyer and item say it all. They are found with partial aggregation;
    only then, and only for items with enough buyers, are a buyer's items put side by side.
    Rows without a buyer, item or time are left out.

    Columns: item, next_item, buyers, support, confidence, lift.
    """
    spark = purchases.sparkSession
    check_fraction("support", support)
    known = purchases.select(F.col(buyer).alias("buyer"), F.col(item).alias("item"), F.col(time).alias("time")).dropna()
    spans = materialize(spark, known.groupBy("buyer", "item").agg(F.min("time").alias("first"), F.max("time").alias("last")), "purchase_spans")
    n = spans.select("buyer").distinct().count()
    least = max(1, min_count(support, n))
    totals = materialize(spark, spans.groupBy("item").agg(F.count(F.lit(1)).alias("total")).where(F.col("total") >= least), "item_buyers")
    own = spans.join(totals.select("item"), "item", "left_semi").groupBy("buyer").agg(
        F.collect_list(F.struct("item", "first", "last")).alias("own"))
    one = own.select("own", F.explode("own").alias("one"))
    later = F.filter("own", lambda other: other["last"] > F.col("one")["first"])
    pairs = one.select(F.col("one")["item"].alias("item"), F.explode(F.transform(later, lambda other: other["item"])).alias("next_item"))
    counted = pairs.groupBy("item", "next_item").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least)
    after = totals.select(F.col("item").alias("next_item"), F.col("total").alias("next_total"))
    confidence = F.col("buyers") / F.col("total")
    return counted.join(totals, "item").join(after, "next_item").select(
        "item", "next_item", "buyers", (F.col("buyers") / F.lit(float(n))).alias("support"), confidence.alias("confidence"),
        (confidence * F.lit(float(n)) / F.col("next_total")).alias("lift"))
