"""Phrases: neighbouring words that stand together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize


def phrases(texts: DataFrame, key: str, words: str, least: int) -> DataFrame:
    """Pairs of neighbouring words with at least ``least`` occurrences and a lift above 1.

    Pairs overlap and never span two texts. Columns: first, second, pairs, texts (how many hold the
    pair) and lift, compared with 1 in whole numbers. Pairs are counted within each text first, so
    what is shuffled is one row per text and distinct pair at most.
    """
    spark = texts.sparkSession
    place = F.sequence(F.lit(1), F.size(words) - 1)
    pair = lambda i: F.struct(F.element_at(words, i).alias("first"), F.element_at(words, i + 1).alias("second"))
    pairs = texts.where(F.size(words) > 1).select(key, F.inline(F.transform(place, pair)))
    counts = materialize(spark, pairs.groupBy(key, "first", "second").agg(F.count(F.lit(1)).alias("n")).groupBy("first", "second").agg(
        F.sum("n").alias("pairs"), F.count(F.lit(1)).alias("texts")), "word_pairs")
    begins = counts.groupBy("first").agg(F.sum("pairs").alias("begins"))
    ends = counts.groupBy("second").agg(F.sum("pairs").alias("ends"))
    total = counts.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    often = whole("pairs") * F.lit(total).cast("decimal(18,0)") > whole("begins") * whole("ends")
    return counts.where(F.col("pairs") >= least).join(begins, "first").join(ends, "second").where(often).select(
        "first", "second", "pairs", "texts", (F.col("pairs") * F.lit(float(total)) / (F.col("begins") * F.col("ends").cast("double"))).alias("lift"))
