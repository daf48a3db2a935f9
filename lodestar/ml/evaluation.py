"""Exact evaluation: ROC area and calibration tables.

``exact_auc`` uses MLlib's binary metrics with ``numBins=0``: scores are combined per
distinct value (so tied scores count one half), sorted with a distributed range sort,
and the curve is integrated from cumulative counts, with no down-sampling of
thresholds.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.bands import merge_breaks, right_closed_band
from lodestar.operators.tables import DECILES, exact_quantiles
from lodestar.session import materialize


def exact_auc(scored: DataFrame, score_col: str, label_col: str) -> float:
    """Area under the ROC curve of a double score against a 0/1 label."""
    rows = scored.select(F.col(score_col).cast("double").alias("s"), F.col(label_col).cast("double").alias("y"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(rows))


def auc_table(spark: SparkSession, scored: DataFrame, score_col: str, label_col: str,
              count_names: tuple[str, str]) -> DataFrame:
    """One row: number of scored rows, number of positive rows and the exact AUC."""
    counts = scored.agg(
        F.count(F.lit(1)).alias(count_names[0]),
        F.sum(F.when(F.col(label_col) == 1.0, 1).otherwise(0)).cast("bigint").alias(count_names[1]),
    ).first()
    auc = exact_auc(scored, score_col, label_col)
    return spark.createDataFrame(
        [(int(counts[0]), int(counts[1] or 0), auc)],
        f"{count_names[0]} bigint, {count_names[1]} bigint, auc double",
    )


def decile_breaks(df: DataFrame, col: str) -> list[float]:
    """The 11 exact decile values of a column (a bounded list of numbers), repeats merged."""
    rows = exact_quantiles(df, col, DECILES).orderBy("p").collect()
    return merge_breaks([float(r["value"]) for r in rows if r["value"] is not None])


def banded_summary(df: DataFrame, col: str, breaks: list[float], aggs: list) -> DataFrame:
    """Rows grouped into right-closed bands between breaks (the first also holding b[0]).

    Output: band, lower, upper and the given aggregates, one row per non-empty band.
    """
    if len(breaks) < 2:
        breaks = breaks * 2 if breaks else [0.0, 0.0]
    lowers = F.array(*[F.lit(b) for b in breaks[:-1]])
    uppers = F.array(*[F.lit(b) for b in breaks[1:]])
    band = right_closed_band(col, breaks, include_lowest=True) if breaks[0] != breaks[-1] else F.when(
        F.col(col) == F.lit(breaks[0]), F.lit(1))
    grouped = df.withColumn("band", band).where(F.col("band").isNotNull()).groupBy("band").agg(*aggs)
    return grouped.select(
        F.col("band").cast("int").alias("band"), F.element_at(lowers, F.col("band")).alias("lower"),
        F.element_at(uppers, F.col("band")).alias("upper"), *[c for c in grouped.columns if c != "band"],
    )


def calibration_table(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Rows and observed positive share per band between exact score deciles.

    The score and label columns are written once, so the model scores each row once
    for both the decile pass and the band pass.
    """
    scored = materialize(scored.sparkSession, scored.select(score_col, label_col), "calibration_scores")
    breaks = decile_breaks(scored, score_col)
    return banded_summary(
        scored, score_col, breaks,
        [F.count(F.lit(1)).alias("n"), F.avg(F.col(label_col).cast("double")).alias("observed")],
    )
