"""The flight-delay model: five stages from raw departures to a delay probability.

Stages, all fitted on training flights only:

1. a stored query that keeps flights with a delay and recodes month and day as
   categories ('m7', 'd14');
2. ``Binarizer``: delayed = 1.0 when dep_delay is above 15 minutes;
3. ``Bucketizer``: hours = four-hour band of the scheduled departure, 04:00 to 24:00;
4. ``RFormula``: delayed ~ month + day + hours + distance, dummy-coding month and day
   against a baseline level each, so that the coefficients have one solution;
5. unpenalized ``LogisticRegression``.

Input flights are first de-duplicated by flight_id and validated: a missing or NaN
delay, or a scheduled time outside the banded range, sends the flight to quarantine
instead of failing the Bucketizer or being labelled on time. So does a missing feature, or
a month or day that no training flight has, before the model sees the flight.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Binarizer, Bucketizer, RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.stages import query_stage
from lodestar.operators.tables import keyed_split_label, not_missing, split_valid

# Rows of features that one task of a fit holds in memory.
PART_ROWS = 200_000
HOUR_SPLITS = [400.0, 800.0, 1200.0, 1600.0, 2000.0, 2400.0]
DELAY_THRESHOLD = 15.0
FORMULA = "delayed ~ month + day + hours + distance"
SPLIT_WEIGHTS = {"training": 0.8, "testing": 0.2}


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row per flight_id; re-loaded records are exact copies, so any one stands."""
    return flights.dropDuplicates(["flight_id"])


def flight_checks():
    """Validation checks in order: a usable delay, then a time inside the bands."""
    t = F.col("sched_dep_time")
    return [
        (~not_missing("dep_delay"), "missing_dep_delay"),
        ((t < F.lit(400)) | (t > F.lit(2400)), "sched_dep_time_out_of_range"),
    ]


def valid_flights(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct flights fit for modelling, failing flights with their reason)."""
    return split_valid(distinct_flights(flights), flight_checks())


def usable_delay(flights: DataFrame) -> DataFrame:
    """Distinct flights whose dep_delay is neither NULL nor NaN."""
    return distinct_flights(flights).where(not_missing("dep_delay"))


def delayed_flag(col: str = "dep_delay") -> F.Column:
    return F.when(F.col(col) > F.lit(DELAY_THRESHOLD), F.lit(1.0)).otherwise(F.lit(0.0))


def hour_band(col: str = "sched_dep_time") -> F.Column:
    """0.0 for [400, 800) up to 4.0 for [2000, 2400]; NULL outside."""
    t = F.col(col).cast("double")
    idx = F.floor((t - F.lit(400.0)) / F.lit(400.0))
    return F.when((t >= 400) & (t < 2400), idx.cast("double")).when(t == 2400, F.lit(4.0))


def prep_stage():
    """Stage 1: the stored preparation query."""
    return query_stage(
        where="dep_delay IS NOT NULL AND NOT isnan(dep_delay)",
        select=["flight_id", "dep_delay", "sched_dep_time", "concat('m', CAST(month AS STRING)) AS month",
                "concat('d', CAST(day AS STRING)) AS day", "distance"],
    )


def delay_pipeline(max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        prep_stage(),
        Binarizer(inputCol="dep_delay", outputCol="delayed", threshold=DELAY_THRESHOLD),
        Bucketizer(inputCol="sched_dep_time", outputCol="hours", splits=HOUR_SPLITS),
        RFormula(formula=FORMULA, featuresCol="features", labelCol="label", handleInvalid="error"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=max_iter),
    ])


def keyed_split(valid: DataFrame, seed: int, weights: dict[str, float] | None = None) -> DataFrame:
    """valid flights with a ``split`` column decided by seed and flight_id alone."""
    return valid.withColumn("split", keyed_split_label("flight_id", weights or SPLIT_WEIGHTS, seed))


def model_input(valid: DataFrame) -> DataFrame:
    """The raw columns the pipeline reads, with sched_dep_time as a double for the Bucketizer."""
    return valid.select("flight_id", "year", "month", "day", "dep_delay",
                        F.col("sched_dep_time").cast("double").alias("sched_dep_time"), "distance", "split")


def scorable_flights(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(model input that the formula can encode, the rest with its reason).

    The levels are those of the training flights: 12 months and 31 days at most.
    """
    levels = rows.where(F.col("split") == "training").agg(
        F.collect_set("month").alias("month"), F.collect_set("day").alias("day")).first()
    missing = [F.col(c).isNull() for c in ("month", "day", "sched_dep_time", "distance")]
    return split_valid(rows, [
        (reduce(or_, missing), "missing_feature"),
        (~F.col("month").isin(levels["month"]), "month_not_in_training"),
        (~F.col("day").isin(levels["day"]), "day_not_in_training"),
    ])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """flight_id, delayed, P0, P1 and prediction for each row."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability"))
    return out.select("flight_id", "delayed", p[0].alias("P0"), p[1].alias("P1"), F.col("prediction"))


def in_bounded_parts(rows: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows as they are, or in more parts if these would hold over ``part_rows`` rows on average.

    Files of features are small and their rows in memory large, so the file sizes by which Spark
    cuts a table into tasks don't bound what a task of a fit holds."""
    parts = math.ceil(rows.count() / part_rows)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def fit_classifiers(train: DataFrame, seed: int = 7) -> dict:
    """A logistic regression, a random forest and boosted trees on one table of features, fitted side by side."""
    train = in_bounded_parts(train)
    columns = {"featuresCol": "features", "labelCol": "label"}
    kinds = {
        "logistic_regression": LogisticRegression(regParam=0.0, maxIter=100, **columns),
        "random_forest": RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, **columns),
        "boosted_trees": GBTClassifier(maxIter=20, maxDepth=4, seed=seed, **columns),
    }
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        return dict(zip(kinds, pool.map(lambda kind: kind.fit(train), kinds.values())))


def fit_by_day(train: DataFrame):
    """A delay model of day, hours and distance, as a function that adds P1 to flights.

    The smallest day is the baseline, and so is every day that no training flight has."""
    days = sorted(r["day"] for r in train.select("day").distinct().collect())[1:]
    flags = [(F.col("day") == d).cast("double").alias(f"day_{d}") for d in days]
    vector = VectorAssembler(inputCols=[*(f"day_{d}" for d in days), "hours", "distance"], outputCol="features")
    encode = lambda rows: vector.transform(rows.select("label", "hours", "distance", *flags)).select("label", "features")
    model = LogisticRegression(regParam=0.0, maxIter=100).fit(encode(train))
    return lambda rows: delay_probability(model, encode(rows))


def delay_probability(model, features: DataFrame) -> DataFrame:
    """(label, P1) from a fitted classifier."""
    return model.transform(features).select("label", vector_to_array(F.col("probability"))[1].alias("P1"))


def feature_names(frame: DataFrame, col: str = "features") -> list[str]:
    """Names of a vector column's slots from its ML attribute metadata, in slot order."""
    attrs = frame.schema[col].metadata.get("ml_attr", {}).get("attrs", {})
    named = {a["idx"]: a.get("name", f"f{a['idx']}") for group in attrs.values() for a in group}
    return [named.get(i, f"f{i}") for i in range(len(named))]


def coefficient_rows(model: PipelineModel, rows: DataFrame) -> list[tuple[str, float]]:
    """(feature name, coefficient) pairs of the fitted model, the intercept first.

    Names come from the schema of the transformed rows, which Spark derives without
    running a job.
    """
    lr = model.stages[-1]
    names = feature_names(model.transform(rows))
    coefs = list(map(float, lr.coefficients.toArray()))
    names = names if len(names) == len(coefs) else [f"f{i}" for i in range(len(coefs))]
    return [("(Intercept)", float(lr.intercept))] + list(zip(names, coefs))
