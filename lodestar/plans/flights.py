"""Flight-departure jobs: validation, delay summaries, deciles and the delay model.

Every job starts from distinct flights (a record loaded twice counts once). Summaries
are single aggregations whose partial results are combined per task before the
shuffle, so a carrier with a fifth of all flights costs no more than any other. The
delay model is fitted on the flights the folder holds now, saved under the shared checkpoint
root and reloaded for scoring, as a scoring service restarted later would do.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.ml import flights as FL
from lodestar.ml.evaluation import auc_table, banded_summary, decile_breaks, exact_auc
from lodestar.ml.persistence import load_fitted, save_pipeline
from lodestar.operators.partitions import apply_partitions
from lodestar.operators.positions import bind_columns, number_rows
from lodestar.operators.recent import recent_sums
from lodestar.operators.tables import DECILES, approx_quantiles, exact_quantiles
from lodestar.session import materialize, work_folder
from lodestar.sources.tables import read_table

SPLIT_SEED = 2025


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_departures")


def usable(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights with a delay that is neither NULL nor NaN."""
    return FL.usable_delay(flights(spark, folder))


def checked_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights fit for modelling; failing ones are written to a quarantine table."""
    valid, bad = FL.valid_flights(flights(spark, folder))
    bad.select("flight_id", "dep_delay", "sched_dep_time", "reason").write.mode("overwrite").parquet(
        work_folder(spark, "flight_quarantine")
    )
    return valid


def flight_time_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Flights without a usable delay or with a time outside 400 to 2400, with the reason,
    written as a quarantine table and read back."""
    _, bad = FL.valid_flights(flights(spark, folder))
    path = work_folder(spark, "flight_quarantine")
    bad.select("flight_id", "dep_delay", "sched_dep_time", "reason").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def flight_delay_flags(spark: SparkSession, folder: str) -> DataFrame:
    return usable(spark, folder).select("flight_id", "dep_delay", FL.delayed_flag().alias("delayed"))


def flight_hour_bands(spark: SparkSession, folder: str) -> DataFrame:
    return checked_flights(spark, folder).select("flight_id", "sched_dep_time", FL.hour_band().alias("hours"))


def flight_keyed_split(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    return FL.keyed_split(checked_flights(spark, folder), seed).select("flight_id", "split")


def _delay_aggs():
    return [
        F.count(F.lit(1)).alias("flights"),
        F.avg(FL.delayed_flag()).alias("delayed_share"),
        F.avg("dep_delay").alias("mean_dep_delay"),
    ]


def flight_delay_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    month = F.concat(F.lit("m"), F.col("month").cast("string")).alias("month")
    return usable(spark, folder).groupBy(month).agg(*_delay_aggs())


def flight_delay_rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    banded = usable(spark, folder).withColumn("hours", FL.hour_band()).where(F.col("hours").isNotNull())
    return banded.groupBy("hours").agg(*_delay_aggs())


def flight_delay_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return exact_quantiles(usable(spark, folder), "dep_delay", DECILES)


def flight_delay_deciles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quantiles(usable(spark, folder), "dep_delay", DECILES, accuracy=10000)


def flight_delay_decile_bands(spark: SparkSession, folder: str) -> DataFrame:
    rows = usable(spark, folder)
    breaks = decile_breaks(rows, "dep_delay")
    out = banded_summary(rows, "dep_delay", breaks, [
        F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("mean_dep_delay"),
        F.avg(FL.delayed_flag()).alias("delayed_share"),
    ])
    return out.select("band", "lower", "upper", "flights", "mean_dep_delay", "delayed_share")


def flight_delay_qq_data(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted departure delays beside sorted arrival delays, by position.

    Both lists come from the flights whose two delays are finite numbers."""
    finite = [FL.not_missing(c) & (F.abs(c) < float("inf")) for c in ("dep_delay", "arr_delay")]
    known = FL.distinct_flights(flights(spark, folder)).where(finite[0] & finite[1])
    delays = materialize(spark, known.select("dep_delay", "arr_delay"), "flight_delays")
    return bind_columns([number_rows(delays.select(c), c) for c in delays.columns])


def flight_recent_delays(spark: SparkSession, folder: str, window_minutes: int = 60) -> DataFrame:
    """How late the departures of each flight's airport ran in the hour before it was due.

    A flight counts by the time it really left, and never among its own recent departures."""
    minute, window = 60_000_000, window_minutes * 60_000_000
    known = FL.distinct_flights(flights(spark, folder)).where(FL.not_missing("dep_delay") & (F.abs("dep_delay") < float("inf")))
    due = F.unix_micros("time_hour") + (F.col("minute") * minute).cast("bigint")
    timed = materialize(spark, known.select("flight_id", "origin", "dep_delay", due.alias("due"), (due + F.round(F.col("dep_delay") * minute).cast("bigint")).alias("left")), "departures")
    late = (F.col("dep_delay") > FL.DELAY_THRESHOLD).cast("int")
    sums = recent_sums(timed.select("origin", F.col("left").alias("time"), "dep_delay"),
                       timed.select("flight_id", "origin", F.col("dep_delay").alias("own"), "left", F.col("due").alias("time")),
                       "origin", "time", window, {"n": F.lit(1), "delay": F.col("dep_delay"), "late": late})
    itself = (F.col("left") >= F.col("time") - window) & (F.col("left") < F.col("time"))
    less = lambda total, own: F.coalesce(total, F.lit(0)) - F.when(itself, own).otherwise(0)
    others = sums.select("flight_id", "origin", F.timestamp_micros("time").alias("due"), less(F.col("n"), F.lit(1)).cast("bigint").alias("recent"),
                         less(F.col("delay"), F.col("own")).alias("delay"), less(F.col("late"), (F.col("own") > FL.DELAY_THRESHOLD).cast("int")).alias("late"))
    share = lambda c: F.when(F.col("recent") > 0, F.col(c) / F.col("recent"))
    return others.select("flight_id", "origin", "due", "recent", share("delay").alias("recent_delay"), share("late").alias("recent_late"))


def flight_counts_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    per = FL.distinct_flights(flights(spark, folder)).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("dep_delay").isNull(), F.lit(1))).alias("cancelled"),
    )
    # The total is summed over the small per-carrier result, not rescanned.
    total = F.sum("flights").over(Window.partitionBy())
    return per.select("carrier", "flights", "cancelled", (F.col("flights") / total).alias("share"))


def flight_delay_minutes_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return usable(spark, folder).groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("dep_delay").alias("total_dep_delay"),
        F.avg("dep_delay").alias("mean_dep_delay"),
    )


def flight_feature_prep(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The delay model's stored preparation query, taken from the saved model and replayed on the flights.

    ``model`` is the folder of a saved delay model; without it, one is fitted and saved first."""
    model = model or fit_delay_model(spark, split_rows(spark, folder))
    prepared = load_fitted(spark, model).stages[0].transform(FL.distinct_flights(flights(spark, folder)))
    return prepared.select("flight_id", "dep_delay", "sched_dep_time", "month", "day", "distance")


# ---- the delay model --------------------------------------------------------------------

def split_rows(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Training and testing flights, written once for all passes of fitting and scoring.

    Flights that the model can't encode are written to a quarantine table.
    """
    rows = materialize(spark, FL.model_input(FL.keyed_split(checked_flights(spark, folder), seed)), "split_flights")
    usable_rows, bad = FL.scorable_flights(rows)
    bad.write.parquet(work_folder(spark, "flight_quarantine"))
    return usable_rows


def fit_delay_model(spark: SparkSession, rows: DataFrame, root: str | None = None) -> str:
    """Fit the five stages on the training flights of ``rows``, save the model under ``root`` and
    return its folder. The unfitted pipeline is saved beside it."""
    pipeline = FL.delay_pipeline()
    root = root or work_folder(spark, "delay_model")
    save_pipeline(pipeline, f"{root}/pipeline")
    save_pipeline(pipeline.fit(rows.where(F.col("split") == "training")), f"{root}/model")
    return f"{root}/model"


def flight_delay_classifier(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Testing flights scored by the reloaded delay model: delayed, P0, P1, prediction.

    ``root`` (by default a new folder) then holds the model, the scores and, in ``test_auc``, their AUC.
    """
    root = root or work_folder(spark, "delay_model")
    rows = split_rows(spark, folder)
    model = load_fitted(spark, fit_delay_model(spark, rows, root))
    FL.score(model, rows.where(F.col("split") == "testing")).write.mode("overwrite").parquet(f"{root}/test_scores")
    scored = spark.read.parquet(f"{root}/test_scores")
    auc_table(spark, scored, "P1", "delayed", ("test_rows", "delayed_rows")).write.mode("overwrite").parquet(f"{root}/test_auc")
    return scored


def flight_test_auc(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "delay_model")
    flight_delay_classifier(spark, folder, root)
    return spark.read.parquet(f"{root}/test_auc")


def flight_model_comparison(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Three delay classifiers fitted on the same training flights, with the AUC of each on the same
    testing flights. The best one is saved under ``root`` as a pipeline that takes raw flights."""
    root = root or work_folder(spark, "delay_models")
    rows = split_rows(spark, folder)
    train, test = (rows.where(F.col("split") == side) for side in ("training", "testing"))
    preparation = Pipeline(stages=FL.delay_pipeline().getStages()[:-1]).fit(train)
    train, test = (materialize(spark, preparation.transform(part).select("features", "label"), "delay_features") for part in (train, test))
    models = FL.fit_classifiers(train)
    aucs = {name: exact_auc(FL.delay_probability(model, test), "P1", "label") for name, model in sorted(models.items())}
    best = max(aucs, key=aucs.get)
    save_pipeline(PipelineModel(stages=[*preparation.stages, models[best]]), f"{root}/best_model")
    n, delayed = test.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    return spark.createDataFrame([(name, n, int(delayed), auc, name == best) for name, auc in aucs.items()],
                                 "model string, test_rows bigint, delayed_rows bigint, auc double, is_best boolean")


def flight_delay_refit_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's AUC of a delay model refitted on all earlier months and of one fitted on the first month."""
    month = F.col("year") * 12 + F.col("month")
    rows = materialize(spark, checked_flights(spark, folder).select(
        "year", "month", month.alias("number"), "day", FL.hour_band().alias("hours"), "distance", FL.delayed_flag().alias("label")), "monthly_flights")
    # One row for each calendar month.
    months = rows.groupBy("year", "month", "number").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("delayed")).orderBy("number").collect()
    schema = "year int, month int, train_rows bigint, test_rows bigint, delayed_rows bigint, refit_auc double, first_auc double"
    if len(months) < 2:
        return spark.createDataFrame([], schema)
    first = FL.fit_by_day(rows.where(F.col("number") == months[0]["number"]))

    def test(k: int) -> tuple:
        now = months[k]
        own, aucs = rows.where(F.col("number") == now["number"]), (None, None)
        if 0 < now["delayed"] < now["n"]:
            refitted = first if k == 1 else FL.fit_by_day(rows.where(F.col("number") < now["number"]))
            aucs = tuple(exact_auc(model(own), "P1", "label") for model in (refitted, first))
        return now["year"], now["month"], sum(m["n"] for m in months[:k]), now["n"], now["delayed"], *aucs

    with ThreadPoolExecutor(max_workers=4) as pool:
        return spark.createDataFrame(list(pool.map(test, range(1, len(months)))), schema)


def flight_model_reload_scores(spark: SparkSession, folder: str) -> DataFrame:
    """P1 of each testing flight from the model as fitted and as reloaded in a new session.

    The new session reads the testing flights itself and writes its scores, which are then
    joined to those of the fitted model.
    """
    rows = split_rows(spark, folder)
    test = rows.where(F.col("split") == "testing")
    model = FL.delay_pipeline().fit(rows.where(F.col("split") == "training"))
    root = work_folder(spark, "delay_model_reload")
    save_pipeline(model, f"{root}/model")
    test.write.parquet(f"{root}/testing")
    fresh = spark.newSession()
    again = FL.score(load_fitted(fresh, f"{root}/model"), fresh.read.parquet(f"{root}/testing"))
    again.select("flight_id", F.col("P1").alias("p1_reloaded")).write.parquet(f"{root}/scores")
    before = FL.score(model, test).select("flight_id", F.col("P1").alias("p1_fitted"))
    return before.join(spark.read.parquet(f"{root}/scores"), "flight_id")


def flight_formula_features(spark: SparkSession, folder: str) -> DataFrame:
    """The delay formula's feature vector and label for every training and testing flight."""
    rows = split_rows(spark, folder)
    stages = Pipeline(stages=FL.delay_pipeline().getStages()[:-1])
    encoded = stages.fit(rows.where(F.col("split") == "training")).transform(rows)
    return encoded.select("flight_id", "month", "day", "hours", "distance", "features", "label")


def flight_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and coefficients; those of months and days are relative to the baseline level."""
    rows = split_rows(spark, folder)
    pairs = FL.coefficient_rows(load_fitted(spark, fit_delay_model(spark, rows)), rows)
    return spark.createDataFrame(pairs, "term string, coefficient double")


def partition_function_apply(spark: SparkSession, folder: str) -> DataFrame:
    """A user's pandas function run on every partition of the distinct flights.

    The example function summarises its partition: rows, delayed rows and total
    scheduled distance, one output row per partition.
    """
    import pandas as pd

    def summarise(part: pd.DataFrame) -> pd.DataFrame:
        delays = part["dep_delay"]
        return pd.DataFrame({
            "rows": [len(part)],
            "delayed": [int((delays > 15).sum())],
            "distance": [float(part["distance"].sum())],
        })

    cols = FL.distinct_flights(flights(spark, folder)).select("flight_id", "dep_delay", "distance")
    return apply_partitions(cols, summarise, "rows long, delayed long, distance double", whole_partition=True)


# ---- reference SQL (DuckDB, input tables registered as views under their names) --------

# Distinct flights with a usable delay (neither NULL nor NaN).
_USABLE = """
usable AS (
    SELECT DISTINCT * FROM flight_departures WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
)
"""

FLIGHT_DELAY_FLAGS_SQL = "WITH " + _USABLE + """
SELECT flight_id, dep_delay, CASE WHEN dep_delay > 15 THEN 1.0 ELSE 0.0 END AS delayed FROM usable
"""

FLIGHT_TIME_QUARANTINE_SQL = """
SELECT * FROM (
    SELECT DISTINCT flight_id, dep_delay, sched_dep_time,
           CASE WHEN dep_delay IS NULL OR isnan(dep_delay) THEN 'missing_dep_delay'
                WHEN sched_dep_time < 400 OR sched_dep_time > 2400 THEN 'sched_dep_time_out_of_range'
           END AS reason
    FROM flight_departures
) WHERE reason IS NOT NULL
"""

_HOURS = """
CASE WHEN sched_dep_time = 2400 THEN 4.0
     ELSE floor((sched_dep_time - 400) / 400)::DOUBLE END
"""

FLIGHT_HOUR_BANDS_SQL = "WITH " + _USABLE + f"""
SELECT flight_id, sched_dep_time, {_HOURS} AS hours
FROM usable WHERE sched_dep_time BETWEEN 400 AND 2400
"""

_RATES = """
count(*)::BIGINT AS flights, avg(CASE WHEN dep_delay > 15 THEN 1.0 ELSE 0.0 END) AS delayed_share,
avg(dep_delay) AS mean_dep_delay
"""

FLIGHT_DELAY_RATE_BY_MONTH_SQL = "WITH " + _USABLE + f"""
SELECT 'm' || month AS month, {_RATES} FROM usable GROUP BY 1
"""

FLIGHT_DELAY_RATE_BY_BAND_SQL = "WITH " + _USABLE + f"""
SELECT {_HOURS} AS hours, {_RATES} FROM usable WHERE sched_dep_time BETWEEN 400 AND 2400 GROUP BY 1
"""

FLIGHT_DELAY_DECILES_SQL = "WITH " + _USABLE + """,
q AS (
    SELECT quantile_cont(dep_delay, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS qs FROM usable
)
SELECT (i - 1) / 10 AS p, qs[i] AS value FROM q, range(1, 12) r(i)
"""

FLIGHT_DELAY_DECILE_BANDS_SQL = "WITH " + _USABLE + """,
breaks AS (
    SELECT list_sort(list_distinct(
        quantile_cont(dep_delay, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS b
    FROM usable
),
banded AS (
    SELECT dep_delay, b, len(list_filter(b[2:], lambda x: x < dep_delay)) + 1 AS band FROM usable, breaks
)
SELECT band::INT AS band, any_value(b[band]) AS lower, any_value(b[band + 1]) AS upper,
       count(*)::BIGINT AS flights, avg(dep_delay) AS mean_dep_delay,
       avg(CASE WHEN dep_delay > 15 THEN 1.0 ELSE 0.0 END) AS delayed_share
FROM banded GROUP BY band
"""

FLIGHT_DELAY_QQ_DATA_SQL = """
WITH known AS (
    SELECT DISTINCT * FROM flight_departures WHERE isfinite(dep_delay) AND isfinite(arr_delay)
),
dep AS (SELECT row_number() OVER (ORDER BY dep_delay) AS position, dep_delay FROM known),
arr AS (SELECT row_number() OVER (ORDER BY arr_delay) AS position, arr_delay FROM known)
SELECT position, dep_delay, arr_delay FROM dep JOIN arr USING (position)
"""

FLIGHT_RECENT_DELAYS_SQL = """
WITH known AS (
    SELECT DISTINCT flight_id, origin, dep_delay, time_hour + to_minutes(minute::INT) AS due FROM flight_departures WHERE isfinite(dep_delay)
),
departures AS (SELECT *, due + to_microseconds((dep_delay * 60000000)::BIGINT) AS departed FROM known)
SELECT f.flight_id, f.origin, f.due, count(o.flight_id)::BIGINT AS recent, avg(o.dep_delay) AS recent_delay,
       avg(CASE WHEN o.dep_delay > 15 THEN 1.0 WHEN o.flight_id IS NOT NULL THEN 0.0 END) AS recent_late
FROM departures f LEFT JOIN departures o ON o.origin = f.origin AND o.flight_id <> f.flight_id
     AND o.departed >= f.due - INTERVAL 60 MINUTE AND o.departed < f.due
GROUP BY f.flight_id, f.origin, f.due
"""

FLIGHT_COUNTS_BY_CARRIER_SQL = """
WITH f AS (SELECT DISTINCT * FROM flight_departures)
SELECT carrier, count(*)::BIGINT AS flights, count(*) FILTER (WHERE dep_delay IS NULL)::BIGINT AS cancelled,
       count(*) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY carrier
"""

FLIGHT_DELAY_MINUTES_BY_ORIGIN_SQL = "WITH " + _USABLE + """
SELECT origin, count(*)::BIGINT AS flights, sum(dep_delay) AS total_dep_delay, avg(dep_delay) AS mean_dep_delay
FROM usable GROUP BY origin
"""

FLIGHT_FEATURE_PREP_SQL = "WITH " + _USABLE + """
SELECT flight_id, dep_delay, sched_dep_time, 'm' || month AS month, 'd' || day AS day, distance FROM usable
"""
