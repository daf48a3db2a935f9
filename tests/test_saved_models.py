"""Models that are saved with their measures, and scoring that goes on in another process."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from lodestar.ml.evaluation import exact_auc
from lodestar.ml.flights import fit_by_day
from lodestar.ml.persistence import load_fitted
from lodestar.plans import flights, reviews

CONTINUE = """
import sys
from lodestar.plans.reviews import unlabelled_review_scores
from lodestar.session import local_session
spark = local_session(2)
print("scores", unlabelled_review_scores(spark, *sys.argv[1:]).count())
"""


def test_reviews_are_scored_once_as_they_arrive(spark, sf0001, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "root")
    os.mkdir(source)
    whole = spark.read.parquet(f"{sf0001}/movie_reviews.parquet")
    parts = [whole.where(F.col("row_id") % 3 != 0), whole.where(F.col("row_id") % 3 == 0)]
    parts[0].toPandas().to_parquet(f"{source}/movie_reviews.parquet")
    first = reviews.unlabelled_review_scores(spark, source, root)
    one = {r["row_id"]: (r["P1"], r["prediction"]) for r in first.collect()}
    assert set(one) == {r[0] for r in parts[0].where("label = 'unsup'").select("row_id").collect()}
    assert all(0 <= p <= 1 and prediction == (p > 0.5) for p, prediction in one.values())
    model = os.path.getmtime(f"{root}/model/metadata")
    parts[1].toPandas().to_parquet(f"{source}/movie_reviews_2.parquet")
    run = subprocess.run([sys.executable, "-c", CONTINUE, source, root], capture_output=True, text=True, timeout=300,
                         env={**os.environ, "PYTHONPATH": os.getcwd()})
    assert f"scores {whole.where(F.col('label') == 'unsup').count()}" in run.stdout, run.stderr[-2000:]
    assert os.path.getmtime(f"{root}/model/metadata") == model
    both = reviews.unlabelled_review_scores(spark, source, root)
    after = {r["row_id"]: (r["P1"], r["prediction"]) for r in both.collect()}
    assert both.count() == len(after) and {k: after[k] for k in one} == one


def test_reviews_in_several_files_are_scored(spark, sf0001, tmp_path):
    whole = spark.read.parquet(f"{sf0001}/movie_reviews.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/movie_reviews.parquet")
    scored = [r["row_id"] for r in reviews.unlabelled_review_scores(spark, str(tmp_path)).collect()]
    assert sorted(scored) == sorted(r["row_id"] for r in whole.where("label = 'unsup'").collect())


def test_classifiers_write_their_auc(spark, sf001, tmp_path):
    for job, label in ((reviews.review_sentiment_classifier, "label"), (flights.flight_delay_classifier, "delayed")):
        root = str(tmp_path / label)
        scored = job(spark, sf001, root)
        assert load_fitted(spark, f"{root}/model").stages
        assert spark.read.parquet(f"{root}/test_auc").first()["auc"] == pytest.approx(exact_auc(scored, "P1", label))


def test_the_tuned_model_is_refitted_and_saved(spark, sf0001, tmp_path):
    grid = reviews.review_grid_tuning(spark, sf0001, str(tmp_path))
    best = grid.where("is_best").first()["reg_param"]
    saved = load_fitted(spark, str(tmp_path / "model"))
    assert saved.stages[-1].getRegParam() == best
    train = reviews.cleaned(spark, sf0001).where("type = 'train'")
    words = {w for r in reviews.review_tokens(spark, sf0001).join(train, "row_id", "left_semi").collect() for w in r["tokens"]}
    assert set(saved.stages[1].vocabulary) == words


def test_comparison_of_delay_models(spark, sf001, tmp_path):
    rows = {r["model"]: r for r in flights.flight_model_comparison(spark, sf001, str(tmp_path)).collect()}
    assert set(rows) == {"boosted_trees", "logistic_regression", "random_forest"}
    assert len({(r["test_rows"], r["delayed_rows"]) for r in rows.values()}) == 1
    best = max(sorted(rows), key=lambda m: rows[m]["auc"])
    assert [m for m, r in rows.items() if r["is_best"]] == [best]
    test = flights.split_rows(spark, sf001).where("split = 'testing'")
    again = load_fitted(spark, str(tmp_path / "best_model")).transform(test)
    assert again.count() == rows[best]["test_rows"]


def test_every_label_is_audited_by_a_model_that_never_saw_it(spark, sf001):
    clean = {r["row_id"]: r for r in reviews.cleaned(spark, sf001).collect()}
    rows = sorted(reviews.review_label_audit(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(clean) + 1)) and {r["row_id"] for r in rows} == set(clean)
    assert rows == sorted(rows, key=lambda r: (-r["doubt"], r["row_id"]))
    by_text = {}
    for r in rows:
        assert r["label"] == clean[r["row_id"]]["label"]
        assert r["doubt"] == pytest.approx(1 - r["P1"] if r["label"] else r["P1"])
        assert by_text.setdefault(clean[r["row_id"]]["review"].lower(), r["P1"]) == pytest.approx(r["P1"], abs=1e-9)


def test_monthly_refits(spark, sf001):
    valid = flights.checked_flights(spark, sf001).groupBy("year", "month").agg(F.count("*").alias("n"), F.sum((F.col("dep_delay") > 15).cast("int")).alias("late"))
    months = [tuple(r) for r in valid.orderBy("year", "month").collect()]
    rows = [tuple(r) for r in flights.flight_delay_refit_backtest(spark, sf001).orderBy("year", "month").collect()]
    assert [r[:5] for r in rows] == [(y, m, sum(n for _, _, n, _ in months[:k]), n, late) for k, (y, m, n, late) in enumerate(months)][1:]
    assert rows[0][5] == rows[0][6] and all(0 <= auc <= 1 for r in rows for auc in r[5:])
    assert sum(r[5] for r in rows) / len(rows) > 0.55


def test_days_unknown_to_a_model_are_its_baseline(spark):
    train = spark.createDataFrame([(d, float(i % 5), float(100 * i % 700), float((i * i + d) % 3 == 0)) for i in range(90) for d in (1, 2, 3)],
                                  "day int, hours double, distance double, label double")
    model = fit_by_day(train)
    one = [[r["P1"] for r in model(train.where("day = 1").withColumn("day", F.lit(d))).collect()] for d in (1, 2, 30)]
    assert one[0] == one[2] != one[1]
