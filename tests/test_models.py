"""Models checked against closed forms and invariants at scale 0.01."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodestar.ml.flights import scorable_flights
from lodestar.ml.persistence import load_fitted
from lodestar.plans import baskets, flights, reviews


def car_frame(folder):
    return pq.read_table(os.path.join(folder, "car_specs.parquet")).to_pandas()


def lstsq(y, cols):
    x = np.column_stack([np.ones(len(y))] + cols)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x, beta


def test_keyed_split_ignores_partitioning(spark, sf001):
    a = sorted(map(tuple, flights.flight_keyed_split(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(map(tuple, flights.flight_keyed_split(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_delay_model_scores_and_reload(spark, sf001):
    scored = flights.flight_delay_classifier(spark, sf001)
    assert scored.where(F.abs(F.col("P0") + F.col("P1") - 1) > 1e-9).count() == 0
    assert scored.where((F.col("P1") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    reload = flights.flight_model_reload_scores(spark, sf001)
    assert reload.count() == scored.count()
    assert reload.where(F.abs(F.col("p1_fitted") - F.col("p1_reloaded")) > 1e-12).count() == 0
    auc = flights.flight_test_auc(spark, sf001).first()
    assert 0.0 <= auc["auc"] <= 1.0 and auc["test_rows"] == scored.count()


def test_unfitted_pipeline_is_not_loaded_as_fitted(spark, sf0001):
    path = flights.fit_delay_model(spark, flights.split_rows(spark, sf0001))
    with pytest.raises(TypeError):
        load_fitted(spark, path.replace("/model", "/pipeline"))


def test_delay_coefficients_match_newton_steps(spark, sf001):
    rows = flights.split_rows(spark, sf001).where("split = 'training'").toPandas()
    got = {r["term"]: r["coefficient"] for r in flights.flight_model_coefficients(spark, sf001).collect()}
    assert len(got) == 1 + 43  # intercept, 11 months, 30 days, hours, distance
    hours = np.minimum((rows["sched_dep_time"] - 400) // 400, 4)
    columns = {"(Intercept)": np.ones(len(rows)), "hours": hours, "distance": rows["distance"]}
    for term in set(got) - set(columns):
        name, level = term.split("_")
        columns[term] = (rows[name] == int(level[1:])).astype(float)
    x = np.column_stack([columns[t] for t in got]).astype(float)
    assert np.linalg.matrix_rank(x) == x.shape[1]
    y, beta = (rows["dep_delay"] > 15).to_numpy(float), np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    assert np.allclose(list(got.values()), beta, atol=0.02)


def test_formula_features_encode_each_flight(spark, sf001):
    rows = flights.flight_formula_features(spark, sf001).collect()
    delays = {r["flight_id"]: r["delayed"] for r in flights.flight_delay_flags(spark, sf001).collect()}
    levels = {"month": {}, "day": {}}
    for r in rows:
        vector = r["features"].toArray()
        assert len(vector) == 43 and r["label"] == delays[r["flight_id"]]
        assert list(vector[41:]) == [r["hours"], r["distance"]]
        levels["month"].setdefault(r["month"], set()).add(tuple(vector[:11]))
        levels["day"].setdefault(r["day"], set()).add(tuple(vector[11:41]))
    for of_column in levels.values():
        codes = [code for found in of_column.values() for code in found]
        assert len(codes) == len(set(codes)) == len(of_column)
        assert sorted(map(sum, codes)) == [0.0] + [1.0] * (len(codes) - 1)  # one level is the baseline


def test_function_on_partitions_sees_every_flight_once(spark, sf001):
    df = pq.read_table(os.path.join(sf001, "flight_departures.parquet")).to_pandas().drop_duplicates()
    parts = flights.partition_function_apply(spark, sf001).toPandas()
    assert parts["rows"].sum() == len(df)
    assert parts["delayed"].sum() == (df["dep_delay"] > 15).sum()
    assert parts["distance"].sum() == pytest.approx(df["distance"].sum())


def test_flights_the_model_cannot_encode_are_set_aside(spark):
    # Made up for the test: two training flights, then one sound and three unusable testing flights.
    rows = spark.createDataFrame(
        [(1, 1, 1, 800.0, 9.0, "training"), (2, 2, 1, 900.0, 9.0, "training"), (3, 2, 1, 900.0, 9.0, "testing"),
         (4, 3, 1, 900.0, 9.0, "testing"), (5, 1, 2, 900.0, 9.0, "testing"), (6, None, 1, 900.0, 9.0, "testing")],
        "flight_id long, month int, day int, sched_dep_time double, distance double, split string")
    good, bad = scorable_flights(rows)
    assert sorted(r["flight_id"] for r in good.collect()) == [1, 2, 3]
    assert {r["flight_id"]: r["reason"] for r in bad.collect()} == {
        4: "month_not_in_training", 5: "day_not_in_training", 6: "missing_feature"}


def test_exact_auc_matches_rank_statistic(spark, sf001):
    scored = reviews.review_sentiment_classifier(spark, sf001).toPandas()
    pos = scored[scored["label"] == 1.0]["P1"].to_numpy()
    neg = scored[scored["label"] == 0.0]["P1"].to_numpy()
    wins = sum(((p > neg).sum() + 0.5 * (p == neg).sum()) for p in pos)
    got = reviews.review_test_auc(spark, sf001).first()
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-9)
    assert got["positives"] == len(pos)


def test_calibration_counts_every_test_review(spark, sf001):
    table = reviews.review_score_calibration(spark, sf001).collect()
    assert sum(r["n"] for r in table) == reviews.review_sentiment_classifier(spark, sf001).count()
    assert [r["band"] for r in sorted(table, key=lambda r: r["band"])] == list(range(1, len(table) + 1))


def test_grid_has_one_best_point(spark, sf001):
    grid = reviews.review_grid_tuning(spark, sf001).collect()
    assert len(grid) == 11 and sum(r["is_best"] for r in grid) == 1
    best = max(grid, key=lambda r: (r["validation_auc"], -r["reg_param"]))
    assert best["is_best"]
    assert all(0.0 <= r["validation_auc"] <= 1.0 for r in grid)


def test_best_model_is_the_winner_of_the_grid(spark, sf001):
    best = reviews.review_best_model(spark, sf001).first()
    winner = next(r for r in reviews.review_grid_tuning(spark, sf001).collect() if r["is_best"])
    assert best["reg_param"] == winner["reg_param"]
    assert best["validation_auc"] == pytest.approx(winner["validation_auc"], abs=1e-6)
    assert best["test_rows"] == reviews.train_test(spark, sf001)[1].count()
    assert 0.5 < best["test_auc"] <= 1.0


def test_model_terms_are_ranked_from_both_ends(spark, sf001):
    terms = reviews.review_model_terms(spark, sf001).toPandas()
    n = len(terms)
    assert terms["term"].is_unique and sorted(terms["rank_pos"]) == sorted(terms["rank_neg"]) == list(range(1, n + 1))
    assert terms.sort_values("rank_pos")["coefficient"].is_monotonic_decreasing
    assert terms.sort_values("rank_neg")["coefficient"].is_monotonic_increasing
    # The strongest terms of either end occur in more training reviews of their own label.
    train, _ = reviews.train_test(spark, sf001)
    held = train.select("label", F.explode(F.array_distinct(F.split(F.lower("review"), r"\s"))).alias("term"))
    shares = held.groupBy("term").agg(F.avg("label").alias("share")).toPandas().set_index("term")["share"]
    top = terms.nsmallest(20, "rank_pos")["term"], terms.nsmallest(20, "rank_neg")["term"]
    assert shares[top[0]].mean() > shares[top[1]].mean()


def test_approximate_deciles_stay_within_rank_bound(spark, sf001):
    flags = flights.flight_delay_flags(spark, sf001).toPandas()["dep_delay"].to_numpy()
    n = len(flags)
    for r in flights.flight_delay_deciles_approx(spark, sf001).collect():
        at_or_below = (flags <= r["value"]).sum()
        below = (flags < r["value"]).sum()
        assert below - 0.01 * n <= r["p"] * n <= at_or_below + 0.01 * n


def test_approximate_distinct_baskets(spark, sf001):
    from tests.rules_reference import baskets_from_lines

    till = baskets_from_lines(os.path.join(sf001, "basket_lines.parquet"))
    exact: dict[str, int] = {}
    for items in till.values():
        for it in items:
            exact[it] = exact.get(it, 0) + 1
    got = {r["item"]: r["baskets_est"] for r in baskets.item_distinct_baskets_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 50 if v < 1000 else 0)
