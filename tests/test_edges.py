"""Edge cases on small tables built in the test (all rows here are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from lodestar.functions import item_key, prefix_category, right_closed_band, strip_non_ascii, whitespace_tokens
from lodestar.functions.items import normalize_products
from lodestar.ml.persistence import load_fitted, save_pipeline
from lodestar.ml.flights import delay_pipeline, in_bounded_parts
from lodestar.ml.reviews import in_even_parts, token_counts
from lodestar.operators import baskets as B
from lodestar.operators import mining as M
from lodestar.operators import rules as R
from lodestar.operators.tables import keyed_split_label
from lodestar.plans import reviews, streams
from lodestar.session import checkpoint_root
from lodestar.sources.csv import read_review_export
from pyspark.sql import functions as F

from lodestar.streaming import lines as L
from lodestar.streaming import upsert as U

LINES = "trx_id long, line_no int, item string, scanned_at timestamp, ingested_at timestamp"


def local_checkpoints(spark):
    return checkpoint_root(spark).removeprefix("file:")


def lines_frame(spark, rows):
    t = dt.datetime(2026, 1, 5, 10, 0)
    full = [(b, n, item, t + dt.timedelta(minutes=n), t + dt.timedelta(days=d)) for b, n, item, d in rows]
    return spark.createDataFrame(full, LINES)


def test_item_key_spellings(spark):
    df = spark.createDataFrame(
        [(" Semi  Skimmed MILK ",), ("semi skimmed milk",), ("",), ("   ",), (None,), ("Crème\tFraîche",)], "item string"
    )
    keys = [r[0] for r in df.select(item_key("item")).collect()]
    assert keys == ["semi skimmed milk", "semi skimmed milk", None, None, None, "crème fraîche"]


def test_product_parameters_are_spelled_like_items(spark):
    names = [" Semi  Skimmed MILK ", "a\u00a0b", "c\u2003 d", "e\x0b\tf", "\u00a0"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "item string").select(item_key("item")).collect()]
    assert normalize_products(names) == keys


def test_baskets_keep_empty_receipts_and_collapse_repeats(spark):
    df = lines_frame(spark, [(1, 1, "Bread", 0), (1, 2, "bread ", 0), (1, 2, "bread ", 0), (1, 3, "Milk", 0),
                             (2, 1, None, 0), (2, 2, " ", 0)])
    got = {r["trx_id"]: list(r["items"]) for r in B.build_baskets(df).collect()}
    assert got == {1: ["bread", "milk"], 2: []}


def test_rules_count_empty_baskets_in_n(spark):
    df = lines_frame(spark, [(1, 1, "a", 0), (1, 2, "b", 0), (2, 1, "a", 0), (3, 1, None, 0)])
    baskets = B.build_baskets(df)
    n = B.count_baskets(baskets)
    assert n == 3
    rules = {(tuple(r["antecedent"]), r["consequent"][0]): r for r in M.mine_rules(baskets, 0.3, 0.1, n).collect()}
    assert rules[(("a",), "b")]["confidence"] == pytest.approx(0.5)
    assert rules[(("b",), "a")]["lift"] == pytest.approx(1.0 * 3 / 2)
    assert rules[(("a",), "b")]["support"] == pytest.approx(1 / 3)


def test_thresholds_are_checked(spark):
    with pytest.raises(ValueError):
        M.check_fraction("support", 1.5)
    with pytest.raises(ValueError):
        M.check_fraction("confidence", -0.1)
    with pytest.raises(ValueError):
        M.check_fraction("support", 0.0)


def test_containment_with_empty_antecedent(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, [])], "id long, items array<string>")
    rules = spark.createDataFrame(
        [([], ["a"], 1.0), (["a"], ["b"], 2.0), (["a", "c"], ["b"], 3.0)],
        "antecedent array<string>, consequent array<string>, lift double",
    )
    got = {(r["id"], tuple(r["antecedent"]), r["held"]) for r in R.containment_matches(baskets, rules, "id").collect()}
    assert got == {(1, (), True), (1, ("a",), True), (2, (), False)}
    preds = {r["id"]: list(r["prediction"]) for r in R.predict_baskets(baskets, rules, "id").collect()}
    assert preds == {1: [], 2: ["a"]}


def test_tokens_follow_whitespace_split(spark):
    df = spark.createDataFrame([(" A  b,\tC\n\n",), ("",), ("  ",), ("x",)], "t string")
    got = [list(r[0]) for r in df.select(whitespace_tokens("t")).collect()]
    assert got == [["", "a", "", "b,", "c"], [""], [], ["x"]]


def test_text_and_category_helpers(spark):
    df = spark.createDataFrame([("café", 6.0), ("plain", None)], "t string, c double")
    rows = df.select(strip_non_ascii("t"), prefix_category("c", "c")).collect()
    assert [tuple(r) for r in rows] == [("caf", "c6"), ("plain", None)]


def test_right_closed_bands(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.5, 1.0, 1.5, 2.0, 2.5, None]], "v double")
    got = [r[0] for r in df.select(right_closed_band("v", [0.0, 1.0, 1.0, 2.0])).collect()]
    assert got == [None, 1, 1, 2, 2, None, None]
    low = [r[0] for r in df.select(right_closed_band("v", [0.0, 1.0, 2.0], include_lowest=True)).collect()]
    assert low[0] == 1


def test_keyed_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 5000).withColumn("side", keyed_split_label("id", {"a": 0.8, "b": 0.2}, 7))
    counts = {r["side"]: r["count"] for r in df.groupBy("side").count().collect()}
    assert sum(counts.values()) == 5000
    assert 0.77 < counts["a"] / 5000 < 0.83


def test_upsert_is_idempotent_and_batch_free(spark):
    rows = [(1, 1, "a", 0), (1, 2, "B", 3), (2, 1, "c", 1), (1, 2, "B", 3), (2, 2, None, 9), (3, 1, "d", 20)]
    df = lines_frame(spark, rows)
    root1, root2 = tempfile.mkdtemp(prefix="upsert-"), tempfile.mkdtemp(prefix="upsert-")
    one = sorted(map(tuple, U.merge_all(spark, df, root1, days=1).collect()))
    again = sorted(map(tuple, U.merge_all(spark, df, root1, days=1).collect()))
    wide = sorted(map(tuple, U.merge_all(spark, df, root2, days=30).collect()))
    assert one == again == wide
    by_id = {r[0]: r for r in one}
    assert list(by_id[1][1]) == ["a", "b"] and by_id[1][2] == 2
    assert list(by_id[2][1]) == ["c"] and by_id[2][2] == 2


def test_upsert_resumes_after_a_stop_between_stage_and_publish(spark):
    # Receipt 1 gets a late line two days after its first; receipt 4 has no item key.
    rows = [(1, 1, "a", 0), (2, 1, "b", 1), (1, 2, "c", 2), (4, 1, None, 2), (2, 2, "d", 3), (5, 1, "e", 3)]
    df = lines_frame(spark, rows)
    whole = sorted(map(tuple, U.merge_all(spark, df, tempfile.mkdtemp(prefix="upsert-"), days=1).collect()))
    root = tempfile.mkdtemp(prefix="upsert-")
    first = min(r["range"] for r in U.ranges_of(df, 1).collect())

    def batch(k):
        return U.batch_rows(U.ranges_of(df, 1).where(F.col("range") == first + k - 1))

    U.stage_batch(spark, batch(1), root, 1)
    U.publish_batch(spark, root, 1)
    U.stage_batch(spark, batch(2), root, 2)
    resumed = sorted(map(tuple, U.merge_all(spark, df, root, days=1).collect()))
    assert resumed == whole
    by_id = {r[0]: r for r in whole}
    assert list(by_id[1][1]) == ["a", "c"] and by_id[1][2] == 2
    assert list(by_id[4][1]) == [] and by_id[4][2] == 1
    assert len(whole) == 4


def test_upsert_merges_lines_that_arrive_within_a_merged_range(spark):
    early = [(1, 1, "a", 0), (2, 1, "b", 1)]
    late = [(1, 2, "c", 1), (3, 1, "d", 1), (2, 2, "e", 0), (4, 1, "f", 40)]
    root = tempfile.mkdtemp(prefix="upsert-")
    U.merge_all(spark, lines_frame(spark, early), root)
    grown = sorted(map(tuple, U.merge_all(spark, lines_frame(spark, early + late), root).collect()))
    whole = U.merge_all(spark, lines_frame(spark, early + late), tempfile.mkdtemp(prefix="upsert-"))
    assert grown == sorted(map(tuple, whole.collect())) and len(grown) == 4


def test_upsert_reads_the_log_once_for_all_ranges(spark, monkeypatch):
    # Copies of lines, a receipt without an id, an item that is missing and one that is blank.
    rows = [(1, 1, "a", 0), (1, 1, "a", 0), (None, 1, "b", 1), (1, 2, None, 2), (2, 1, " ", 2), (None, 2, "c", 40)]
    log = tempfile.mkdtemp(prefix="log-") + "/lines"
    lines_frame(spark, rows).write.parquet(log)
    stage, read = U.stage_batch, []
    monkeypatch.setattr(U, "stage_batch", lambda spark, batch, *rest: read.append(batch.inputFiles()) or stage(spark, batch, *rest))
    found = U.merge_all(spark, spark.read.parquet(log), tempfile.mkdtemp(prefix="upsert-"), days=1).collect()
    assert len(read) == 4 and not any(log in file for files in read for file in files)
    assert {r["trx_id"]: (r["items"], r["lines"]) for r in found} == {1: (["a"], 2), None: (["b", "c"], 2), 2: ([], 1)}


def test_line_store_keeps_lines_from_files_in_any_order(spark):
    root = tempfile.mkdtemp(prefix="store-")
    files = [[(1, 1, "a", 30), (2, 1, "b", 31)], [(3, 1, "c", 0), (1, 1, "a", 30)], [(4, 1, None, 12), (3, 1, "c", 0)]]
    for rows in files:
        lines_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/log")
        L.run_line_store(spark, f"{root}/log", f"{root}/store", f"{root}/checkpoint", files_per_trigger=1)
    stored = sorted((r["trx_id"], r["line_no"]) for r in L.read_store(spark, f"{root}/store").collect())
    assert stored == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_line_store_writes_few_files_for_a_day(spark):
    root, setting = tempfile.mkdtemp(prefix="store-"), "spark.sql.adaptive.coalescePartitions.enabled"
    lines_frame(spark, [(i, 1, "a", i % 3) for i in range(300)]).write.parquet(f"{root}/log")
    spark.conf.set(setting, "false")
    try:
        L.run_line_store(spark, f"{root}/log", f"{root}/store", f"{root}/checkpoint")
    finally:
        spark.conf.unset(setting)
    assert L.read_store(spark, f"{root}/store").count() == 300
    assert len(L.read_store(spark, f"{root}/store").inputFiles()) == 3


@pytest.fixture(scope="module")
def tables_in_folders(spark, tmp_path_factory):
    """A folder whose tables are folders of part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    lines_frame(spark, [(1, 1, "a", 0), (1, 2, "b", 0), (2, 1, "a", 1), (2, 1, "a", 1)]).repartition(2).write.parquet(f"{folder}/basket_lines.parquet")
    spark.range(3).write.parquet(f"{folder}/other.parquet")
    return folder


def test_item_counts_of_a_till_log_in_several_files(spark, tables_in_folders):
    assert sorted(map(tuple, streams.basket_item_counts_stream(spark, tables_in_folders).collect())) == [("a", 2, 2), ("b", 1, 1)]


def test_hourly_counts_of_a_till_log_in_several_files(spark, tables_in_folders):
    hours = streams.hourly_line_counts_stream(spark, tables_in_folders).select("lines", "baskets").collect()
    assert list(map(tuple, hours)) == [(3, 2)]


def test_csv_reader_handles_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="reviews-csv-")
    path = os.path.join(folder, "export.csv")
    # A made-up two-row export with a quoted comma, doubled quotes and a line break.
    text = 'row_id,type,review,label,file\n1,train,"Good, ""really""\nfun",pos,1_9.txt\n2,test,Bad,neg,2_1.txt\n'
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write(text)
    rows = read_review_export(spark, path).orderBy("row_id").collect()
    assert [r["review"] for r in rows] == ['Good, "really"\nfun', "Bad"]
    assert [r["label"] for r in rows] == ["pos", "neg"]


def test_unfitted_pipeline_is_refused_as_a_model(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    save_pipeline(delay_pipeline(), folder)
    with pytest.raises(TypeError):
        load_fitted(spark, folder)


def test_equal_baskets_are_mined_once(spark):
    rows = [(i, ["a", "b", "c", f"rare {i}"]) for i in range(40)] + [(100 + i, ["a", "c"]) for i in range(10)]
    before = set(os.listdir(local_checkpoints(spark)))
    found = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(spark.createDataFrame(rows, "trx_id long, items array<string>"), 0.5).collect()}
    assert found == {("a",): 50, ("b",): 40, ("c",): 50, ("a", "b"): 40, ("a", "c"): 50, ("b", "c"): 40, ("a", "b", "c"): 40}
    merged = next(d for d in set(os.listdir(local_checkpoints(spark))) - before if d.startswith("different_baskets"))
    assert spark.read.parquet(f"{local_checkpoints(spark)}/{merged}").count() == 2


def test_mining_joins_frequent_items_if_there_are_many(spark, monkeypatch):
    baskets = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["b", "c"]), (4, [])], "trx_id long, items array<string>")
    listed = sorted(map(str, M.frequent_itemsets(baskets, 0.5).collect()))
    monkeypatch.setattr(M, "MOST_LISTED", 1)
    assert sorted(map(str, M.frequent_itemsets(baskets, 0.5).collect())) == listed and len(listed) == 5


def test_parts_grow_in_number_and_not_in_size(spark):
    reviews = spark.range(200).select(F.col("id").alias("row_id"), F.lit("train").alias("type"), F.lit("so so good").alias("review"))
    assert in_even_parts(reviews, 20).rdd.getNumPartitions() == 100
    counted = token_counts(reviews)
    assert counted.count() == 400 and counted._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert in_bounded_parts(reviews, 10).rdd.getNumPartitions() == 20 and in_bounded_parts(reviews.coalesce(2), 100).rdd.getNumPartitions() == 2


def test_item_frequency_ties_go_to_smaller_key(spark):
    baskets = spark.createDataFrame([(1, ["b", "a"]), (2, ["a", "b"]), (3, ["c"])], "trx_id long, items array<string>")
    got = [(r["item"], r["rank"]) for r in B.item_frequency(baskets, 3, top=2).orderBy("rank").collect()]
    assert got == [("a", 1), ("b", 2)]


def test_term_weights_never_sort_all_counts_by_term(spark, tmp_path, capsys):
    """Sorted by term, the counts of a word that every review holds would meet in one task."""
    rows = [(1, "train", "good good film", "pos", "a"), (2, "train", "bad film", "neg", "b"), (3, "test", "good plot", "pos", "c")]
    spark.createDataFrame(rows, "row_id bigint, type string, review string, label string, file string").write.parquet(f"{tmp_path}/movie_reviews.parquet")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        for job in (reviews.review_tfidf_weights, reviews.review_term_counts):
            found = job(spark, str(tmp_path))
            assert sorted((r["row_id"], r["term"]) for r in found.collect()) == [(1, "film"), (1, "good"), (2, "bad"), (2, "film"), (3, "good")]
            found.explain()
            assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set(setting, before)
