"""The corpus pipeline on documents with columns that operators use themselves, and short test items.
The credential is made up for the test."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from lodestar.llm import decontaminate
from tests.conftest import data_root


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    secret = "Look: password = hunter2hunter2 and nothing else."
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {"score": F.lit("own score"), "items": F.lit("own items"), "_text": F.lit("own text"), "accepted": F.lit("own word")})
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 50 == 7, F.concat("text", F.lit(" " + secret))).otherwise(F.col("text")))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, corpus_pipeline.materialize(spark, stage(spark, left, folder), "stage")
        assert left.columns == docs.columns, name
        assert left.join(before, "doc_id", "left_anti").count() == 0
        assert left.count() >= 0.6 * before.count(), name
    own = left.select("score", "items", "_text", "accepted").distinct().collect()
    assert [tuple(r) for r in own] == [("own score", "own items", "own text", "own word")]
    assert left.where(F.col("text").contains("hunter2hunter2")).count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, folder)
    assert tokens.count() == left.count() and tokens.where("n_tokens > 0").count() > 0


def test_near_copies_are_dropped_when_other_documents_share_their_passage(spark):
    """Documents 20 and 21 are near copies; what they share word for word is also in all others."""
    passage = [f"common{i}" for i in range(60)]
    rest = [[f"text{text}word{i}" for i in range(40)] for text in range(42)]
    rest[21] = list(rest[20])
    rest[21][::4] = [f"other{i}" for i in range(10)]
    docs = spark.createDataFrame([(i, " ".join(passage + words)) for i, words in enumerate(rest)], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()} == set(range(42)) - {21}


def test_short_items_must_stand_alone(spark):
    items = spark.createDataFrame([(1, "Who is it?"), (2, "yes"), (3, "a b c")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So WHO is\tit? Me."), (2, "Who is itt? yes"), (3, "xa b c"), (4, "xa b c, a b c"), (5, "a b cé")], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(i) for i in r["items"]] for r in decontaminate.match_items(docs, items).collect()}
    assert found == {1: [(1, 0, 13)], 2: [], 3: [], 4: [(3, 0, 13)], 5: []}
