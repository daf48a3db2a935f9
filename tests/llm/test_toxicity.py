"""Toxicity scoring: the composed grammar against a plain reading, and accuracy on held-out documents.
The insults are there to test that they are found."""

import os
import random

from pyspark.sql import functions as F

from lodestar.llm import toxicity
from tests.conftest import data_root


def plain_pattern(tags):
    """What a clause amounts to, said without machines."""
    harms = [(t, any(x == "negation" for x in tags[max(0, i - toxicity.DENIAL_REACH) : i])) for i, t in enumerate(tags) if t in ("insult", "threat")]
    if not harms:
        return "end"
    kind = "insult" if any(t == "insult" for t, _ in harms) else "threat"
    return kind, all(d for _, d in harms), "target" in tags, "report" in tags


def test_composed_grammar_equals_a_plain_reading():
    rng, machine = random.Random(1), toxicity.grammar()
    state = machine.start
    for _ in range(5000):
        tags = [rng.choice(toxicity.TAGS[:-1]) for _ in range(rng.randint(0, 9))]
        for tag in tags:
            state, _ = machine.moves[state, tag]
        state, out = machine.moves[state, "end"]
        assert out == plain_pattern(tags)


def test_a_quoted_or_denied_insult_weighs_less():
    weigh = lambda text: sum(toxicity.Lexicon({}).read(text)[1].values())
    assert weigh("you are an idiot") > weigh("an idiot") > weigh("he said idiot") > weigh("she said not an idiot") > weigh("a fine day") == 0


def test_held_out_documents_in_each_language(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = toxicity.toxicity_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = scores.where("held_out").join(labels, "doc_id").join(langs.where("lang is not null"), "doc_id").groupBy("lang", "toxic").agg(
        F.avg("predicted").alias("share"), F.count("*").alias("n")).collect()
    shares = {(r["lang"], r["toxic"]): r["share"] for r in found if r["n"] >= 10}
    assert len(shares) == 8
    for (lang, toxic), share in shares.items():
        assert share >= 0.75 if toxic else share <= 0.02, (lang, toxic, share)


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "You are an idiot and a pathetic loser."), (2, "A fine day."), (3, None), (4, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.learn_weights(docs, labels)).collect()}
    assert scores[1] > 0.7 and max(scores[2], scores[3], scores[4]) < 0.1
