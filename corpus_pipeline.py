"""Prepares a document table for language-model training, in five stages.

Each stage takes the documents that the one before it kept, decides about all of them and
returns a table that is written before the next stage reads it, so that a lost executor only
costs work of the current stage. All but the last return the columns of the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import bpe, decontaminate, language, near_copies, secret_scan
from lodestar.llm.columns import documents
from lodestar.operators.tables import unused_name
from lodestar.session import materialize
from lodestar.sources.tables import read_table


def keep_where(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str, *added: str) -> DataFrame:
    """The documents for which a condition holds on the columns ``added`` by an operator. Columns of
    the documents that share a name with these are put aside for the time being."""
    aside = {c: unused_name(docs, c) for c in docs.columns if c.lower() in added}
    found = operator(docs.withColumnsRenamed(aside)).where(condition)
    return found.select([F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: without letters, or scored below the floor.
    The model learns from the labelled documents of the stage's input."""
    model = language.learn_languages(docs)
    return keep_where(docs, lambda d: language.identify(d, model), "accepted", "lang_pred", "score", "accepted")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    classes = near_copies.near_copy_classes(docs)
    return docs.join(classes.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, a few edits included."""
    benchmark = read_table(spark, folder, "benchmark")
    return keep_where(docs, lambda d: decontaminate.match_items(d, benchmark), "size(items) = 0", "items", "_more")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by their kind; every document stays."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks()).drop("text")
    return encoded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
