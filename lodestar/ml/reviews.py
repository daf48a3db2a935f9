"""Review sentiment: cleaning, TF-IDF features, logistic regression and tuning.

Cleaning keeps rows labelled exactly 'pos' or 'neg', deletes every character above
U+007F and codes the label 1.0 / 0.0. Tokens are the lower-cased review split at each
white-space character (``Tokenizer``). Vocabulary, IDF and the model are all fitted on
training reviews only. The term tables (vocabulary, counts, weights) are computed with
DataFrame aggregations over exploded tokens, so they stay distributed and can be
compared by term rather than by vector index.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.recode import recode_binary
from lodestar.functions.text import strip_non_ascii, whitespace_tokens

VOCAB_SIZE = 262_144
# Characters of review text whose tokens one task counts.
PART_CHARS = 4_000_000
GRID = [round(i / 10, 1) for i in range(11)]


def clean_reviews(raw: DataFrame) -> DataFrame:
    """row_id, type, review (ASCII only) and label 1.0/0.0 for rows labelled pos or neg."""
    return raw.where(F.col("label").isin("pos", "neg")).select(
        "row_id", "type", strip_non_ascii("review").alias("review"),
        recode_binary("label", "pos", "neg").alias("label"),
    )


def split_by_type(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    return clean.where(F.col("type") == "train"), clean.where(F.col("type") == "test")


def with_tokens(clean: DataFrame) -> DataFrame:
    return clean.withColumn("tokens", whitespace_tokens("review"))


def text_pipeline(reg_param: float = 0.0, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        Tokenizer(inputCol="review", outputCol="tokens"),
        CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=VOCAB_SIZE),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                           maxIter=max_iter),
    ])


def probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with P1 (probability of pos) and prediction."""
    p1 = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(*rows.columns, p1.alias("P1"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """row_id, label, P1 (probability of pos) and prediction."""
    return probability(model, rows).select("row_id", "label", "P1", "prediction")


def in_even_parts(clean: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """The reviews dealt by row_id into parts of about ``part_chars`` characters, however many there are."""
    chars = clean.agg(F.sum(F.length("review"))).first()[0] or 0
    return clean.repartition(max(clean.sparkSession.sparkContext.defaultParallelism, math.ceil(chars / part_chars)), "row_id")


def token_counts(clean: DataFrame) -> DataFrame:
    """(row_id, type, term, count): occurrences of each token in each review.

    The parts of ``in_even_parts`` are kept for the counting, so a task's table of counts is
    as small for many reviews as for few, and tokens are never shuffled.
    """
    tokenized = with_tokens(in_even_parts(clean))
    return tokenized.select("row_id", "type", F.explode("tokens").alias("term")).groupBy("row_id", "type", "term").agg(
        F.count(F.lit(1)).alias("count")
    )


def vocabulary(train_counts: DataFrame, n_docs: int, size: int = VOCAB_SIZE) -> DataFrame:
    """term, doc_freq, term_count, idf = ln((D + 1) / (doc_freq + 1)) over training counts.

    At most ``size`` terms are kept, those with the largest term_count.
    """
    terms = train_counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("term_count")
    )
    terms = terms.orderBy(F.desc("term_count"), F.asc("term")).limit(size)
    return terms.select(
        "term", "doc_freq", "term_count",
        F.log((F.lit(float(n_docs)) + 1) / (F.col("doc_freq") + 1)).alias("idf"),
    )


def model_terms(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """term and coefficient for every vocabulary term, strongest positive first, then
    strongest negative, with a rank from each end."""
    vocab = model.stages[1].vocabulary
    coefs = model.stages[-1].coefficients.toArray().tolist()
    df = spark.createDataFrame(list(zip(vocab, map(float, coefs))), "term string, coefficient double")
    return df.select("term", "coefficient", F.abs("coefficient").alias("strength"))
