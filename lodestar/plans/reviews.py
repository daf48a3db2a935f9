"""Review sentiment jobs: cleaning, tokens, term tables, the TF-IDF model and tuning.

The vocabulary, IDF weights and model are fitted on training reviews only; test
reviews are only scored. Term tables are DataFrame aggregations over exploded tokens,
joined to the vocabulary on the term, so they stay distributed and are keyed by term
rather than by vector slot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, Tokenizer
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.ml import reviews as RV
from lodestar.ml.evaluation import auc_table, calibration_table
from lodestar.ml.persistence import load_fitted, save_pipeline
from lodestar.operators.phrases import phrases
from lodestar.operators.positions import number_rows
from lodestar.operators.tables import keyed_split_label
from lodestar.session import is_written, materialize, work_folder
from lodestar.sources.csv import read_review_export
from lodestar.sources.tables import read_table
from lodestar.streaming.scoring import score_unlabelled

TUNING_SEED = 2024
TUNING_PARALLELISM = 4


def raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_reviews")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return RV.clean_reviews(raw_reviews(spark, folder))


def clean_review_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a review CSV export (header, quoted multi-line text, ISO-8859-1), clean it and
    write the train and test tables; returns the cleaned rows.

    Reading as ISO-8859-1 maps every byte to one character, and every byte of a
    multi-byte character is above 0x7F, so deleting non-ASCII characters gives the same
    text whether the file was written in Latin-1 or in UTF-8.
    """
    clean = RV.clean_reviews(read_review_export(spark, path))
    root = work_folder(spark, "reviews_clean")
    clean.write.mode("overwrite").partitionBy("type").parquet(root)
    return spark.read.parquet(root).select("row_id", "type", "review", "label")


def review_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reviews(spark, folder).where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews")
    )


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    tok = RV.with_tokens(cleaned(spark, folder))
    return tok.select("row_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def review_length_by_label(spark: SparkSession, folder: str) -> DataFrame:
    tok = RV.with_tokens(cleaned(spark, folder))
    return tok.groupBy("type", "label").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.size("tokens")).alias("mean_tokens"),
        F.avg(F.length("review")).alias("mean_chars"),
    )


def review_cross_split_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Texts in both splits, grouped by two digests of the text.

    Grouping by fixed-size digests (MD5 and SHA-256 together) instead of the text
    itself keeps shuffle rows small however long a review is.
    """
    clean = cleaned(spark, folder)
    keyed = clean.select(
        F.md5(F.col("review")).alias("review_md5"), F.sha2(F.col("review"), 256).alias("_sha"), "type"
    )
    grouped = keyed.groupBy("review_md5", "_sha").agg(
        F.count(F.when(F.col("type") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("type") == "test", 1)).alias("test_rows"),
    )
    return grouped.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0)).select(
        "review_md5", "train_rows", "test_rows"
    )


# ---- term tables -----------------------------------------------------------------------

def _term_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(counts of every token of each cleaned review, training vocabulary).

    Reviews are tokenized once: the counts are written with the split of their review, and
    the vocabulary is taken from the training part of that table. It has at most ``RV.VOCAB_SIZE``
    terms, so it is sent to the counts: sorted by term, all counts of a common one would meet in one task.
    """
    clean = cleaned(spark, folder)
    counts = materialize(spark, RV.token_counts(clean), "review_token_counts")
    n_train = clean.where(F.col("type") == "train").count()
    vocab = RV.vocabulary(counts.where(F.col("type") == "train"), n_train)
    return counts, F.broadcast(materialize(spark, vocab, "review_vocabulary"))


def review_phrases(spark: SparkSession, folder: str, least: int = 5) -> DataFrame:
    """Neighbouring words of the training reviews that stand together ``least`` times or more, and more
    often than by chance."""
    train = RV.with_tokens(cleaned(spark, folder).where(F.col("type") == "train"))
    words = train.select("row_id", F.filter("tokens", lambda t: t != "").alias("words"))
    return phrases(words, "row_id", "words", least).withColumnRenamed("texts", "reviews")


def review_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the training reviews; test reviews are not tokenized for it."""
    train = cleaned(spark, folder).where(F.col("type") == "train")
    return materialize(spark, RV.vocabulary(RV.token_counts(train), train.count()), "review_vocabulary")


def review_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts, vocab = _term_tables(spark, folder)
    return counts.join(vocab.select("term"), "term", "left_semi").select(
        "row_id", "term", F.col("count").cast("bigint").alias("count")
    )


def review_tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    counts, vocab = _term_tables(spark, folder)
    joined = counts.join(vocab.select("term", "idf"), "term")
    return joined.select("row_id", "term", (F.col("count") * F.col("idf")).alias("weight"))


# ---- the sentiment model ---------------------------------------------------------------

def train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned training and test reviews, spread evenly and written once: fitting passes over them many times."""
    return RV.split_by_type(materialize(spark, cleaned(spark, folder).repartition("row_id"), "cleaned_reviews"))


def saved_model(spark: SparkSession, folder: str, root: str, train: DataFrame | None = None) -> PipelineModel:
    """The untuned TF-IDF logistic model under ``root``, loaded in a new session. If there is none yet, it
    is fitted on all training reviews that the folder holds now and saved there."""
    path = f"{root}/model"
    if not is_written(spark, f"{path}/metadata"):
        save_pipeline(RV.text_pipeline().fit(train_test(spark, folder)[0] if train is None else train), path)
    return load_fitted(spark.newSession(), path)


def review_sentiment_classifier(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Test reviews scored by the sentiment model.

    ``root`` (by default a new folder) then holds the model, the scores and, in ``test_auc``, their AUC."""
    root = root or work_folder(spark, "sentiment_model")
    train, test = train_test(spark, folder)
    RV.score(saved_model(spark, folder, root, train), test).write.mode("overwrite").parquet(f"{root}/test_scores")
    scored = spark.read.parquet(f"{root}/test_scores")
    auc_table(spark, scored, "P1", "label", ("test_rows", "positives")).write.mode("overwrite").parquet(f"{root}/test_auc")
    return scored


def review_test_auc(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "sentiment_model")
    review_sentiment_classifier(spark, folder, root)
    return spark.read.parquet(f"{root}/test_auc")


def unlabelled_review_scores(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Unlabelled reviews scored as they arrive with the saved sentiment model.

    ``root`` holds the model, the scores and the list of files read. A later call with the same
    ``root``, in any process, loads the model as it is and scores only reviews in new files."""
    root = root or work_folder(spark, "unlabelled_reviews")
    model = saved_model(spark, folder, root)
    return score_unlabelled(spark, folder, model, f"{root}/scores", f"{root}/checkpoint", file_pattern="movie_reviews*.parquet")


def review_label_audit(spark: SparkSession, folder: str, parts: int = 5, reg_param: float = 0.5) -> DataFrame:
    """Labelled reviews ranked by how much a model that never saw their text doubts the label.

    Each part of the reviews is scored by a model fitted on the others, vocabulary and idf included.
    Equal texts, whatever their case, share a part."""
    part = F.pmod(F.xxhash64(F.lower("review"), F.lit(TUNING_SEED)), F.lit(parts))
    rows = materialize(spark, cleaned(spark, folder).withColumn("part", part).repartition("row_id"), "audited_reviews")

    def score_part(k: int) -> DataFrame:
        model = RV.text_pipeline(reg_param=reg_param).fit(rows.where(F.col("part") != k))
        return materialize(spark, RV.score(model, rows.where(F.col("part") == k)), "audited_scores")

    with ThreadPoolExecutor(max_workers=TUNING_PARALLELISM) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(score_part, range(parts)))
    doubt = F.when(F.col("label") == 1.0, 1 - F.col("P1")).otherwise(F.col("P1"))
    return number_rows(scored.select("row_id", "label", "P1", doubt.alias("doubt")), F.desc("doubt"), "row_id", name="rank")


def review_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return calibration_table(review_sentiment_classifier(spark, folder), "P1", "label")


def review_model_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Every vocabulary term with its coefficient, numbered from the positive end
    (rank_pos 1 is the strongest positive term) and from the negative end (rank_neg).

    The two numberings are one global ordering each over at most the vocabulary size
    (262,144 terms), the bound of the fitted model itself.
    """
    terms = RV.model_terms(spark, saved_model(spark, folder, work_folder(spark, "sentiment_model")))
    pos = Window.orderBy(F.desc("coefficient"), F.asc("term"))
    neg = Window.orderBy(F.asc("coefficient"), F.asc("term"))
    return terms.select(
        "term", "coefficient", F.row_number().over(pos).cast("int").alias("rank_pos"),
        F.row_number().over(neg).cast("int").alias("rank_neg"),
    )


def tune(spark: SparkSession, train: DataFrame, seed: int = TUNING_SEED, parallelism: int = TUNING_PARALLELISM,
         grid: list[float] | None = None) -> tuple[list[tuple[float, float]], float]:
    """Validation AUC of each ridge penalty, and the best penalty.

    Training reviews are split once by a keyed hash of row_id (75% fit, 25% validation).
    Tokenizer, vocabulary and IDF do not depend on the penalty, so they are fitted once
    on the fit part and their features written once; only the logistic stage is fitted
    per grid point, in ``parallelism`` threads that submit Spark jobs side by side.
    """
    values = grid or RV.GRID
    side = keyed_split_label("row_id", {"fit": 0.75, "validation": 0.25}, seed)
    parts = train.withColumn("part", side)
    features = Pipeline(stages=[
        Tokenizer(inputCol="review", outputCol="tokens"),
        CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=RV.VOCAB_SIZE),
        IDF(inputCol="tf", outputCol="features"),
    ]).fit(parts.where(F.col("part") == "fit"))
    feats = materialize(spark, features.transform(parts).select("row_id", "part", "features", "label"),
                        "review_tuning_features")
    fit_part = feats.where(F.col("part") == "fit")
    val_part = feats.where(F.col("part") == "validation")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)

    def run(reg: float) -> tuple[float, float]:
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                                maxIter=100)
        return reg, float(evaluator.evaluate(lr.fit(fit_part).transform(val_part)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, values))
    best = max(results, key=lambda r: (r[1], -r[0]))[0]
    return results, best


def tuned_model(spark: SparkSession, folder: str, root: str | None = None) -> tuple[list[tuple[float, float]], float, str]:
    """Tune the penalty, refit the winner on all training reviews and save it.

    Returns the validation AUC per grid point, the winning penalty and the folder of the
    refitted model.
    """
    train, _ = train_test(spark, folder)
    results, best = tune(spark, train)
    path = f"{root or work_folder(spark, 'review_tuned_model')}/model"
    return results, best, save_pipeline(RV.text_pipeline(reg_param=best).fit(train), path)


def review_grid_tuning(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Validation AUC per ridge penalty; ``is_best`` marks the winner, which is refitted on all
    training reviews and saved."""
    results, best, _ = tuned_model(spark, folder, root)
    rows = [(reg, auc, reg == best) for reg, auc in results]
    return spark.createDataFrame(rows, "reg_param double, validation_auc double, is_best boolean")


def review_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The refitted best model scored on the test reviews, with its validation and test AUC."""
    results, best, path = tuned_model(spark, folder)
    _, test = train_test(spark, folder)
    scored = RV.score(PipelineModel.load(path), test)
    auc = auc_table(spark, scored, "P1", "label", ("test_rows", "positives")).first()
    val = dict(results)[best]
    return spark.createDataFrame([(best, val, auc["auc"], auc["test_rows"])],
                                 "reg_param double, validation_auc double, test_auc double, test_rows bigint")


# ---- reference SQL (DuckDB, input tables registered as views under their names) --------

# Cleaned reviews: labels exactly 'pos' or 'neg', characters above U+007F deleted.
_CLEAN = r"""
clean AS (
    SELECT row_id, type, regexp_replace(review, '[^\x00-\x7F]', '', 'g') AS review,
           CASE WHEN label = 'pos' THEN 1.0 ELSE 0.0 END AS label
    FROM movie_reviews WHERE label IN ('pos', 'neg')
)
"""

# Tokens as a Java-style split at each white-space character: trailing empty tokens are
# dropped, a text of white space only gives none.
_TOKENS = _CLEAN + r""",
tokens AS (
    SELECT row_id, type, label, review,
           CASE WHEN lower(review) <> '' AND regexp_replace(lower(review), '\s+$', '') = ''
                THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(lower(review), '\s+$', ''), '\s') END AS tokens
    FROM clean
)
"""

REVIEW_LABEL_COUNTS_SQL = """
SELECT label, count(*)::BIGINT AS reviews FROM movie_reviews WHERE label IS NOT NULL GROUP BY label
"""

REVIEW_CSV_CLEANING_SQL = "WITH " + _CLEAN + "SELECT row_id, type, review, label FROM clean\n"

REVIEW_TOKENS_SQL = "WITH " + _TOKENS + "SELECT row_id, tokens, len(tokens)::INT AS n_tokens FROM tokens\n"

REVIEW_LENGTH_BY_LABEL_SQL = "WITH " + _TOKENS + """
SELECT type, label, count(*)::BIGINT AS reviews, avg(len(tokens)) AS mean_tokens,
       avg(length(review)) AS mean_chars
FROM tokens GROUP BY type, label
"""

REVIEW_CROSS_SPLIT_DUPLICATES_SQL = "WITH " + _CLEAN + """
SELECT md5(review) AS review_md5,
       count(*) FILTER (WHERE type = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE type = 'test')::BIGINT AS test_rows
FROM clean GROUP BY review
HAVING count(*) FILTER (WHERE type = 'train') > 0 AND count(*) FILTER (WHERE type = 'test') > 0
"""

_TERMS = "WITH " + _TOKENS + """,
counts AS (
    SELECT row_id, type, term, count(*) AS c
    FROM (SELECT row_id, type, unnest(tokens) AS term FROM tokens) GROUP BY row_id, type, term
),
vocab AS (
    SELECT term, count(*)::BIGINT AS doc_freq, sum(c)::BIGINT AS term_count,
           ln(((SELECT count(*) FROM clean WHERE type = 'train') + 1) / (count(*) + 1)) AS idf
    FROM counts WHERE type = 'train' GROUP BY term
)
"""

REVIEW_VOCABULARY_SQL = _TERMS + "SELECT term, doc_freq, term_count, idf FROM vocab\n"

REVIEW_TERM_COUNTS_SQL = _TERMS + """
SELECT row_id, term, c::BIGINT AS count FROM counts WHERE term IN (SELECT term FROM vocab)
"""

REVIEW_TFIDF_WEIGHTS_SQL = _TERMS + """
SELECT row_id, counts.term, c * idf AS weight FROM counts JOIN vocab ON counts.term = vocab.term
"""

REVIEW_PHRASES_SQL = "WITH " + _TOKENS + """,
words AS (SELECT row_id, list_filter(tokens, lambda t: t <> '') AS w FROM tokens WHERE type = 'train'),
pairs AS (SELECT row_id, unnest(w[:-2]) AS "first", unnest(w[2:]) AS "second" FROM words WHERE len(w) > 1),
begins AS (SELECT "first", count(*) AS n FROM pairs GROUP BY "first"),
ends AS (SELECT "second", count(*) AS n FROM pairs GROUP BY "second"),
held AS (SELECT "first", "second", count(*) AS pairs, count(DISTINCT row_id) AS reviews FROM pairs GROUP BY "first", "second")
SELECT h."first", h."second", pairs::BIGINT AS pairs, reviews::BIGINT AS reviews,
       pairs * (SELECT count(*) FROM pairs) / (b.n * e.n) AS lift
FROM held h JOIN begins b ON b."first" = h."first" JOIN ends e ON e."second" = h."second"
WHERE pairs >= 5 AND pairs * (SELECT count(*) FROM pairs) > b.n * e.n
"""
