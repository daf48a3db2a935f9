"""Scoring reviews as they arrive with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import strip_non_ascii
from lodestar.ml.reviews import probability
from lodestar.sources.tables import SCHEMAS


def score_unlabelled(spark: SparkSession, source: str, model: PipelineModel, scores: str, checkpoint: str,
                     file_pattern: str | None = None, files_per_trigger: int = 64) -> DataFrame:
    """Score every unlabelled review in the files of ``source`` not read before, then stop.

    ``file_pattern`` (a glob) picks the files, or the folders of files, that hold reviews. The
    files read so far are noted in ``checkpoint``. Each batch has a folder of its own under
    ``scores`` and replaces it if it is run again, so a run that stops at any moment is continued
    by the next one, in any process, without a review lost or scored twice. Returns all scores.
    """
    reader = spark.readStream.schema(SCHEMAS["movie_reviews"]).option("maxFilesPerTrigger", files_per_trigger)
    reviews = reader.parquet(f"{source}/{file_pattern}" if file_pattern else source)
    unlabelled = reviews.where(F.col("label") == "unsup").select("row_id", strip_non_ascii("review").alias("review"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        probability(model, batch).select("row_id", "P1", "prediction").write.mode("overwrite").parquet(f"{scores}/batch_id={batch_id}")

    unlabelled.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema("row_id bigint, P1 double, prediction double, batch_id bigint").parquet(scores).drop("batch_id")
