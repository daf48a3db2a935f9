"""A de-duplicated store of till lines, kept by a Structured Streaming query.

The till log is read as a file stream. Copies of a line are exact, so they share its
ingested_at. The store is partitioned by UTC ingestion day, and a batch is compared only with
the days it touches. No line is ever too late: files may arrive in any order.

Each micro-batch is written by ``foreachBatch`` into its own ``batch_id=<n>`` folder
with overwrite, so a batch replayed after a failure replaces its own output instead
of adding to it; offsets live in the checkpoint folder, so a stopped query resumes where
it left off. Counts are then plain aggregations over the store, which includes late lines
in their own scan hour whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.dates import utc_day
from lodestar.operators.baskets import keyed_lines
from lodestar.sources.tables import SCHEMAS

_STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["basket_lines"])

def run_line_store(spark: SparkSession, source: str, store: str, checkpoint: str,
                   files_per_trigger: int = 64, file_pattern: str | None = None) -> str:
    """Bring ``store`` up to date with every line in ``source``, then stop.

    ``source`` is a folder of till-log Parquet files; ``file_pattern`` (a glob) picks the
    till-log's files, or the folders of such files, when it also holds other tables. The query
    runs with the available-now trigger, so calling it again later processes only new
    files.
    """
    reader = spark.readStream.schema(SCHEMAS["basket_lines"]).option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(f"{source}/{file_pattern}" if file_pattern else source)
    root = store.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keys = ["trx_id", "line_no"]
        fresh = batch.dropDuplicates(keys).withColumn("day", utc_day("ingested_at"))
        if batch_id:
            session = batch.sparkSession
            days = [r["day"] for r in batch.select(utc_day("ingested_at").alias("day")).distinct().collect()]
            kept = session.read.schema(f"{_STORED}, batch_id bigint, day date").parquet(root)
            kept = kept.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select(*keys)
            fresh = fresh.join(kept, keys, "left_anti")
        # A day's lines are brought together first; else each task would write a file for every day.
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{root}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return store


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["basket_lines"]).parquet(store)


def item_counts(lines: DataFrame) -> DataFrame:
    """item, baskets (distinct trx_id), lines (distinct lines) per item key.

    Distinct baskets are counted in two steps, (item, trx_id) first, so a product on
    a large share of lines is combined per task before the shuffle.
    """
    keyed = keyed_lines(lines).where(F.col("item").isNotNull())
    per_basket = keyed.groupBy("item", "trx_id").agg(F.count(F.lit(1)).alias("n"))
    return per_basket.groupBy("item").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("n").cast("bigint").alias("lines")
    )


def hourly_counts(lines: DataFrame) -> DataFrame:
    """window_start, lines and distinct baskets per UTC clock hour of scanned_at."""
    hour = F.window("scanned_at", "1 hour").start.alias("window_start")
    per_basket = lines.groupBy(hour, "trx_id").agg(F.count(F.lit(1)).alias("n"))
    return per_basket.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("baskets")
    )
