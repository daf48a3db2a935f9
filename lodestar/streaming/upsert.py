"""A baskets table kept current by merging batches of till lines by receipt.

Each batch (a range of ingested_at) is reduced to one row per trx_id and merged into
the table with a full outer join on trx_id. Every merged field is a set union, a
minimum or a maximum, so merging a batch twice changes nothing and the result does not
depend on how the lines were cut into batches.

The table is partitioned by each receipt's home day: the UTC day of its earliest
ingested line, fixed when the receipt is first inserted. A small key index of
(trx_id, home) pairs, appended per batch, says where an existing receipt lives, so a
batch reads and rewrites only the day partitions its receipts fall in (its own days
plus the few older days that late lines belong to), never the whole table.

A batch is merged in three durable steps: the merged rows of the touched days are
written to a staging folder of that batch; they replace those day partitions of the
table (dynamic partition overwrite); the receipts new in the batch are added to the
key index. Only then is the batch recorded as done. A run that stops part way resumes
from the staged rows of the unfinished batch, so a partly replaced table is never read
as the previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.items import item_key
from lodestar.session import is_written, work_folder
from lodestar.sources.tables import write_table

FIELDS = ["trx_id", "items", "line_nos", "first_scan", "last_scan", "last_ingested"]


def _empty(element: str) -> F.Column:
    return F.array().cast(f"array<{element}>")


def _day(ts: F.Column) -> F.Column:
    """Whole UTC days since 1970-01-01 of a timestamp (the partition value); it does not
    depend on the session time zone."""
    return F.floor(F.unix_seconds(ts) / 86400).cast("int")


def batch_rows(lines: DataFrame, *by: str) -> DataFrame:
    """One row per trx_id of a batch: item keys, line numbers, first/last scan, last
    ingest, and the day of its earliest ingested line (``first_day``). With the column that
    numbers the batches in ``by``, the rows of many batches."""
    keyed = lines.select(*by, "trx_id", item_key("item").alias("item"), "line_no", "scanned_at", "ingested_at")
    return keyed.groupBy(*by, "trx_id").agg(
        F.array_sort(F.collect_set("item")).alias("items"),
        F.array_sort(F.collect_set("line_no")).alias("line_nos"),
        F.min("scanned_at").alias("first_scan"), F.max("scanned_at").alias("last_scan"),
        F.max("ingested_at").alias("last_ingested"),
        _day(F.min("ingested_at")).alias("first_day"),
    )


def merge(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` rows into ``table`` by trx_id (NULL keys match each other).

    Columns other than the basket fields (the home day) are taken from the table row
    when there is one, else from the batch row."""
    if table is None:
        return batch
    t, b = table.alias("t"), batch.alias("b")
    j = t.join(b, F.col("t.trx_id").eqNullSafe(F.col("b.trx_id")), "full_outer")
    has_t = F.col("t._in").isNotNull()

    def union(c: str, empty) -> F.Column:
        return F.array_sort(F.array_union(F.coalesce(F.col(f"t.{c}"), empty), F.coalesce(F.col(f"b.{c}"), empty)))

    extra = [c for c in batch.columns if c not in FIELDS and c in table.columns]
    return j.select(
        F.when(has_t, F.col("t.trx_id")).otherwise(F.col("b.trx_id")).alias("trx_id"),
        union("items", _empty("string")).alias("items"),
        union("line_nos", _empty("int")).alias("line_nos"),
        F.least("t.first_scan", "b.first_scan").alias("first_scan"),
        F.greatest("t.last_scan", "b.last_scan").alias("last_scan"),
        F.greatest("t.last_ingested", "b.last_ingested").alias("last_ingested"),
        *[F.when(has_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in extra],
    )


def ranges_of(lines: DataFrame, days: int) -> DataFrame:
    """The lines with the number of their range of ``days`` days of ingestion."""
    return lines.withColumn("range", F.floor(_day(F.col("ingested_at")) / days).cast("int"))


def contents(lines: DataFrame, days: int) -> list[str]:
    """One text for each range of the log, which changes when lines are added to the range."""
    digest = F.sum(F.xxhash64("trx_id", "line_no", "item", "scanned_at", "ingested_at").cast("decimal(38,0)"))
    rows = ranges_of(lines, days).groupBy("range").agg(F.count("*").alias("n"), digest.alias("digest")).orderBy("range").collect()
    return [f"{days}:{r['range']}:{r['n']}:{r['digest']}" for r in rows]


def progress(spark: SparkSession, root: str) -> tuple[int, set[str]]:
    """Steps published under ``root`` so far, and the contents of the ranges merged by them."""
    if not is_written(spark, f"{root}/_progress"):
        return 0, set()
    rows = [r[0].split(" ") for r in spark.read.text(f"{root}/_progress").collect()]
    return max(int(r[0]) for r in rows), {r[1] for r in rows}


def stage_batch(spark: SparkSession, batch: DataFrame, root: str, k: int) -> None:
    """Merge batch ``k`` with the rows of the days it touches; write them to its stage."""
    index_path, table_path = f"{root}/index", f"{root}/table"
    if k > 1:
        # Receipts inserted by earlier batches keep their home day.
        # Each trx_id is in the index once (it is added by the batch that inserts it).
        index = spark.read.parquet(index_path).where(F.col("batch") < k).select("trx_id", "home").alias("i")
        homed = batch.alias("b").join(index, F.col("b.trx_id").eqNullSafe(F.col("i.trx_id")), "left").select(
            *[F.col(f"b.{c}") for c in FIELDS], F.col("i.home").isNull().alias("is_new"),
            F.coalesce(F.col("i.home"), F.col("b.first_day")).alias("home"),
        )
    else:
        homed = batch.select(*FIELDS, F.lit(True).alias("is_new"), F.col("first_day").alias("home"))
    homed = homed.persist()
    # The days touched: one number per day, a short list for any batch length.
    touched = sorted(r["home"] for r in homed.select("home").distinct().collect())
    old = None
    if k > 1 and touched:
        old = spark.read.parquet(table_path).where(F.col("home").isin(touched)).select(*FIELDS, "home")
        old = old.withColumn("is_new", F.lit(False)).withColumn("_in", F.lit(True))
    merged = merge(old, homed if old is None else homed.withColumn("_in", F.lit(None).cast("boolean")))
    # Rebalancing on the day keeps few files per day; adaptive execution splits a large
    # day over several tasks and packs small days together, without a sampling pass.
    merged.select(*FIELDS, "home", "is_new").hint("rebalance", "home").write.mode("overwrite").parquet(
        f"{root}/stage/{k}"
    )
    homed.unpersist()


def publish_batch(spark: SparkSession, root: str, k: int, content: str = "unknown") -> None:
    """Replace the touched days of the table with stage ``k``, add its new keys to the index and
    note the content of the range it merged."""
    staged = spark.read.parquet(f"{root}/stage/{k}")
    staged.select(*FIELDS, "home").write.option("partitionOverwriteMode", "dynamic").partitionBy("home").mode(
        "overwrite"
    ).parquet(f"{root}/table")
    staged.where("is_new").select("trx_id", "home").write.mode("overwrite").parquet(f"{root}/index/batch={k}")
    spark.createDataFrame([(f"{k} {content}",)], "value string").coalesce(1).write.mode("append").text(f"{root}/_progress")


def merge_all(spark: SparkSession, lines: DataFrame, root: str, days: int = 30) -> DataFrame:
    """Merge each range of ``lines`` that isn't in the table under ``root`` yet, or has changed
    since; return the final table. Merging lines again changes nothing."""
    step, merged = progress(spark, root)
    if is_written(spark, f"{root}/stage/{step + 1}"):
        # An earlier run stopped before it published this step.
        step += 1
        publish_batch(spark, root, step)
    changed = {int(content.split(":")[1]): content for content in contents(lines, days) if content not in merged}
    batches = batch_rows(ranges_of(lines, days).where(F.col("range").isin(*changed)), "range")
    if len(changed) > 1:
        # Written by range once, or each range would read the whole log again.
        path = work_folder(spark, "basket_batches")
        batches = spark.read.parquet(write_table(batches.hint("rebalance", "range"), path, partition_by=["range"]))
    for number, content in changed.items():
        step += 1
        stage_batch(spark, batches.where(F.col("range") == number).drop("range"), root, step)
        publish_batch(spark, root, step, content)
    if not step:
        return batch_rows(lines).select(
            "trx_id", "items", F.size("line_nos").cast("bigint").alias("lines"), "first_scan", "last_scan",
            "last_ingested",
        )
    final = spark.read.parquet(f"{root}/table")
    return final.select(
        "trx_id", "items", F.size("line_nos").cast("bigint").alias("lines"), "first_scan", "last_scan",
        "last_ingested",
    )
