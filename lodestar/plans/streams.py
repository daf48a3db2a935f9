"""Incremental till-log jobs: streaming counts and the receipt-keyed basket upsert.

The till log is read as a file stream into a de-duplicated line store (see
``streaming.lines``); its checkpoint keeps offsets and de-duplication state, so a
restarted run picks up only new files and never counts a line twice. The counts are
then aggregations over the store. The basket table is merged batch by batch in
ingested_at order (see ``streaming.upsert``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import work_folder
from lodestar.sources.tables import read_table
from lodestar.streaming import lines as L
from lodestar.streaming import upsert as U


def line_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the line store under ``root`` up to date with the till log and return it. A later
    run with the same ``root``, in any process, reads only new files; by default it is new."""
    root = root or work_folder(spark, "till_line_store")
    L.run_line_store(spark, folder, f"{root}/store", f"{root}/checkpoint", file_pattern="basket_lines*.parquet")
    return L.read_store(spark, f"{root}/store")


def basket_item_counts_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per item key: distinct baskets and distinct lines, over the streamed store,
    written as a table and read back."""
    path = work_folder(spark, "item_counts")
    L.item_counts(line_store(spark, folder, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def hourly_line_counts_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Lines and distinct baskets per UTC clock hour of scan time, late lines included."""
    return L.hourly_counts(line_store(spark, folder, root))


def basket_upsert_merge(spark: SparkSession, folder: str, days: int = 30, root: str | None = None) -> DataFrame:
    """The basket table under ``root`` after merging till lines by trx_id. A later run with the
    same ``root`` merges the ranges of days that have changed; by default the table is new."""
    return U.merge_all(spark, read_table(spark, folder, "basket_lines"), root or work_folder(spark, "basket_upsert"), days)
