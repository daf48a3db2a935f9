"""First checks after loading: the row count of every input table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

INPUT_TABLES = ["basket_lines", "shopper_baskets", "car_specs", "car_tests", "flight_departures", "movie_reviews"]


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """table_name and rows for each input table, one aggregation per table, unioned.

    The counts read only Parquet footers' row counts where Spark can, no columns.
    """
    parts = [
        read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in INPUT_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, input tables registered as views under their names).
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in INPUT_TABLES
)
