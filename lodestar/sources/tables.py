"""Typed Parquet readers for the six input tables, and a Parquet table writer.

Each table is read with its declared schema, so a file whose columns drift fails at
analysis instead of producing silently wrong types. Filters and projections applied
to the returned DataFrame are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "basket_lines": _schema(
        ("trx_id", _L), ("line_no", _I), ("item", _S), ("scanned_at", _TS), ("ingested_at", _TS)
    ),
    "shopper_baskets": _schema(("shopper_id", _L), ("item", _S)),
    "car_specs": _schema(
        ("car", _S), ("mpg", _D), ("cyl", _D), ("disp", _D), ("hp", _D), ("drat", _D), ("wt", _D),
        ("qsec", _D), ("vs", _D), ("am", _D), ("gear", _D), ("carb", _D),
    ),
    "car_tests": _schema(("car", _S), ("TEST", _D)),
    "flight_departures": _schema(
        ("flight_id", _L), ("year", _I), ("month", _I), ("day", _I), ("dep_time", _I),
        ("sched_dep_time", _I), ("dep_delay", _D), ("arr_time", _I), ("sched_arr_time", _I),
        ("arr_delay", _D), ("carrier", _S), ("flight", _I), ("tailnum", _S), ("origin", _S),
        ("dest", _S), ("air_time", _D), ("distance", _D), ("hour", _D), ("minute", _D),
        ("time_hour", _TS),
    ),
    "movie_reviews": _schema(("row_id", _L), ("type", _S), ("review", _S), ("label", _S), ("file", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the six known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def register_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and register it as a temporary view under its own name for SQL."""
    df = read_table(spark, folder, name)
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
