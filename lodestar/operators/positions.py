"""Row positions in a stated order, and tables bound side by side by position.

The rows are dealt into slices of the order, so that no task ever sorts or numbers the whole
table. A slice's rows are numbered from where the slices before it end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.tables import unused_name
from lodestar.session import materialize


def number_rows(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """``df`` with the position (from 1) of each row in the given order.

    Equal rows get positions of their own and are spread over slices too, so a value that a
    third of all rows share does not fill one task. The input is written with a number for each
    row first: a repeated task then finds every row where it was. A column called ``name`` is
    replaced.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c.lower() != name.lower()]
    row, part, before = (unused_name(df, c) for c in ("row", "slice", "before"))
    rows = materialize(spark, df.select(*columns, F.monotonically_increasing_id().alias(row)), "rows")
    keys = [F.col(c) if isinstance(c, str) else c for c in order] + [F.col(row)]
    sliced = materialize(spark, rows.repartitionByRange(*keys).withColumn(part, F.spark_partition_id()), "sliced_rows")
    # One row for each slice.
    sizes = sliced.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(part, F.coalesce(earlier, F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy(part).orderBy(*keys))
    return sliced.withColumn(name, place).join(starts, part).select(
        *columns, (F.col(before) + F.col(name)).cast("bigint").alias(name))


def bind_columns(tables: list[DataFrame], name: str = "position") -> DataFrame:
    """Numbered tables side by side: one row per position with the columns of all of them.

    Tables of unequal length, or two columns of one name, are an error.
    """
    names = [c.lower() for t in tables for c in t.columns if c.lower() != name.lower()]
    if len(names) != len(set(names)):
        raise ValueError(f"columns of one name in tables to bind: {sorted({c for c in names if names.count(c) > 1})}")
    tables = [materialize(t.sparkSession, t, "numbered_rows") for t in tables]
    lengths = [t.count() for t in tables]
    if len(set(lengths)) > 1:
        raise ValueError(f"can't bind tables of unequal length: {lengths}")
    bound = tables[0]
    for table in tables[1:]:
        bound = bound.join(table, name)
    return bound
