"""Helpers shared by the text operators: table access, keyed holdouts, added columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def fold(key: str, parts: int) -> Column:
    """Remainder of the CRC32 of a key's text, which splits rows the same way on every run.
    A null key counts as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, fields: str, make: Callable[[pa.RecordBatch], list[list]]) -> DataFrame:
    """``df`` with new columns that ``make`` computes from one Arrow batch at a time.

    ``fields`` declares the new columns as DDL; ``make`` returns a list of values for each.
    Columns of ``df`` that have the name of a new one are replaced.
    """
    added = T._parse_datatype_string(fields)
    source = without(df, added.names)
    schema = T.StructType([*source.schema.fields, *added.fields])
    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(),
             "double": pa.float64(), "boolean": pa.bool_(),
             "array<bigint>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary()),
             "array<double>": pa.list_(pa.float64())}
    types = [kinds.get(f.dataType.simpleString()) for f in added.fields]

    def run(batches):
        for batch in (part for whole in batches for part in _parts(whole)):
            values = make(batch) if batch.num_rows else [[] for _ in types]
            arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch, most_bytes: int = 4_000_000):
    """The rows of a batch in smaller batches, so that a worker holds few texts at a time."""
    rows = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
    for start in range(0, max(1, batch.num_rows), rows):
        yield batch.slice(start, rows)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as the empty text."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(column)).to_pylist()]
