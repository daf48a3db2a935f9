"""Recoding helpers: category prefixes and binary labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number_text(col: Column | str) -> Column:
    """A number as text, without a decimal part when it is whole (6.0 gives '6')."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when(d == F.floor(d), d.cast("bigint").cast("string")).otherwise(d.cast("string"))


def prefix_category(col: Column | str, prefix: str) -> Column:
    """Turn a number into a category label such as 'c6'; NULL stays NULL."""
    return F.concat(F.lit(prefix), whole_number_text(col))


def recode_binary(col: Column | str, positive: str, negative: str) -> Column:
    """1.0 for the positive value, 0.0 for the negative one, NULL for anything else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == positive, F.lit(1.0)).when(c == negative, F.lit(0.0))
