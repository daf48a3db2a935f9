"""Labels of itemsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def itemset_label(col: Column | str) -> Column:
    """Render an itemset as ``{a,b}`` with its items in ascending byte order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("{"), F.array_join(F.array_sort(c), ","), F.lit("}"))
