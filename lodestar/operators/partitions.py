"""Running a user's table-to-table function on each partition of a table.

The function receives pandas DataFrames and returns pandas DataFrames. By default it
is called once per Arrow batch (``mapInPandas`` streams a partition as batches, so a
large partition never has to fit in memory at once). With ``whole_partition`` the
batches of one partition are concatenated first, for functions that need all of its
rows together; that mode is bounded by the partition size, so repartition to size it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def apply_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str,
                     whole_partition: bool = False) -> DataFrame:
    """``fn`` applied to every partition (or batch) of ``df``; outputs are concatenated."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            yield fn(pd.concat(frames, ignore_index=True))

    return df.mapInPandas(per_partition if whole_partition else per_batch, schema)
