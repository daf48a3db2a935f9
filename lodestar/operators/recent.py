"""What happened shortly before a moment, for very many moments at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recent_sums(events: DataFrame, moments: DataFrame, group: str, time: str, window: int, measures: dict[str, Column]) -> DataFrame:
    """``moments`` with sums over the ``events`` of the same group in the ``window`` before each.

    ``time`` is a whole number in both tables, and so is ``window``; an event counts if it lies at
    or after the moment less the window and before the moment. ``measures`` are columns of the
    events to sum. Moments without such events get NULL sums.

    Groups may be few and large, so they are cut into slices of time. Each event also goes to the
    next slice if moments there can still see it; no task holds more than a slice of a group.
    """
    slice_length = max(window, 86_400_000_000)
    slice_of = lambda c: F.floor(c / slice_length)
    seen_in = F.array_distinct(F.array(slice_of(F.col(time)), slice_of(F.col(time) + window)))
    dealt = events.select(group, time, *[m.alias(name) for name, m in measures.items()], F.explode(seen_in).alias("_slice"))
    asked = moments.withColumn("_slice", slice_of(F.col(time))).withColumn("_asked", F.lit(True))
    rows = dealt.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy(group, "_slice").orderBy(time).rangeBetween(-window, -1)
    sums = [F.sum(name).over(before).alias(name) for name in measures]
    return rows.select(*moments.columns, "_asked", *sums).where("_asked").drop("_asked")
