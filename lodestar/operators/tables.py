"""Table preparation: de-duplication, validation, keyed splits, joins and quantiles.

Validation is expressed as a reason column computed once per row; the same rows feed
both the clean and the quarantine table, so passing plus failing rows always equal the
input. Splits are keyed hashes, so a row's side depends only on the seed and its key,
never on partitioning, retries or other rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import materialize


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first check that holds, else NULL (the row passes)."""
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def with_reason(df: DataFrame, checks: Sequence[tuple[Column, str]], col: str = "reason") -> DataFrame:
    """Attach the first failing check's label to every row (NULL for passing rows)."""
    return df.withColumn(col, first_reason(checks))


def split_valid(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """(passing rows without a reason column, failing rows with their reason)."""
    tagged = with_reason(df, checks)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def not_missing(col: str) -> Column:
    """Present and a number: neither NULL nor NaN."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def keyed_unit(key: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) from the key and seed alone.

    The first eight hex digits of ``md5("<seed>:<key>")`` divided by 2^32: it is the
    same on every executor and in every run, unlike ``rand`` or ``randomSplit``, whose
    result depends on how rows are partitioned.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def keyed_split_label(key: Column | str, weights: dict[str, float], seed: int) -> Column:
    """Name of the side each key falls into, sides taking cumulative ranges of [0, 1)."""
    total = float(sum(weights.values()))
    if total <= 0 or any(w < 0 for w in weights.values()):
        raise ValueError("split weights must be non-negative and sum to more than 0")
    u = keyed_unit(key, seed)
    expr, upper = None, 0.0
    names = list(weights)
    for name in names[:-1]:
        upper += weights[name] / total
        expr = F.when(u < upper, F.lit(name)) if expr is None else expr.when(u < upper, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], partitions: int | None = None) -> DataFrame:
    """Quantiles with linear interpolation at position h = (n - 1) p, one row per p.

    The values are counted per distinct value (combined per task before the shuffle)
    and cut into slices of the value range at approximate quantiles of the distinct
    values, so each task ranks one slice. Each slice's total weight is summed (one
    number per slice reaches the driver), which gives every slice its starting rank; a
    running sum inside each slice then ranks every distinct value, and only the order
    statistics at floor(h) and floor(h) + 1 are kept. No task ever holds all values.
    """
    spark = df.sparkSession
    # The (value, count) table is written once: the passes below read it instead of
    # recomputing the input (a scored model output, say) each time.
    counts = materialize(spark, df.where(not_missing(col)).groupBy(F.col(col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("w")
    ), "quantile_counts")
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Slice bounds are fixed once (P - 1 numbers), so every later pass assigns each value
    # to the same slice; range partitioning would sample its bounds again in each job.
    bounds = sorted(set(counts.approxQuantile("v", [i / n_parts for i in range(1, n_parts)], 0.001)))
    slice_of = F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b < F.col("v"))) if bounds \
        else F.lit(0)
    ordered = counts.withColumn("pid", slice_of.cast("int"))
    totals = {r["pid"]: r["w"] for r in ordered.groupBy("pid").agg(F.sum("w").alias("w")).collect()}
    n = sum(totals.values())
    schema = "p double, value double"
    if n == 0:
        return spark.createDataFrame([(float(p), None) for p in probs], schema)
    offsets, running = [], 0
    for pid in sorted(totals):
        offsets.append((pid, running))
        running += totals[pid]
    offset = F.element_at(
        F.create_map(*[x for pid, start in offsets for x in (F.lit(pid), F.lit(start))]), F.col("pid")
    )
    ranked = ordered.select(
        "v", (offset + F.sum("w").over(Window.partitionBy("pid").orderBy("v")) - F.col("w")).alias("first"),
        "w",
    )
    # Ranks (0-based) each quantile needs: floor(h) and the next one.
    wanted = sorted({k for p in probs for k in (math.floor((n - 1) * p), min(math.floor((n - 1) * p) + 1, n - 1))})
    hit = F.lit(False)
    for k in wanted:
        hit = hit | ((F.col("first") <= F.lit(k)) & (F.lit(k) < F.col("first") + F.col("w")))
    picked = ranked.where(hit).collect()
    value_at = {}
    for k in wanted:
        for r in picked:
            if r["first"] <= k < r["first"] + r["w"]:
                value_at[k] = r["v"]
                break
    rows = []
    for p in probs:
        h = (n - 1) * p
        k = math.floor(h)
        lo, hi = value_at[k], value_at[min(k + 1, n - 1)]
        rows.append((float(p), lo if h == k else lo + (h - k) * (hi - lo)))
    return spark.createDataFrame(rows, schema)


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch: rank error at most 1 / accuracy of n.

    Each task keeps a fixed-size summary, so the cost does not grow with n.
    """
    ps = F.array(*[F.lit(float(p)) for p in probs])
    q = df.where(not_missing(col)).agg(F.percentile_approx(F.col(col), ps, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(ps, F.col("i") + 1).alias("p"), F.col("value").cast("double").alias("value")
    )


DECILES = [i / 10 for i in range(11)]
