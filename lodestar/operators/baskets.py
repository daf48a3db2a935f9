"""From till lines to baskets, and the per-item summaries read before mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.items import normalized_item


def keyed_lines(lines: DataFrame, id_col: str = "trx_id", item_col: str = "item") -> DataFrame:
    """``(id_col, item)`` with the item replaced by its key (NULL when unusable).

    The normalized text is computed once in its own projection and only then tested
    for blankness, so the regular expression runs once per line.
    """
    return lines.select(F.col(id_col), normalized_item(item_col).alias("_k")).select(
        F.col(id_col), F.when(F.col("_k") != "", F.col("_k")).alias("item")
    )


def build_baskets(lines: DataFrame, id_col: str = "trx_id", item_col: str = "item") -> DataFrame:
    """One row per basket id: the sorted set of its distinct item keys.

    Every id is kept, with ``[]`` when none of its lines has a usable item. The sets are
    combined per task before the only shuffle, so repeated lines and copies collapse on the
    map side, and a basket's size is bounded by the catalogue.
    """
    return keyed_lines(lines, id_col, item_col).groupBy(id_col).agg(F.array_sort(F.collect_set("item")).alias("items"))


def timed_baskets(lines: DataFrame, id_col: str = "trx_id") -> DataFrame:
    """The baskets of ``build_baskets`` with ``first_scan``, the time of their earliest line."""
    keyed = lines.select(id_col, "scanned_at", normalized_item("item").alias("_k")).select(
        id_col, "scanned_at", F.when(F.col("_k") != "", F.col("_k")).alias("item"))
    return keyed.groupBy(id_col).agg(F.array_sort(F.collect_set("item")).alias("items"), F.min("scanned_at").alias("first_scan"))


def basket_item_lists(lines: DataFrame) -> DataFrame:
    """Raw item lists per receipt: repeat scans kept, copies of one line once.

    Lines are distinct ``(trx_id, line_no)``; items are kept as stored, NULLs left out
    of the list but counted in ``n_lines``.
    """
    distinct_lines = lines.groupBy("trx_id", "line_no").agg(F.first("item", ignorenulls=True).alias("item"))
    return distinct_lines.groupBy("trx_id").agg(
        F.array_sort(F.collect_list("item")).alias("items"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def count_baskets(baskets: DataFrame) -> int:
    """N, the number of baskets, empty ones included."""
    return baskets.count()


def item_basket_counts(baskets: DataFrame) -> DataFrame:
    """(item, baskets): how many baskets hold each item."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("baskets")
    )


def item_frequency(baskets: DataFrame, n: int, top: int = 35) -> DataFrame:
    """The ``top`` items by basket count with their share of baskets and rank.

    Ties go to the smaller key. The ordering runs as a take-ordered top-k, so only
    ``top`` rows per partition reach the final task.
    """
    counts = item_basket_counts(baskets)
    best = counts.orderBy(F.desc("baskets"), F.asc("item")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("baskets"), F.asc("item")))
    return best.select(
        "item", "baskets", (F.col("baskets") / F.lit(float(n))).alias("share"), rank.cast("int").alias("rank")
    )


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """How many baskets hold each number of distinct items, with their share.

    The total is a window sum over the small per-size result, not a second scan.
    """
    sizes = baskets.groupBy(F.size("items").cast("int").alias("size")).agg(F.count(F.lit(1)).alias("baskets"))
    total = F.sum("baskets").over(Window.partitionBy())
    return sizes.select("size", "baskets", (F.col("baskets") / total).alias("share"))


def item_distinct_baskets_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct baskets per item key with HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per key and merges them after the shuffle,
    so the cost does not depend on how many baskets a popular item has.
    """
    keyed = keyed_lines(lines).where(F.col("item").isNotNull())
    return keyed.groupBy("item").agg(F.approx_count_distinct("trx_id", rsd).cast("bigint").alias("baskets_est"))
