"""Reader for the movie-review CSV export.

The export has a header, quoted review text that may hold commas, doubled quotes and
line breaks, and ISO-8859-1 encoding. ``multiLine`` is needed for the embedded line
breaks, but it makes each file a single split, so large exports should be delivered
as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.sources.tables import SCHEMAS


def read_review_export(spark: SparkSession, path: str, multi_line: bool = True,
                       encoding: str = "ISO-8859-1") -> DataFrame:
    """Read review export CSV files with the declared review schema. An empty field without
    quotes is NULL; every quoted text is data."""
    return (
        spark.read.schema(SCHEMAS["movie_reviews"])
        .option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
