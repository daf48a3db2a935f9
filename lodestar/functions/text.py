"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_non_ascii(col: Column | str) -> Column:
    """Delete every character above U+007F ('café' becomes 'caf')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def whitespace_tokens(col: Column | str) -> Column:
    """Lower-case and split at each white-space character, like ``Tokenizer``.

    Leading and inner empty tokens stay, trailing ones are dropped; punctuation stays
    attached to its word.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    # Java's String.split drops trailing empty strings: cut trailing white space first,
    # and a non-empty text of white space only gives no tokens at all.
    body = F.regexp_replace(lowered, r"\s+$", "")
    return F.when((lowered != "") & (body == ""), F.array().cast("array<string>")).otherwise(
        F.split(body, r"\s", -1)
    )
