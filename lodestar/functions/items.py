"""The product key used for mining: one spelling per product."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# What ``\\s`` means to Spark, which a non-breaking space isn't part of.
_BLANKS = re.compile(r"[ \t\n\x0b\f\r]+")


def normalized_item(item: Column | str) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case; accents stay."""
    col = F.col(item) if isinstance(item, str) else item
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def item_key(item: Column | str) -> Column:
    """The normalized item, with NULL for NULL, empty and blank items, so ``collect_set``
    and ``count`` skip them."""
    key = normalized_item(item)
    return F.when(key != "", key)


def normalize_products(products: list[str]) -> list[str]:
    """The same normalisation for a list of product names given as a parameter."""
    out = []
    for p in products:
        if p is None:
            continue
        k = _BLANKS.sub(" ", p).strip(" ").lower()
        if k and k not in out:
            out.append(k)
    return out
