"""Column expressions used across the jobs; all run inside Spark's generated code."""

from lodestar.functions.items import item_key, normalize_products
from lodestar.functions.arrays import itemset_label
from lodestar.functions.recode import prefix_category, recode_binary, whole_number_text
from lodestar.functions.bands import right_closed_band, merge_breaks
from lodestar.functions.text import strip_non_ascii, whitespace_tokens

__all__ = [
    "item_key", "normalize_products", "itemset_label", "prefix_category", "recode_binary", "whole_number_text",
    "right_closed_band", "merge_breaks", "strip_non_ascii", "whitespace_tokens",
]
