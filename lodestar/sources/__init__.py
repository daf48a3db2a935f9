"""Readers for the input tables and writers for job outputs."""

from lodestar.sources.tables import SCHEMAS, read_table, register_table, write_table
from lodestar.sources.csv import read_review_export

__all__ = ["SCHEMAS", "read_table", "register_table", "write_table", "read_review_export"]
