"""Queries stored as reusable pipeline stages.

A stage is a ``SQLTransformer`` whose statement reads ``__THIS__``; it is defined once,
saved with ``pyspark.ml`` persistence, and replayed on any table with the columns it
names. ``query_stage`` builds such a statement from per-verb SQL fragments, nesting one
``SELECT`` per verb, so the stored query is plain SQL that Catalyst optimizes like any
other (filters reach the scan, unused columns are pruned).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer


def query_statement(where: str | None = None, mutate: dict[str, str] | None = None,
                    select: Sequence[str] | None = None, group_by: Sequence[str] | None = None,
                    aggregates: dict[str, str] | None = None) -> str:
    """SQL over ``__THIS__`` applying, in order: filter, new columns, projection, grouping.

    Each argument holds SQL expressions as text; names are quoted with backticks.
    """
    sql = "SELECT * FROM __THIS__"
    if where:
        sql = f"SELECT * FROM ({sql}) WHERE {where}"
    if mutate:
        cols = ", ".join(f"{expr} AS `{name}`" for name, expr in mutate.items())
        sql = f"SELECT *, {cols} FROM ({sql})"
    if select:
        sql = f"SELECT {', '.join(select)} FROM ({sql})"
    if aggregates is not None:
        keys = list(group_by or [])
        aggs = ", ".join(f"{expr} AS `{name}`" for name, expr in aggregates.items())
        head = ", ".join([*(f"`{k}`" for k in keys), aggs])
        sql = f"SELECT {head} FROM ({sql})"
        if keys:
            sql += " GROUP BY " + ", ".join(f"`{k}`" for k in keys)
    return sql


def query_stage(**verbs) -> SQLTransformer:
    """A ``SQLTransformer`` stage for ``query_statement(**verbs)``."""
    return SQLTransformer(statement=query_statement(**verbs))


def save_stage(stage: SQLTransformer, path: str) -> str:
    """Persist a stage (overwriting) and return the path."""
    stage.write().overwrite().save(path)
    return path


def load_stage(path: str) -> SQLTransformer:
    return SQLTransformer.load(path)
