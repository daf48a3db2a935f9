"""Operators that prepare text and embedding tables for language-model training.

Each module holds one operator with its own interface and the query that applies it to a
whole table. Nothing else in the library imports this package.
"""
