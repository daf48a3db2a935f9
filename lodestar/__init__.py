"""lodestar: market-basket mining, tabular models and review text classification on Spark.

Every public function takes and returns Spark DataFrames (or fitted ``pyspark.ml``
models), so the data stays distributed from the Parquet scan to the result.

Subpackages
-----------
sources    typed readers for the input tables and the review CSV export, table writers
functions  column expressions: item keys, array slots, labels, bands, text cleaning
operators  baskets, frequent itemsets, rules, containment joins, graphs, quantiles,
           splits, quarantines and reusable query stages
ml         least squares, forests, the flight-delay pipeline, the review classifier
           and exact evaluation
streaming  incremental counts and the basket upsert over a stream of till lines
plans      the named jobs, each a function of (spark, folder) returning a DataFrame
"""

__version__ = "0.1.0"
