"""Named jobs over the input tables: each is a function of (spark, folder) that reads
``<folder>/<table>.parquet`` and returns a DataFrame."""
