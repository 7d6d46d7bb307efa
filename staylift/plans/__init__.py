"""Predefined queries over a Parquet dataset. Each takes a SparkSession and the dataset directory.

Queries that write files also take ``output``, which defaults to a new shared scratch path.
Each query module has a ``MODULE_sql`` counterpart with DuckDB reference SQL for the tests.
"""
