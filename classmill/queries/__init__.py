"""Predefined queries over the tables of a classification service.

Each takes a SparkSession and the directory containing the tables, and returns a DataFrame. Any side outputs
are written to a new directory under ``spark.checkpoint.dir``. Where a query has a DuckDB equivalent,
that SQL is in the corresponding ``*_sql`` module.
"""
