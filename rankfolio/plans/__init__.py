"""Batch jobs. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Jobs that persist their output take a ``store_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB reference queries used to test the corresponding
job module.
"""
