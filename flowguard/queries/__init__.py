"""Predefined analyses and jobs that run on a directory of Parquet tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs with output write it to a new directory
under ``spark.checkpoint.dir``, then read it back and return it. A ``*_SQL`` constant next to a function holds
the equivalent DuckDB query; the tests compare the two results.
"""
