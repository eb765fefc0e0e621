"""Predefined queries over a directory of input tables.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Each ``*_sql`` module holds
DuckDB reference queries for the matching Spark module, which the tests use to verify its results.
"""
