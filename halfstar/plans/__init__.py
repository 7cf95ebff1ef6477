"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that can be expressed in SQL have a matching ``<NAME>_SQL`` constant: a simple DuckDB
reference implementation for the default parameters. The tests validate each query against it.
"""
