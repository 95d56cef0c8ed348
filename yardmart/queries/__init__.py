"""Predefined queries that take a SparkSession and a directory of Parquet feeds.

Each query runs the library's operators or jobs on the feed files and returns a DataFrame.
Queries that write data use a new temporary store and return the results read back from it.

Queries that can be expressed in SQL have an accompanying ``*_SQL`` constant in DuckDB's dialect.
It is an independent reference implementation over the same feeds, and the tests compare the two.
"""
