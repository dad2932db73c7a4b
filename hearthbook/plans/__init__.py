"""Predefined queries and jobs, grouped by subject area.

Each takes a SparkSession, the input data directory and a ``JobConfig``. The ``.sql`` file next to
a query is its DuckDB equivalent, and the tests compare the results of the two.
"""
