"""Predefined queries over a directory of input tables.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Where the result
can be expressed in SQL, a constant next to the function holds the equivalent DuckDB query, and the
tests compare the two.
"""
