"""Predefined queries over a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables also accept
an `out_dir`, which defaults to a new scratch directory. Where the result can be expressed in SQL,
the query is paired with an independent DuckDB reference implementation that the tests compare it
against.
"""
