"""Predefined queries over a directory containing the shop's tables as ``<name>.parquet``.

Each query takes a SparkSession and that directory. Queries that run a job write its output to a new
workspace under ``spark.checkpoint.dir``, then read it back and return it. Where a query can be
expressed in plain SQL, the sibling ``*_sql`` module provides the DuckDB equivalent.
"""
