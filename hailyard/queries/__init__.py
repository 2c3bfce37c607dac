"""Predefined queries that expose every operator and job as a function of a Spark session and a table folder.

A table folder is a read-only input containing `<name>.parquet` for each table and feed that the query reads. Queries
that write data use a new warehouse under `spark.checkpoint.dir`; use `hailyard.jobs` and `hailyard.streaming`
directly to work with a persistent warehouse.

The `<NAME>_SQL` constant next to a query is its reference implementation in plain DuckDB SQL over the same tables. The
tests check that both return the same result.
"""
