"""Predefined queries over the standard tables in a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its outputs to
a scratch directory; call the job in `courtcast.plans` or `courtcast.streaming` to keep them.

A constant ending in `_SQL` holds the equivalent query in plain DuckDB SQL, and the tests compare
the two results.
"""
