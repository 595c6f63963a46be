"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

See `tastemap.sources.tables` for the directory layout. Queries that can be expressed in SQL have
an adjacent constant holding the DuckDB reference query, and the tests compare the two results.
"""
