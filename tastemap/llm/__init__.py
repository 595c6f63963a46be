"""Operators that prepare a text corpus for training language models.

Each operator is a Spark job over DataFrames. `queries` applies them to a directory of Parquet
tables. Nothing else in the library depends on this package.
"""
