"""Predefined queries over a directory of the bank's Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Where plain SQL can express the result,
an equivalent statement (DuckDB dialect) is defined alongside the query, and the tests compare the two.
"""
