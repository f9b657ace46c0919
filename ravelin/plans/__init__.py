"""Queries and whole jobs over a data folder.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
raw tables it needs from ``data_dir`` and returns a lazy result.  Whole jobs
additionally take output locations and write their results.
"""
