"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per input. Queries that write data use a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""
