"""Predefined queries that use the default settings.

Each query takes a Spark session and a folder of input tables (``NAME.parquet``), runs all required upstream steps,
and returns a DataFrame. Queries that write outputs use a new workspace under ``spark.checkpoint.dir``.
The ``*_sql`` modules define equivalent DuckDB SQL queries as an independent check.
"""
