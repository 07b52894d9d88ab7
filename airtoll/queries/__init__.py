"""Predefined queries over a data directory.

Each query takes a SparkSession and the directory containing the study's Parquet tables, and
returns a DataFrame. Queries that write files use a new directory under ``spark.checkpoint.dir``.

Queries with exact results have a reference implementation in an adjacent ``*_SQL`` constant,
written in DuckDB SQL and not optimized for scale. The tests compare the two.
"""
