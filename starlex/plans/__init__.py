"""End-to-end queries and batch jobs.

Each query takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame. The
jobs in ``jobs`` read a directory of review exports instead. Each ``*_sql`` module defines reference
DuckDB SQL for the corresponding queries; the tests check that the results match.
"""
