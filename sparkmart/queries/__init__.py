"""Predefined jobs and reports over a directory of input tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the README describes the tables. Jobs
that write tables take an optional target, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL, used as the reference in tests.
"""
