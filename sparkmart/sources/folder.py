"""Input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory of files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators.projections import with_utc_times
from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.files import HadoopPath


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return _table_path(spark, folder, name).exists()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table and normalize its timestamps to UTC."""
    return with_utc_times(spark.read.parquet(_table_path(spark, folder, name).uri))


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read tables concurrently and return them keyed by name, in the order given."""
    tables = run_concurrently(
        spark, [partial(read_table, spark, folder, name) for name in names]
    )
    return dict(zip(names, tables))


def _table_path(spark: SparkSession, folder: str, name: str) -> HadoopPath:
    return HadoopPath(spark, str(folder)) / f"{name}.parquet"
