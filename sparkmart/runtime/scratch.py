"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkmart.runtime.files import ManagedFolder, HadoopPath


def get_scratch_root(spark: SparkSession) -> HadoopPath:
    """Return the shared scratch root. If none is configured, only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="sparkmart-"))
        checkpoint_dir = context.getCheckpointDir()
    return HadoopPath(spark, checkpoint_dir) / "sparkmart"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder URI for a job with no explicit output path."""
    return (get_scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}").uri


def spill(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and return a scan of the result, valid until the application exits.

    This truncates the lineage like ``checkpoint()``, but writes Parquet, so downstream steps benefit
    from column pruning and the optimizer has size statistics.
    """
    return Scratch().spill(df)


class Scratch:
    """Context manager for temporary spills. Any that are still tracked are deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for spilled_df in list(self._folders):
            self.release(spilled_df)

    def spill(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = get_scratch_root(spark).create_temporary_folder()
        df.write.parquet((folder / "rows").uri)
        spilled_df = spark.read.schema(df.schema).parquet((folder / "rows").uri)
        self._folders[spilled_df] = folder
        return spilled_df

    def replace(self, spilled_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Spill the next iteration's state, then release the previous one."""
        next_df = self.spill(next_df)
        self.release(spilled_df)
        return next_df

    def release(self, spilled_df: DataFrame) -> None:
        self._folders.pop(spilled_df).remove()

    def keep(self, spilled_df: DataFrame) -> DataFrame:
        """Exclude a spill from this context's cleanup, retaining it until the application exits."""
        del self._folders[spilled_df]
        return spilled_df
