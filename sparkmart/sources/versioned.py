"""A Parquet table with atomic partition replacement.

Overwriting Parquet deletes the old files before the new ones are in place, so a failure in between loses
rows. Here every change is written to a new folder and then committed by a small manifest that lists the
current folder for each partition. Nothing is overwritten, and unchanged partitions are not copied.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmart.runtime.actions import create_literal_df
from sparkmart.runtime.files import ManagedFolder, HadoopPath
from sparkmart.sources.listings import ManifestStore

_PARTITION_COLUMN = "part"


class VersionedTable:
    """A versioned table under ``path``, partitioned by plain labels such as ``2025-04``.

    Supports one writer at a time, with snapshot isolation for readers. Files written by this instance
    are deleted ``retained_versions`` versions after they are superseded.
    """

    def __init__(self, spark: SparkSession, path: str, retained_versions: int = 10):
        self.spark = spark
        self.retained_versions = retained_versions
        self._root = HadoopPath(spark, path)
        self._listings = ManifestStore(self._root / "versions")
        self._own: dict[str, ManagedFolder] = {}
        self._retired: deque[list[str]] = deque()

    def exists(self) -> bool:
        return self._listings.exist()

    def partitions(self) -> list[str]:
        """Return the labels of the non-empty partitions."""
        return sorted(self._newest_listing()["folders"])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version. If ``partitions`` is given, only their files are listed and scanned."""
        manifest = self._newest_listing()
        if "schema" not in manifest:
            raise FileNotFoundError(f"no table has been published at {self._root.uri}")
        schema = StructType.fromJson(manifest["schema"])
        folders = [
            folder
            for label, folder in manifest["folders"].items()
            if partitions is None or label in partitions
        ]
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[(self._root / folder).uri for folder in folders]
        )

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        partition_col: Column,
        batch_id: int | None = None,
    ) -> None:
        """Atomically replace ``partitions`` with the rows of ``df``, which may be derived from them.

        ``partition_col`` must assign each row to a replaced partition or a new one. Streams pass their
        ``batch_id`` to make the write idempotent: a batch that is already committed is skipped.
        """
        manifest = self._newest_listing()
        if batch_id is not None and batch_id <= manifest["batch_id"]:
            return
        unchanged = {
            label: folder
            for label, folder in manifest["folders"].items()
            if label not in partitions
        }
        data_dir = (self._root / "data").create_folder(str(manifest["version"] + 1))
        try:
            # Rebalance first, or every task would write a small file into every partition.
            output_df = df.withColumn(_PARTITION_COLUMN, partition_col).hint(
                "rebalance", _PARTITION_COLUMN
            )
            output_df.write.parquet(data_dir.uri, "append", _PARTITION_COLUMN)
            written = self._partition_folders(f"data/{data_dir.name}")
            if conflicts := sorted(written.keys() & unchanged.keys()):
                raise ValueError(
                    f"rows were given for partitions that are not being replaced: {conflicts}"
                )
        except Exception:
            data_dir.remove()
            raise
        batch_id = manifest["batch_id"] if batch_id is None else batch_id
        self._listings.publish(
            manifest,
            schema=df.schema.jsonValue(),
            folders=unchanged | written,
            batch_id=batch_id,
        )
        if not written:
            data_dir.remove()
        self._own.update(dict.fromkeys(written.values(), data_dir))
        self._retire(
            [
                folder
                for label, folder in manifest["folders"].items()
                if label not in unchanged
            ]
        )

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference. They can be deleted while no job uses the table."""
        written = [
            self._partition_folders(f"data/{name}")
            for name in (self._root / "data").names()
        ]
        stored = {folder for folders in written for folder in folders.values()}
        return sorted(
            (self._root / folder).uri
            for folder in stored - set(self._newest_listing()["folders"].values())
        )

    def _newest_listing(self) -> dict:
        return {"batch_id": -1, "folders": {}, **self._listings.newest()}

    def _retire(self, folders: list[str]) -> None:
        self._retired.append([folder for folder in folders if folder in self._own])
        while len(self._retired) > self.retained_versions:
            for folder in self._retired.popleft():
                data_dir = self._own.pop(folder)
                (
                    data_dir / folder.rpartition("/")[2]
                    if data_dir in self._own.values()
                    else data_dir
                ).remove()

    def _partition_folders(self, data_path: str) -> dict[str, str]:
        name_parts = (name.partition("=") for name in (self._root / data_path).names())
        return {
            label: f"{data_path}/{column}={label}"
            for column, _, label in name_parts
            if column == _PARTITION_COLUMN
        }
