"""A catalog namespace with atomic table replacement."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmart.functions.columns import quoted
from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.files import HadoopPath
from sparkmart.runtime.scratch import create_scratch_folder
from sparkmart.sources.listings import ManifestStore

_TARGET_TABLE_COLUMN = "stored_table"


class TableWriteError(Exception):
    """Raised when a write to ``tables`` fails. The tables keep their previous data."""

    def __init__(self, tables: Sequence[str], cause: Exception):
        super().__init__(f"could not replace {', '.join(tables)}: {cause}")
        self.tables = list(tables)


class Warehouse:
    """Parquet tables in ``namespace``, with their files under ``location``.

    Each write goes to a new folder under ``data``. Only after it completes is the folder committed by a
    manifest under ``versions`` and the catalog updated. Failed writes are cleaned up, and readers get
    snapshot isolation.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = namespace
        # Use an absolute path, because the catalog would resolve a relative one against its own directory.
        self._root = HadoopPath(spark, location).absolute()
        self.location = self._root.uri
        self._registered: dict[str, dict] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "mart") -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, for runs with no configured target."""
        return cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex[:12]}",
            create_scratch_folder(spark, prefix),
        )

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table, even if this session's catalog entry is stale."""
        manifest = self._listings(name).newest()
        return (
            self._register(name, manifest)
            if "folder" in manifest
            else self.spark.table(self._qualified(name))
        )

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create the namespace if needed, replace the table, and return a scan of it."""
        return self._publish(name, self._write([name], df), df.schema)

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        results = run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in dfs.items()]
        )
        return dict(zip(dfs, results))

    def replace_routed(
        self, df: DataFrame, table_col: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Replace several tables in one pass, routing rows by ``table_col``. ``columns`` lists each table's columns."""
        data_path = self._write(
            list(columns),
            df.withColumn(_TARGET_TABLE_COLUMN, table_col),
            _TARGET_TABLE_COLUMN,
        )

        def publish_table(name: str) -> None:
            table_df = df.select(*map(quoted, columns[name]))
            folder = f"{data_path}/{_TARGET_TABLE_COLUMN}={name}"
            if (self._root / folder).exists():
                self._publish(name, folder, table_df.schema)
            else:
                self.replace(name, table_df.limit(0))

        run_concurrently(self.spark, [partial(publish_table, name) for name in columns])

    def unused_folders(self) -> list[str]:
        """List folders that no current version references. They can be deleted while no job uses the warehouse."""
        manifests = (
            self._listings(name).newest() for name in (self._root / "versions").names()
        )
        referenced = {
            manifest["folder"].split("/")[1]
            for manifest in manifests
            if "folder" in manifest
        }
        return [
            (self._root / "data" / name).uri
            for name in (self._root / "data").names()
            if name not in referenced
        ]

    def _write(self, names: Sequence[str], df: DataFrame, *partition_by: str) -> str:
        for name in names:
            _validate_table_name(name)
        folder = (self._root / "data").create_folder(min(names, default="none"))
        try:
            df.write.parquet(folder.uri, "append", list(partition_by))
        except Exception as error:
            folder.remove()
            raise TableWriteError(names, error) from error
        return f"data/{folder.name}"

    def _publish(self, name: str, folder: str, schema: StructType) -> DataFrame:
        store = self._listings(name)
        manifest = store.publish(
            store.newest(), folder=folder, schema=schema.toNullable().jsonValue()
        )
        return self._register(name, manifest, is_new=manifest["version"] == 0)

    def _register(self, name: str, manifest: dict, is_new: bool = False) -> DataFrame:
        """Point the catalog at a version. An existing entry is dropped only for a new table or a schema change."""
        folder = (self._root / manifest["folder"]).uri
        schema = StructType.fromJson(manifest["schema"])
        if self._registered.get(name) != manifest:
            catalog = self.spark.catalog
            table = self._qualified(name)
            if (
                not is_new
                and catalog.tableExists(table)
                and self.spark.table(table).schema == schema
            ):
                self.spark.sql(f"ALTER TABLE {table} SET {_location_clause(folder)}")
            else:
                self.spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)} {_location_clause(self.location)}"
                )
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                catalog.createTable(table, folder, "parquet", schema)
            self._registered[name] = manifest
        return self.spark.read.schema(schema).parquet(folder)

    def _listings(self, name: str) -> ManifestStore:
        _validate_table_name(name)
        return ManifestStore(self._root / "versions" / name)

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"


def _location_clause(folder: str) -> str:
    return "LOCATION '" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_table_name(name: str) -> None:
    if not re.fullmatch(r"[a-z0-9_]+", name):
        raise ValueError(
            f"a table name holds only lower-case letters, digits and underscores: {name!r}"
        )
