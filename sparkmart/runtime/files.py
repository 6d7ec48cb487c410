"""Access to small metadata files on any Hadoop-compatible file system (HDFS, object stores, local disks)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A file or folder, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def absolute(self) -> HadoopPath:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return HadoopPath(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = HadoopPath(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_folder(self, prefix: str) -> ManagedFolder:
        """Create a uniquely named subfolder."""
        folder = ManagedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").uri)
        file_system, path = folder._resolve()
        file_system.mkdirs(path)
        return folder

    def create_temporary_folder(self) -> ManagedFolder:
        """Create a subfolder and register it for deletion on application exit."""
        folder = self.create_folder("temporary")
        file_system, path = folder._resolve()
        file_system.deleteOnExit(path)
        return folder

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path, raising ``FileExistsError`` if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(HadoopPath):
    """A folder this run created with ``create_folder``, or a path under one. Only these paths can be deleted."""

    def __truediv__(self, name: str) -> ManagedFolder:
        return ManagedFolder(self.spark, super().__truediv__(name).uri)

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
