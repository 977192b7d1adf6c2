"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder identified by URI and accessed with the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified URI (scheme and absolute path)."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def file_state(self) -> tuple[int, int]:
        """Return the size in bytes and modification time in epoch milliseconds of the file at this path."""
        status = self._file_system.getFileStatus(self._path)
        if status.isDirectory():
            raise IsADirectoryError(f"{self.uri} is a folder, not a file")
        return status.getLen(), status.getModificationTime()

    def create(self) -> Folder:
        """Create the folder and its parents if they don't exist."""
        if not self.exists():
            self._file_system.mkdirs(self._path)
        return self

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``, with the prefix removed."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created in this run."""
        if not self._file_system.delete(self._path, True) and self.exists():
            raise OSError(f"could not remove {self.uri}")

    def remove_on_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(
                f"{target.uri} exists; is another job writing this table?"
            )
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
