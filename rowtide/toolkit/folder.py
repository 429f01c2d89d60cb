"""Small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, on HDFS or in an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._to_path(self.path))

    def names(self, subfolder: str) -> list[str]:
        """List the entries of a subfolder, excluding hidden and metadata files."""
        if not self.has(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, name: str, default_factory: Callable[[], object]) -> str:
        """Return a file's text, first creating it from `default_factory()` if it is missing."""
        if not self.has(name):
            self.publish(name, str(default_factory()))
        return self.read(name)

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        target = self._child(name)
        temp_path = self._to_path(target.getParent(), f".{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
