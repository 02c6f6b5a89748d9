"""Folder and small-file operations on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._new_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        return self._matching("[^._]*")

    def partitions(self) -> list[str]:
        """Return the sorted partition names (``column=value``) in the folder."""
        return self._matching("*=*")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def read_note(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it recursively on exit."""
        temp_path = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def _matching(self, pattern: str) -> list[str]:
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path, self._new_filter(pattern))
        return sorted(status.getPath().getName() for status in statuses)
