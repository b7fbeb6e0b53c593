"""Small-file operations on any Hadoop-compatible file system (HDFS, object store or local)."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed using the session's Hadoop configuration. Not used for row data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_of = self._hadoop.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        self._system = self._path_of(self.path).getFileSystem(self._configuration)

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path_of(self.path)).toString()

    def _entry(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        dir_path = self._path_of(self.path)
        if not self._system.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(dir_path)
        )

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        target_path = self._entry(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        ):
            return True
        self._system.delete(temp_path, False)
        return False

    def copy_file(self, name: str, target: Folder, target_name: str) -> str:
        """Copy a small file to ``target_name`` in ``target`` and return the destination path."""
        self._hadoop.FileUtil.copy(
            self._system,
            self._entry(name),
            target._system,
            target._entry(target_name),
            False,
            self._configuration,
        )
        return f"{target.path}/{target_name}"


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")
        self._made = self._path_of(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.cancelDeleteOnExit(self._made)
        self._system.delete(self._made, True)
