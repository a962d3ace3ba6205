"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def names_matching(self, pattern: str) -> list[str]:
        """Return the sorted entry names in this directory that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def uri(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` atomically by renaming a temporary file. The target must not already exist."""
        if self.exists():
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path):
            raise OSError(f"Could not create {self.path}")

    @contextmanager
    def new_folder(self, prefix: str, *, keep: bool = True) -> Iterator["OwnFolder"]:
        """Create a uniquely named subdirectory. It is deleted on exit if the block raises or `keep` is false."""
        folder = OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        should_keep = False
        try:
            yield folder
            should_keep = keep
        finally:
            if not should_keep:
                folder.remove()

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(SharedPath):
    """A directory created by `new_folder` in this process. This is the only path type that supports deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
