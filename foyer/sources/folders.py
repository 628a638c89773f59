"""File utilities for any file system that Spark is configured to use."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including scheme and authority."""
        return self._root.toString()

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without scheme or authority."""
        return self._root.toUri().getPath()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists in this folder."""
        return self._files.exists(self._new_path(self._root, name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def descendants(self, pattern: str) -> list[str]:
        """Return the relative paths of entries that match a glob pattern."""
        statuses = (
            self._files.globStatus(
                self._new_path(f"{escape_glob(self.uri())}/{pattern}")
            )
            or []
        )
        return [
            status.getPath().toString().removeprefix(f"{self.uri()}/")
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._new_path(self._root, f".{uuid4().hex}")
        target_path = self._new_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        temp_dir = self._new_path(self._root, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new temporary subfolder and delete it when the context exits."""
        temp_dir = self._new_path(self.make_temporary(prefix))
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
            self._files.cancelDeleteOnExit(temp_dir)
