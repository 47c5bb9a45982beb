"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# By default, a file stream silently skips files more than a week older than the newest file.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class ClusterPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._new_path = self._class("Path")
        path = self._new_path(location)
        self._fs = path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> ClusterPath:
        child = copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def _class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def count_numbered(self, name_format: str, at_least: int = 0) -> int:
        """Count children numbered consecutively from 1, using exponential search."""
        count, step = at_least, 1
        while step:
            if (self / name_format.format(count + step)).exists():
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this folder."""
        statuses = self._fs.globStatus((self / pattern)._path) or []
        prefix = f"{self}/"
        return sorted(
            status.getPath().toString().removeprefix(prefix) for status in statuses
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file or folder that matches the pattern."""
        get_summary = self._fs.getContentSummary
        return {
            name: get_summary((self / name)._path).getLength()
            for name in self.glob(pattern)
        }

    def any_of(self, relative_paths: Iterable[str]) -> str:
        """Build a glob pattern that matches only the given paths under this folder."""
        return f"{self}/{{{','.join(relative_paths)}}}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Create the file atomically. Return False without overwriting if it already exists."""
        temp_path = self / f"../_{uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path.rename_if_free(self)

    def rename_if_free(self, target: ClusterPath) -> bool:
        """Atomically rename to ``target``. Return False and change nothing if it already exists."""
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            self._class("Options$Rename"), 0
        )
        context = self._class("FileContext").getFileContext(
            self._path.toUri(), self._conf
        )
        try:
            context.rename(self._path, target._path, no_overwrite)
        except Py4JJavaError:
            if target.exists() and self.exists():
                return False
            raise
        return True


class TemporaryFolder(ClusterPath):
    """A uniquely named folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/tallylake-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def as_glob(location: str) -> str:
    """Convert a location to a glob pattern so that a file stream also accepts a single file."""
    parent, separator, name = location.rpartition("/")
    return f"{parent}{separator}{{{name}}}"
