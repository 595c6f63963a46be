"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from pathlib import PurePosixPath

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def create_empty_file(self) -> None:
        self._files.create(self._path, False).close()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return len(
            PurePosixPath(
                self._files.makeQualified(self._path).toUri().getPath()
            ).parts[1:]
        )

    def move_to(self, destination: "Location") -> None:
        """Rename this directory. An existing destination directory keeps its entries."""
        self._files.rename(self._path, destination._path)


class TemporaryDirectory:
    """A temporary directory that allocates unique subpaths and is deleted on application exit."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str):
        self._spark = spark
        self._root = f"{parent.rstrip('/')}/tastemap-{uuid.uuid4().hex}"
        self._handed_out: set[str] = set()
        root = Location(spark, self._root)
        root._files.mkdirs(root._path)
        root._files.deleteOnExit(root._path)

    def new_path(self, prefix: str) -> str:
        path = f"{self._root}/{prefix}-{uuid.uuid4().hex}"
        self._handed_out.add(path)
        return path

    def remove(self, path: str) -> None:
        """Recursively delete a path allocated by `new_path`. Other paths are ignored."""
        if path in self._handed_out:
            self._handed_out.remove(path)
            location = Location(self._spark, path)
            location._files.delete(location._path, True)
