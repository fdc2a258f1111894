"""File system operations missing from the DataFrame API, using Spark's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return a ``pyarrow.fs``-compatible URI for use in executor tasks."""
        return re.sub("^s3[an]:", "s3:", self.uri())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names matching a glob pattern; empty if the folder does not exist."""
        file_system, path = (self / pattern)._resolve()
        return sorted(
            entry.getPath().getName() for entry in file_system.globStatus(path) or ()
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / name)._resolve()
        file_system.create(path).close()

    @contextmanager
    def temporary(self, marker: str = "_SUCCESS") -> Iterator["Folder"]:
        """Yield a randomly named subfolder and delete it if the ``with`` block succeeds.

        The ``marker`` file is deleted first, so a partially deleted folder never looks complete.
        """
        temp_folder = self / uuid.uuid4().hex
        yield temp_folder
        for target in (temp_folder / marker, temp_folder):
            file_system, path = target._resolve()
            file_system.delete(path, True)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
