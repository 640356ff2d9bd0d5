"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

Folder = str | os.PathLike


class FolderClient:
    """Lists, creates and reads small files within one folder. It never overwrites or deletes."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._java_class = partial(getattr, spark._jvm)
        self._new_path = self._java_class("org.apache.hadoop.fs.Path")
        self._folder = self._new_path(os.fspath(folder))
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        """The fully qualified folder path, including the scheme."""
        return self._system.makeQualified(self._folder).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._folder, name))

    def matching(self, pattern: str) -> list[str]:
        """List the paths matching a glob. They are fetched from the JVM as one string to avoid a Py4J call per path."""
        statuses = self._system.globStatus(self._new_path(self._folder, pattern))
        if not statuses:
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._java_class("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def create(self, name: str, text: str = "") -> None:
        stream = self._system.create(self._new_path(self._folder, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def settle(self, name: str, default_factory: Callable[[], object]) -> str:
        """Get a named folder property, creating it on first use. It is stored in a file name, so the write is atomic."""
        if not self.matching(f"_{name}=*"):
            self.create(f"_{name}={default_factory()}")
        return self.matching(f"_{name}=*")[0].rpartition("=")[2]

    def read(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
