"""File listing and small-file I/O on whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a JVM class by its fully qualified name.

    A single lookup avoids resolving the name package by package, which searches every jar.
    """
    return getattr(spark.sparkContext._jvm, class_name)


class Folder:
    """A folder on HDFS, an object store or local disk. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")
        base_path = self._hadoop_path(path)
        self._fs = base_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(base_path).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [
            self._name(status)
            for status in self._fs.globStatus(self._at(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last result of `matching` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._at(pattern))
        return self._name(statuses[-1]) if statuses else None

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of ``name``, or of the whole folder by default."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target exists or on failure."""
        if self.exists(target) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"{self.path}/{target}")

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._at(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def _name(self, status: JavaObject) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
