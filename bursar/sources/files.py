"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class HadoopDirectory:
    """A location on a Hadoop file system. Paths passed to its methods are relative to that location."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._path(""))

    def matches(self, pattern: str = "") -> bool:
        """Return whether any path matches the glob `<location>/<pattern>`."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob `pattern`."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._path(pattern))
        paths = _to_string_list(
            self._spark,
            self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses),
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def partitions(self, column: str) -> list[str]:
        """Return the paths of the `column=value` partition directories, at any partition depth."""
        # A streaming sink's contents are defined by its metadata log, not by a directory listing.
        pattern = (
            None if self.is_file() or self.exists("_spark_metadata") else "[^._]*=*"
        )
        while pattern and (names := self.names(pattern)):
            if partition_paths := [
                self / name for name in names if f"/{column}=" in f"/{name}"
            ]:
                return partition_paths
            pattern += "/[^._]*=*"
        return []

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self / name} was written by another job")

    def _path(self, name: str):
        return self._hadoop_path(self / name)


def input_files(df: DataFrame) -> list[str]:
    """Return the same result as `df.inputFiles()` without making one JVM call per file."""
    return _to_string_list(df.sparkSession, df._jdf.inputFiles())


def _to_string_list(spark: SparkSession, java_array) -> list[str]:
    return (
        spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0").split("\0")
        if java_array
        else []
    )
