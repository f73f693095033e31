"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's placeholder for a null or empty value in a partition directory name.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A Hadoop path wrapper for file metadata and small marker files only. Spark reads and writes the data."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def exists(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob pattern."""
        return [
            status.getLen() for status in self._system.globStatus(self._entry(pattern))
        ]

    def write_text(self, name: str, text: str = "") -> None:
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A uniquely named directory created by the current run. This is the only `Folder` type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/govlake-{uuid4().hex}")
        self.create()

    def remove_entry(self, name: str) -> None:
        self._system.delete(self._entry(name), True)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
