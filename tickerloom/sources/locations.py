"""Path utilities for any file system that Spark can read: local, HDFS or an object store.

This module never deletes or overwrites a file.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def declare(self, text: str) -> None:
        """Write ``text`` if the file is missing; otherwise validate that its contents match."""
        if not self.exists():
            self.write_text(text)
        elif (existing_text := self.read_text()) != text:
            raise ValueError(
                f"{self.path} was set up as {existing_text}, not as {text}"
            )

    def save(self, writer: DataFrameWriter, table: str | None = None) -> None:
        """Write to a new directory at this path, registering an external ``table`` if given.

        The directory is marked complete only after Spark commits the write.
        """
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if table:
            writer.saveAsTable(table, mode="errorifexists", path=self.qualified())
        else:
            writer.save(self.path, mode="errorifexists")

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a committed write."""
        return (self / SUCCESS_MARKER).exists()

    def numbered(self, prefix: str) -> list[Location]:
        """List the ``<prefix>=<number>`` subdirectories in ascending numeric order."""
        return [self / f"{prefix}={number}" for number in self._numbers(prefix)]

    def next_numbered(self, prefix: str) -> Location:
        """Return the next ``<prefix>=<number>`` subdirectory after the highest existing one."""
        return self / f"{prefix}={max(self._numbers(prefix), default=-1) + 1}"

    def _numbers(self, prefix: str) -> list[int]:
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch the listing as a single string, since one JVM call per entry is slow.
        jvm = self.spark.sparkContext._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(map(int, re.findall(rf"/{prefix}=([0-9]+)(?:,|}}$)", listing)))

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
