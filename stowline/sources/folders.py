"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self.path = str(path).rstrip("/")
        self._location = self._hadoop.Path(self.path)
        self._files = self._location.getFileSystem(self._settings)

    def _entry(self, name: str):
        return self._hadoop.Path(self._location, name)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way in any process."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 0
        )
        try:
            context.rename(temp_path, self._entry(name), no_overwrite)
        except Py4JJavaError as error:
            if self._files.delete(temp_path, False) and self.holds(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise

    def remove(self) -> None:
        """Delete this folder recursively. Only use this on a folder that the caller created."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._location)
