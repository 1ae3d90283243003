"""Small-file I/O through the session's Hadoop FileSystem. Data files are handled by Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the location is a file rather than a folder."""
        return self._files.isFile(self._path(""))

    def names(self, subfolder: str = "") -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(subfolder))
        )

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"Another writer created {self.location}/{name} first."
            )


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under `parent` and delete it on exit."""
    folder = Folder(spark, f"{parent}/tillcast-{uuid.uuid4().hex}")
    folder._files.mkdirs(folder._path(""))
    try:
        yield folder.location
    finally:
        folder._files.delete(folder._path(""), True)
