"""Small-file I/O and directory listing on any file system configured for the Spark session."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from paystrata.errors import ConflictError


class Location:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def on_hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self.on_hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.on_hadoop()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self.on_hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob such as ``*/*``, relative to this location."""
        fs, path = (self / pattern).on_hadoop()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(name.split("/")[-depth:]) for name in matches)

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this path and their total size in bytes."""
        fs, path = self.on_hadoop()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        fs, path = self.on_hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str) -> None:
        """Atomically create a file in this directory. An existing file is never overwritten."""
        fs, temp_path = (self / f"_draft-{uuid4().hex}").on_hadoop()
        _, target_path = (self / name).on_hadoop()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise ConflictError(f"{self.path}/{name} was written by someone else")


class Journal:
    """An append-only sequence of JSON entries, numbered from 1 and stored one per file."""

    def __init__(self, location: Location):
        self.location = location
        self._last: tuple[int, dict | None] = (0, None)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:012d}.json"

    def entry(self, number: int) -> dict:
        """Read one entry. Raise on a corrupt file, since resetting the state would silently reload or lose data."""
        return json.loads((self.location / self._name(number)).read_text())

    def last(self) -> tuple[int, dict | None]:
        """Return the latest ``(number, entry)``, using exponential search to avoid listing a long journal."""
        latest = self._last
        number, step = latest[0], 1
        while step:
            if (self.location / self._name(number + step)).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != latest[0]:
            latest = self._last = (number, self.entry(number))
        return latest

    def add(self, number: int, entry: dict) -> None:
        self.location.create(self._name(number), json.dumps(entry, default=str))
