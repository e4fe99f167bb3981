"""Small-file I/O and directory listings on any file system Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def names(self, relative_path: str = ".") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        entries = (
            self._system.listStatus(self._at(relative_path))
            if self.exists(relative_path)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(relative_path))

    def read_text(self, relative_path: str) -> str:
        """Read a small file into memory as text."""
        stream = self._system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically; raise `FileExistsError` if it already exists."""
        target_path = self._at(relative_path)
        temp_path = self._path_class(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{relative_path}")

    def remove(self, relative_path: str) -> None:
        """Delete a subdirectory recursively. Use only on directories the caller created."""
        self._system.delete(self._at(relative_path), True)

    def _at(self, relative_path: str):
        return self._path_class(f"{self.path}/{relative_path}")


class Journal:
    """An append-only log of numbered JSON records in a directory, each written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._seen: tuple[int, dict[str, Any]] | None = None

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest sequence number and record, or `(0, {})` if the log is empty."""
        sequence_number = self._seen[0] if self._seen else self._highest_listed()
        while self._folder.exists(_record_file(sequence_number + 1)):
            sequence_number += 1
        if self._seen is None or sequence_number != self._seen[0]:
            text = (
                self._folder.read_text(_record_file(sequence_number))
                if sequence_number
                else "{}"
            )
            self._seen = (sequence_number, json.loads(text))
        return self._seen

    def add(self, sequence_number: int, record: dict[str, Any]) -> None:
        """Write a record; raise `FileExistsError` if another writer already used its number."""
        text = json.dumps(record)
        self._folder.create_text(_record_file(sequence_number), text)
        self._seen = (sequence_number, json.loads(text))

    def _highest_listed(self) -> int:
        record_files = [name for name in self._folder.names() if name.endswith(".json")]
        return int(record_files[-1].removesuffix(".json")) if record_files else 0


def _record_file(sequence_number: int) -> str:
    return f"{sequence_number:010d}.json"
