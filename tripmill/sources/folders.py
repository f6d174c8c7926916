"""Directory helpers and a JSON journal for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_RECORD_NAME = "{:010d}.json"


@dataclass(frozen=True)
class Folder:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified path, which resolves identically in every application."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toString()

    def escaped_uri(self) -> str:
        """Return the fully qualified path, percent-encoded for libraries that parse it as a URI."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._open()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        file_system, path = self._open()
        return file_system.isFile(path)

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        file_system, path = self._open()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def count(self, pattern: str) -> int:
        """Count the files and directories under this path that match a glob pattern."""
        file_system, path = (self / pattern)._open()
        return len(file_system.globStatus(path) or ())

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        file_system, path = (self / name)._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_temporary(self) -> None:
        """Create the directory, which must not exist yet, and delete it on application exit."""
        file_system, path = self._open()
        if file_system.exists(path):
            raise FileExistsError(f"{self.path} was not made by this run")
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator["Folder"]:
        """Yield a new temporary subdirectory, deleting it only if the block succeeds."""
        temp_dir = self / f"{prefix}{uuid.uuid4().hex}"
        file_system, path = temp_dir._open()
        file_system.mkdirs(path)
        yield temp_dir
        file_system.delete(path, True)

    def move_to(self, target: "Folder") -> None:
        """Move this path to `target`, which must not exist, with a single rename."""
        file_system, path = self._open()
        _, target_path = target._open()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise FileExistsError(f"Another job has just written {target.path}")

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        file_system, path = temp_file._open()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _open(self) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path objects, which PySpark has no wrapper for."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


@dataclass(frozen=True)
class Journal:
    """A log of numbered JSON records that persists a job's schema or progress between runs."""

    folder: Folder

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        record_count = self._size()
        return self._record(record_count) if record_count else None

    def records(self, after: int = 0) -> list[dict]:
        """Return the records with a sequence number greater than `after`, oldest first."""
        return [self._record(seq_num) for seq_num in range(after + 1, self._size() + 1)]

    def add(self, record: dict) -> None:
        """Append a record, serializing dates and other non-JSON values as strings."""
        file_name = _RECORD_NAME.format(self._size() + 1)
        self.folder.create_text(file_name, json.dumps(record, default=str))

    def _size(self) -> int:
        return self.folder.count("*.json")

    def _record(self, seq_num: int) -> dict:
        return json.loads(self.folder.read_text(_RECORD_NAME.format(seq_num)))
