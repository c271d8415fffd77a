"""Directory and small-file operations using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A path accessible to all executors: HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: object) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, prefix: str = "") -> list[str]:
        """List non-hidden entries starting with ``prefix``, sorted; empty if the path is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        visible_names = (name for name in names if not name.startswith((".", "_")))
        return sorted(name for name in visible_names if name.startswith(prefix))

    def largest_file_bytes(self) -> int:
        """Return the largest file size in bytes for this file, directory or glob pattern."""
        file_system, path = self._resolve()
        matches = file_system.globStatus(path) or []
        entries = (
            entry
            for match in matches
            for entry in file_system.listStatus(match.getPath())
        )
        return max((entry.getLen() for entry in entries), default=0)

    def file_stamps(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, size and modification time of each file in this directory."""
        file_system, path = self._resolve()
        for status in file_system.listStatus(path):
            entry = self / status.getPath().getName()
            if status.isDirectory():
                yield from entry.file_stamps()
            else:
                yield str(entry), status.getLen(), status.getModificationTime()

    def make_folder(self) -> None:
        """Create this directory and its parents."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def make_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = temp_dir._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return temp_dir

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as ``create_bytes``."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        parent, name = self._location.rsplit("/", 1)
        temp_file = SharedPath(self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists():
            raise FileExistsError(str(self))
        if not file_system.rename(path, self._resolve()[1]):
            raise OSError(f"could not create {self}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
