"""Hadoop FileSystem wrapper for operations that the DataFrame API does not provide."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from fnmatch import fnmatch

from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return self._location.getName()

    def address(self) -> str:
        """Return the fully qualified path, including the scheme and a trailing slash."""
        return self._files.makeQualified(self._location).toString().rstrip("/") + "/"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the files and subdirectories, without recursing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def overlaps(self, other: Folder) -> bool:
        """Return whether the directories are the same or one contains the other."""
        self_path = self.address()
        other_path = other.address()
        return self_path.startswith(other_path) or other_path.startswith(self_path)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, such as a marker or a model."""
        with closing(self._files.create((self / name)._location)) as stream:
            stream.write(bytearray(content))

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        return self.read_bytes(name).decode() if (self / name).exists() else None

    def mark_complete(self) -> None:
        """Write the completion marker to indicate that the directory is fully written."""
        self.write_text(_COMPLETION_MARKER, "")

    def is_complete(self) -> bool:
        return (self / _COMPLETION_MARKER).exists()

    def require_only(self, output_pattern: str) -> None:
        """Raise if the directory contains anything but matching output, markers or staging data."""
        allowed_patterns = (output_pattern, "_*", ".spark-staging-*")
        for name in self.names():
            if not any(fnmatch(name, pattern) for pattern in allowed_patterns):
                raise FileExistsError(
                    f"will not write to {self.path}: it also holds {name!r}"
                )

    def new_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        return child

    def session_child(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        child = self.new_child(prefix)
        self._files.deleteOnExit(child._location)
        return child

    @contextmanager
    def staging_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a new staging subdirectory that is deleted on success and retained on failure."""
        child = self.new_child(prefix)
        yield child
        self._files.delete(child._location, True)
