"""File utilities for any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

# Directories owned by this process. Recursive deletes are restricted to these paths.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by any path or URI that Spark readers accept."""

    spark: SparkSession
    path: str
    parent: "Location | None" = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        if self.parent:
            return self.parent._system
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._handle).getLength()

    def ensure_folder(self) -> None:
        """Create a directory unless the path already exists."""
        if not self.exists():
            self._system.mkdirs(self._handle)

    def stream_pattern(self) -> str:
        """Return this path as a glob pattern, which lets a file stream read a single file too."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}{{{name}}}"

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus((self / pattern)._handle) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def read_text(self) -> str:
        """Read the whole file as UTF-8 text. Intended for small files."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically. Raise `FileExistsError` rather than overwrite it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            self._system.delete(temp_file._handle, False)
            raise FileExistsError(self.path)

    def move_to(self, target: "Location") -> None:
        """Rename this file to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise FileExistsError(target.path)

    def new_folder(self, prefix: str) -> "Location":
        """Return a unique subdirectory path, registered so this process may delete it later."""
        directory = self / f"{prefix}-{uuid.uuid4().hex[:16]}"
        _own_folders.add(directory.path)
        return directory

    def _is_own(self) -> bool:
        segments = self.path.split("/")
        ancestors = ("/".join(segments[:end]) for end in range(1, len(segments) + 1))
        return ".." not in segments and not _own_folders.isdisjoint(ancestors)

    def remove_if_own(self) -> bool:
        """Delete this directory if it is at or under a `new_folder` path; return True if so."""
        if not self._is_own():
            return False
        self._system.delete(self._handle, True)
        _own_folders.discard(self.path)
        return True

    def remove_on_exit_if_own(self) -> None:
        """Like `remove_if_own`, but defer deletion until the application exits."""
        if self._is_own():
            self._system.deleteOnExit(self._handle)
