"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import SparkSession


def _escape_glob(text: str) -> str:
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.location}/{name}"

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        if not self.has("."):
            return []
        statuses = self._files.listStatus(self._path(self.location))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM, because fetching thousands of them individually over Py4J takes seconds.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def has(self, name: str) -> bool:
        """Return whether a path relative to this directory exists."""
        return self._files.exists(self._path(self.child(name)))

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._path(self.child(name)), False).close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file, overwriting it if it exists."""
        stream = self._files.create(self._path(self.child(name)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file, or return an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._files.open(self._path(self.child(name)))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the directory recursively. Only use on one the caller named and created earlier in the same run."""
        self._files.delete(self._path(self.location), True)

    def as_stream_source(self) -> str:
        """Return a path that a file stream source accepts. A single file must be given as a glob pattern."""
        if not self._files.isFile(self._path(self.location)):
            return self.location
        parent, slash, name = self.location.rpartition("/")
        return f"{_escape_glob(parent)}{slash}{{{_escape_glob(name)}}}"
