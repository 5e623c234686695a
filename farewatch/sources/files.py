"""Directory listing and small text file I/O through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def new_staging_name() -> str:
    """Generate a unique staging name that Spark's readers ignore."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A folder on any Hadoop file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_type = self._hadoop.Path
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches the glob ``pattern``, if any.

        Only that name is transferred from the JVM to Python.
        """
        sorted_matches = self._system.globStatus(self._child(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def check_overwrite(self, suffix: str) -> None:
        """Raise if the folder contains anything but previous Spark output with this ``suffix``."""
        if len(self._entries()) != len(self._entries(f"{{part-*{suffix}*,_*}}")):
            raise FileExistsError(
                f"{self.uri()} holds other files than an earlier output"
            )

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._system.exists(self._child(name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        staging_name = new_staging_name()
        stream = self._system.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.adopt(staging_name, name):
            raise FileExistsError(f"{self.uri()}/{name}")

    def adopt(self, source: str, name: str) -> bool:
        """Rename the staged entry ``source`` to ``name`` and return ``True``.

        If ``name`` already exists, delete ``source`` and return ``False``.
        """
        if not self.holds(name) and self._system.rename(
            self._child(source), self._child(name)
        ):
            return True
        if not self.holds(name):
            raise OSError(f"Cannot rename {source} to {name} in {self.uri()}")
        self._system.delete(self._child(source), True)
        return False

    def _entries(self, pattern: str = "*") -> Sequence:
        if not self._system.exists(self._path):
            return []
        return self._system.listStatus(self._path, self._hadoop.GlobFilter(pattern))

    def _child(self, name: str):
        return self._path_type(self._path, name)
