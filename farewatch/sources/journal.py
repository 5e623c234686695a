"""A commit log that stores a small JSON record as atomically written, numbered versions."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from farewatch.sources.files import Folder

_VERSION_DIGITS = 10


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


class CommitLog:
    """A directory of numbered JSON commits, exposing the latest entry as of when it was opened."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        latest = self._folder.last_name("[0-9]" * _VERSION_DIGITS + ".json")
        self.number = int(latest.removesuffix(".json")) if latest else 0
        self.entry: dict[str, Any] = (
            json.loads(self._folder.read(latest)) if latest else {}
        )

    def write(self, entry: dict[str, Any]) -> None:
        """Commit ``entry`` as the next version, failing if another writer committed it first."""
        try:
            self._folder.publish(
                f"{self.number + 1:0{_VERSION_DIGITS}d}.json", json.dumps(entry)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(f"{error} was written by another job") from error
        self.number += 1
        self.entry = entry
