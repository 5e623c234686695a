"""Reader for a landing folder with one file per object, as written by external uploaders.

The folder can change during a job: files may be deleted between listing and reading, or fail to
open. Spark's file sources then either fail the job or silently skip the file. They also hold all
file names on the driver and ignore zero-byte files. Here, tasks list and open the files directly
through Arrow file systems, and each failure is returned as a row.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from farewatch.operators.frames import union_by_name
from farewatch.schemas import BIGINT, BOOLEAN, TIMESTAMP_NTZ, TEXT, struct_of
from farewatch.session import materialize, materialize_with_metrics
from farewatch.sources.files import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST = struct_of(
    object_key=TEXT,
    size_bytes=BIGINT,
    modified_at=TIMESTAMP_NTZ,
    read_fault=TEXT,
    error=TEXT,
)
_LISTING_SCHEMA = StructType([*MANIFEST, *struct_of(is_folder=BOOLEAN)])
_CONTENT_SCHEMA = StructType([*MANIFEST, *struct_of(body=BinaryType())])

_CALLS_PER_TASK = 2_000
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 8 << 20
_EPOCH = datetime(1970, 1, 1)
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

FileSystemFactory = Callable[[str], tuple[fs.FileSystem, str]]


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, host, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


class LandingFolder:
    """A read-only view of the files under ``root``, keyed by relative path.

    Names starting with ``_`` or ``.`` are ignored. Each task calls ``fs_factory`` with the root
    URI; pass a custom factory if the store needs a non-default endpoint or credentials.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fs_factory: FileSystemFactory = open_file_system,
    ):
        self._spark = spark
        self._uri = Folder(spark, root).uri()
        self._open_system = fs_factory

    def manifest(self) -> DataFrame:
        """Materialize one row per file: ``object_key``, ``size_bytes`` and ``modified_at`` in UTC.

        Folders at the same depth are listed in parallel, and only counts reach the driver. No file
        is opened. A folder that cannot be listed gets its own row with ``read_fault`` and ``error``
        set, except for the root, which raises ``OSError``. A name that is not valid UTF-8 also gets
        an error row, with the invalid bytes escaped.
        """
        folders_df = self._spark.sql("SELECT '' AS object_key")
        num_folders = 1
        level_dfs = []
        while num_folders:
            level_df, metrics = materialize_with_metrics(
                self._map(folders_df, num_folders, 0, _list_folder, _LISTING_SCHEMA),
                "listing",
                folders=F.count_if("is_folder"),
                files=F.count_if(~F.col("is_folder")),
                root_error=F.max(F.when(F.col("object_key") == "", F.col("error"))),
            )
            if metrics.get("root_error"):
                raise OSError(f"Cannot list {self._uri}: {metrics['root_error']}")
            folders_df = level_df.where("is_folder")
            num_folders = metrics.get("folders")
            # Skip levels that contain only folders; each would add a scan to every manifest query.
            if metrics.get("files") or not num_folders:
                level_dfs.append(level_df.where("NOT is_folder").drop("is_folder"))
        return union_by_name(level_dfs)

    def read(self, manifest_df: DataFrame | None = None) -> DataFrame:
        """Read the ``body`` of each file in ``manifest_df``, which defaults to a new manifest.

        ``read_fault`` is ``vanished`` for a missing file and ``read_error`` for one that cannot be
        opened or fully read. Both have an ``error`` and a null body. The result is materialized,
        so every downstream action sees the same files.
        """
        manifest_df = (self.manifest() if manifest_df is None else manifest_df).select(
            *MANIFEST.names
        )
        num_files, total_bytes = manifest_df.agg(
            F.count("*"), F.sum("size_bytes")
        ).first()
        content_df = self._map(
            manifest_df, num_files, total_bytes or 0, _read_file, _CONTENT_SCHEMA
        )
        return materialize(
            content_df.withColumn("body", F.col("body").cast("string")), "landed-files"
        )

    def _map(
        self,
        df: DataFrame,
        num_rows: int,
        total_bytes: int,
        func: Callable,
        schema: StructType,
    ) -> DataFrame:
        """Flat-map ``func`` over ``df``, sizing tasks by ``num_rows`` and ``total_bytes``."""
        connect = partial(self._open_system, self._uri)
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = connect()
            entries = (entry for batch in batches for entry in batch.to_pylist())
            rows = (row for entry in entries for row in func(file_system, root, entry))
            return _to_record_batches(rows, arrow_schema)

        parallelism = min(num_rows, self._spark.sparkContext.defaultParallelism)
        num_tasks = max(
            1, parallelism, num_rows // _CALLS_PER_TASK, total_bytes // _BYTES_PER_TASK
        )
        return df.repartition(num_tasks, "object_key").mapInArrow(
            process_partition, schema
        )


def _list_folder(system: fs.FileSystem, root: str, folder: dict) -> Iterator[dict]:
    prefix = folder["object_key"] and f"{folder['object_key']}/"
    try:
        entries = system.get_file_info(fs.FileSelector(f"{root}/{prefix}"))
    except OSError as error:
        yield {**folder, **_error_fields(error), "is_folder": False}
        return
    for entry in entries:
        try:
            name, error_info = entry.base_name, {}
        except UnicodeDecodeError as error:
            name, error_info = error.object.decode(
                errors="backslashreplace"
            ), _error_fields(error)
        if not name.startswith(("_", ".")):
            yield {
                **error_info,
                "object_key": prefix + name,
                "size_bytes": entry.size,
                "modified_at": _EPOCH
                + timedelta(microseconds=(entry.mtime_ns or 0) // 1000),
                "is_folder": entry.type == fs.FileType.Directory and not error_info,
            }


def _read_file(system: fs.FileSystem, root: str, file: dict) -> Iterator[dict]:
    if file["read_fault"] is None:
        try:
            with system.open_input_stream(
                f"{root}/{file['object_key']}", None
            ) as stream:
                file["body"] = stream.read()
        except OSError as error:
            file |= _error_fields(error)
    yield file


def _error_fields(error: Exception) -> dict[str, str]:
    error_code = "vanished" if isinstance(error, FileNotFoundError) else "read_error"
    return {"read_fault": error_code, "error": f"{type(error).__name__}: {error}"}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("body", b""))
        if buffered_bytes >= _BYTES_PER_BATCH or len(buffer) >= _CALLS_PER_TASK:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
