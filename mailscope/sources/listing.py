"""List and open files on executors, so that no single process holds an archive's full listing.

Spark's built-in readers would also skip empty files and names that start with ``.`` or ``_``,
which would exclude real mail folders such as ``.Sent`` and ``_sent_mail``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from mailscope.scratch import stage_as_parquet
from mailscope.sources.filesystem import glob_paths

# Marker, checksum and metadata files written by Hadoop, Spark, this library and macOS.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|_FOLDER|_COMMITTED|\..+\.crc|\.DS_Store")
_URI_PATTERN = re.compile(r"(?s)([^:]+):(?://([^/]*))?(.*)")
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
)
_ENTRY_SPARK_SCHEMA = "path string, size bigint, is_folder boolean"
# Opening a file costs about as much as reading this many bytes of it.
_OPEN_COST_BYTES = 8 << 10
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_BYTES_PER_TASK = 128 << 20


class ArrowStorage:
    """Accesses files by their Spark paths through Arrow file systems."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}

    def open(self, path: str, buffer_size: int | None = None) -> pa.NativeFile:
        """Open a file for sequential reading, without decompressing it."""
        file_system, arrow_path = self._locate(path)
        return file_system.open_input_stream(arrow_path, None, buffer_size)

    def open_seekable(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        file_system, arrow_path = self._locate(path)
        return file_system.open_input_file(arrow_path)

    def entries(self, directory: str) -> Iterator[dict]:
        """Yield a directory's immediate files and subdirectories, excluding known marker files."""
        file_system, arrow_path = self._locate(directory)
        for entry in file_system.get_file_info(pyarrow.fs.FileSelector(arrow_path)):
            is_dir = entry.type == pyarrow.fs.FileType.Directory
            if (
                is_dir
                or entry.is_file
                and not _MARKER_FILE_PATTERN.fullmatch(entry.base_name)
            ):
                path = f"{directory.rstrip('/')}/{entry.base_name}"
                yield {"path": path, "size": entry.size, "is_folder": is_dir}

    def _locate(self, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups("")
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._roots:
            self._roots[root] = pyarrow.fs.FileSystem.from_uri(root)
        file_system, prefix = self._roots[root]
        return file_system, prefix.rstrip("/") + uri_path


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``size`` of every file at or below ``path``, repartitioned for reading.

    ``path`` may be a glob pattern. The tree is listed breadth-first, with one job per level.
    """
    num_cores = spark.sparkContext.defaultParallelism
    roots = glob_paths(spark, path)
    level_df = spark.createDataFrame(pa.Table.from_pylist(roots, _ENTRY_ARROW_SCHEMA))
    num_dirs = sum(root["is_folder"] for root in roots)
    level_dfs = [level_df]
    cost = sum(root["size"] + _OPEN_COST_BYTES for root in roots)
    while num_dirs:
        dirs_df = level_df.filter("is_folder").select("path")
        if num_dirs > 1:
            dirs_df = dirs_df.repartition(min(num_dirs, num_cores), "path")
        level_df = stage_as_parquet(
            dirs_df.mapInArrow(_list_folders, _ENTRY_SPARK_SCHEMA), "listing"
        )
        aggregates = count_if("is_folder"), zeroifnull(
            F.sum(col("size") + _OPEN_COST_BYTES)
        )
        num_dirs, level_cost = level_df.agg(*aggregates).first()
        level_dfs = [*level_dfs, level_df]
        cost = cost + level_cost

    num_partitions = max(
        min(num_cores, cost // _MIN_BYTES_PER_TASK),
        math.ceil(cost / _MAX_BYTES_PER_TASK),
    )
    files_df = reduce(DataFrame.union, level_dfs).filter(~col("is_folder"))
    return files_df.select("path", "size").repartition(num_partitions, "path")


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    storage = ArrowStorage()
    for batch in batches:
        for directory in batch["path"].to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(storage.entries(directory)), _ENTRY_ARROW_SCHEMA
            )
