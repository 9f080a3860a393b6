"""Versioned Parquet tables that stay readable during batch overwrites and merges."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from mailscope.sources import filesystem

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(full|changes)-[0-9a-f]{32}")
_COMMIT_MARKER = "_COMMITTED"
_MAX_CHANGE_FOLDERS = 32


class _TableVersion(NamedTuple):
    number: int
    path: str


def _compute_checksum(rows: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    columns = sorted(rows.columns)
    row_hash = xxhash64(*columns, *map(isnull, columns))
    hashes_df = rows.select(row_hash.cast("decimal(38)").alias("hash"))
    return hashes_df.agg(count("*"), F.sum("hash")).first()


class VersionedTable:
    """A merge-on-read Parquet table stored as a full snapshot plus subsequent deltas.

    Every write goes to a new directory, which becomes visible only once it has a commit marker.
    An interrupted write therefore leaves the previous version intact, and replaying a batch with
    the same version number is a no-op. The cost of a merge is proportional to the batch size; the
    table is compacted only when the deltas grow too large or too numerous. Concurrent writers are
    not supported.

    Args:
        path: Root directory of the table.
        schema: Table schema as a DDL string.
        combine: Aggregates rows with the same key into one row. The result must not depend on how
            the rows are split into batches. Required by :meth:`merge`.
        partition_by: Partition columns used by :meth:`replace`.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.path = path.rstrip("/")
        self._schema = schema
        self._combine = combine
        self._partition_by = list(partition_by)
        self._written: dict[int, filesystem.ManagedDirectory] = {}

    def version(self, spark: SparkSession) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        active_versions = self._current(spark)
        return active_versions[-1].number if active_versions else -1

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally filtered to the rows that match ``keys``."""
        active_versions = self._current(spark)
        df = self._scan(spark, active_versions)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi").select(*df.columns)
        return self._combine(df) if len(active_versions) > 1 else df

    def read_uncombined(self, spark: SparkSession) -> DataFrame:
        """Read the snapshot and deltas without a shuffle. A key may appear in multiple rows."""
        return self._scan(spark, self._current(spark))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``version`` is already committed."""
        self._write(rows, "full", version)

    def refresh(self, rows: DataFrame) -> None:
        """Like :meth:`replace`, but skip the write if the table contents are unchanged."""
        spark = rows.sparkSession
        if self.version(spark) < 0 or _compute_checksum(rows) != _compute_checksum(
            self.read(spark)
        ):
            self.replace(rows)

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Merge ``rows`` into the table, unless ``version`` is already committed."""
        if self._combine is None or self._partition_by:
            raise ValueError(
                "only an undivided table with a way to combine rows can be merged"
            )
        spark = rows.sparkSession
        active_versions = self._current(spark)
        sizes = [
            filesystem.size_in_bytes(spark, entry.path) for entry in active_versions
        ]
        if sizes and sum(sizes[1:]) < sizes[0] and len(sizes) <= _MAX_CHANGE_FOLDERS:
            self._write(self._combine(rows), "changes", version)
        else:
            union_df = rows.unionByName(self._scan(spark, active_versions))
            self._write(self._combine(union_df), "full", version)

    def _current(self, spark: SparkSession) -> list[_TableVersion]:
        """Return the latest committed snapshot and its subsequent deltas, oldest first."""
        active_versions: list[_TableVersion] = []
        for name in reversed(filesystem.list_child_names(spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if match and filesystem.exists(
                spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                active_versions.insert(
                    0, _TableVersion(int(match[1]), f"{self.path}/{name}")
                )
                if match[2] == "full":
                    break
        return active_versions

    def _scan(self, spark: SparkSession, versions: list[_TableVersion]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            *(version.path for version in versions)
        )

    def _write(self, rows: DataFrame, write_type: str, version: int | None) -> None:
        spark = rows.sparkSession
        active_versions = self._current(spark)
        latest_version = active_versions[-1].number if active_versions else -1
        new_version = latest_version + 1 if version is None else version
        if new_version <= latest_version:
            return
        version_dir = filesystem.ManagedDirectory(
            spark, self.path, f"{new_version:010d}-{write_type}"
        )
        if self._partition_by:
            # Rebalance so that small partitions get one file and skewed ones span many tasks.
            rows = rows.hint("rebalance", *self._partition_by)
        try:
            rows.write.parquet(version_dir.path, partitionBy=self._partition_by)
        except BaseException:
            version_dir.remove()
            raise
        filesystem.write_text_file(spark, f"{version_dir.path}/{_COMMIT_MARKER}")
        self._written[new_version] = version_dir
        # Retain the previous snapshot and its deltas, which readers may still be using. Delete
        # older versions, but only those written by this instance.
        if write_type == "full" and active_versions:
            for expired in [
                number for number in self._written if number < active_versions[0].number
            ]:
                self._written.pop(expired).remove()
