"""Read directories of EML files, each containing one message."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mailscope.sources.listing import ArrowStorage, list_files

_BATCH_BYTES = 8 << 20


def read_eml(spark: SparkSession, path: str) -> DataFrame:
    """Return one row (``path``, ``raw_bytes``) per file at or below ``path``, even if it is empty.

    Only checksum files and known marker files such as ``_SUCCESS`` are skipped.
    """
    return list_files(spark, path).mapInArrow(
        _read_files, "path string, raw_bytes binary"
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    storage = ArrowStorage()
    rows = []
    buffered_bytes = 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with storage.open(path) as stream:
            rows.append({"path": path, "raw_bytes": stream.read()})
        buffered_bytes += len(path) + len(rows[-1]["raw_bytes"])
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
