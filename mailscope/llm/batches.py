"""Run NumPy code over texts in chunks sized to fit the CPU cache and worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

CHUNK_BYTES = 512 << 10


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive items into slices of about ``target_size`` without splitting any item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def slice_texts_by_bytes(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Split a text column into slices of about ``chunk_bytes`` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_size(sizes + 1, chunk_bytes)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_text_udf(
    func: Callable[..., object], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes a text column and any extra columns in chunks.

    ``func`` receives the texts as UTF-8 bytes and the extra columns as Arrow arrays. It must return
    a list or array with one value per text.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def text_udf(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        chunks = (
            func(
                to_utf8_bytes(texts[row_slice]),
                *(column[row_slice] for column in extra_cols),
            )
            for row_slice in slice_texts_by_bytes(texts, chunk_bytes)
        )
        results = [pa.array(values, arrow_type) for values in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return lambda text, *extra_cols: text_udf(coalesce(text, lit("")), *extra_cols)


def map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. It yields column tuples matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], tuple],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to row chunks sized by ``text``. It returns columns matching ``schema``."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        return (
            func(batch[chunk])
            for chunk in slice_texts_by_bytes(batch["text"], chunk_bytes)
        )

    return map_batches(rows, process_batch, schema)
