"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailscope.scratch import cleared_afterwards, publish_if_absent, stage_as_parquet
from mailscope.session import temporary_settings

# A Python worker holds several copies of each Arrow batch and retains that memory until it exits.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1 << 20


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir``, using a schema from ``schemas``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(source_dir)


def append_rows(
    rows: DataFrame, table_dir: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once. Read it with ``spark.read.parquet``."""
    writer = rows.writeStream.format("parquet").option("path", table_dir)
    return _start_query(rows.sparkSession, writer, table_dir, interval)


def start_foreach_batch(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    table_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its ID. A restart may replay the last batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with cleared_afterwards(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = rows.writeStream.foreachBatch(process_with_cleanup)
    return _start_query(rows.sparkSession, writer, table_dir, interval)


def append_batches(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`append_rows`, but first apply a ``transform`` that may use any batch operation.

    Each micro-batch is written atomically and exactly once to its own ``batch_no`` partition.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be fully consumed, or its state is not committed.
        spark = batch_df.sparkSession
        staged_df = stage_as_parquet(batch_df, "batch")
        partition_dir = f"{table_dir}/batch_no={batch_id}"
        publish_if_absent(
            spark,
            partition_dir,
            lambda temp_dir: transform(staged_df).write.parquet(temp_dir),
        )

    return start_foreach_batch(rows, append_batch, table_dir, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, table_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or if None, processes the backlog and stops.

    Arrow batches sent to Python stay small regardless of input volume, unless the session
    configures their size. A query retains the settings it was started with.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    arrow_batch_bytes = spark.conf.get(_ARROW_BATCH_SETTING, str(_ARROW_BATCH_BYTES))
    with temporary_settings(spark, {_ARROW_BATCH_SETTING: arrow_batch_bytes}):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{table_dir}/_checkpoint"
        )
