"""DataFrame helpers shared by the corpus operators. None of them require Python workers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from mailscope.scratch import stage_as_parquet
from mailscope.session import PlanThreshold, temporary_settings

# Maximum in-memory size at which a materialised table is broadcast.
BROADCAST_BYTES = PlanThreshold("spark.mailscope.broadcastBytes", 32 << 20)

# Approximate hash join memory for a row with a few numeric columns.
_NARROW_ROW_BYTES = 128
# A Bloom filter of 2**26 bits takes at most 2**20 rows of two numeric columns.
_FILTER_BITS = 26


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` in shared storage, clean up their shuffle files and read them back."""
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with temporary_settings(rows.sparkSession, settings):
        return stage_as_parquet(rows, label)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing nulls with an empty string."""
    return coalesce("text", lit("")).alias("text")


def row_key(*extra_columns: str) -> Column:
    """Return a non-null join key, ``key``, that distinguishes different texts with the same id."""
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_columns))
    # Cast to the exact type the key has once materialised, so joins can reuse a partitioning on it.
    return key.cast("struct<doc_id: bigint, content: bigint>").alias("key")


def to_keyed_rows(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ``row_key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key(*extra_columns), struct("*").alias("row"))


def broadcast_if_small(
    stored_df: DataFrame, extra_bytes: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialised table if its size is within ``BROADCAST_BYTES``.

    ``extra_bytes`` is the size of each row beyond a few numeric columns.
    """
    row_bytes = lit(_NARROW_ROW_BYTES) + (0 if extra_bytes is None else extra_bytes)
    total_bytes = stored_df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return (
        broadcast(stored_df)
        if total_bytes <= BROADCAST_BYTES.get(stored_df.sparkSession)
        else stored_df
    )


def bloom_prefilter(rows: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``column`` value may occur in ``lookup_df``, without shuffling ``rows``.

    False positives are possible. Values are hashed into a fixed-size Bloom filter, so the broadcast
    size is bounded regardless of how many there are.
    """
    bit_index = shiftrightunsigned(xxhash64(column), 64 - _FILTER_BITS)
    slot = shiftright(bit_index, 6)
    bit_offset = bit_index.bitwiseAND(63).cast("int")
    bloom_filter = lookup_df.groupBy(slot.alias("_slot")).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_offset)).alias(
            "_bits"
        )
    )
    joined = rows.join(broadcast(bloom_filter), slot == col("_slot"))
    return joined.filter(bit_get("_bits", bit_offset) == 1).drop("_slot", "_bits")


def with_range_blocks(
    stored_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into blocks of roughly equal size and add the partition id as ``block``.

    The result is materialised so that the range boundaries stay fixed even if executors are lost.
    """
    partitioned = stored_df.repartitionByRange(*order_by)
    return store(partitioned.withColumn("block", spark_partition_id()), "blocks")


def with_running_total(
    blocks: DataFrame, value: Column, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the inclusive running total of ``value`` to the output of ``with_range_blocks``.

    Each block is summed independently, so the single-partition window sees only one row per block.
    """
    block_totals = blocks.groupBy("block").agg(F.sum(value).alias("_total"))
    block_offset = F.sum("_total").over(Window.orderBy("block")) - col("_total")
    block_window = Window.partitionBy("block").orderBy(*order_by)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    joined = blocks.join(
        broadcast(block_totals.select("block", block_offset.alias("_before"))), "block"
    )
    return joined.withColumn(
        name, col("_before") + F.sum(value).over(running_window)
    ).drop("_before")
