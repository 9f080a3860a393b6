"""Incrementally upsert new and redelivered files into a stored message table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from mailscope.operators.messages import parse_messages
from mailscope.schemas import MESSAGE_COLUMNS, MESSAGE_FIELDS_SCHEMA
from mailscope.sources.stored import VersionedTable

_PATH_COLUMNS = ("folder", "file_name")
_SCHEMA = f"folder string, file_name string, file_id bigint, modified_at timestamp, {MESSAGE_FIELDS_SCHEMA}"


def newest_per_path(messages: DataFrame) -> DataFrame:
    """Return the latest record per path by ``modified_at``, breaking ties by max ``file_id``."""
    latest_record = F.max(struct("modified_at", "file_id", *MESSAGE_COLUMNS)).alias(
        "newest"
    )
    latest_df = (
        messages.groupBy(*_PATH_COLUMNS)
        .agg(latest_record)
        .select(*_PATH_COLUMNS, "newest.*")
    )
    return latest_df.select(*_PATH_COLUMNS, "file_id", "modified_at", *MESSAGE_COLUMNS)


def get_delivered_messages_table(table_dir: str) -> VersionedTable:
    """Return the message table that :func:`merge_deliveries` maintains, with one row per path."""
    return VersionedTable(table_dir, _SCHEMA, combine=newest_per_path)


def merge_deliveries(deliveries: DataFrame, table: VersionedTable) -> None:
    """Upsert a batch of ``EML_FILE_SCHEMA`` rows into the table.

    New paths are inserted and newer versions replace stored ones. Older versions are ignored, so
    the merge is idempotent and batches may arrive out of order.
    """
    table.merge(parse_messages(deliveries).drop("parse_error"))
