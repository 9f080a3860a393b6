"""Reports on the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length, lit, percentile_approx

from mailscope.operators import messages as views
from mailscope.operators.tables import preview, profile_columns
from mailscope.schemas import MESSAGE_SCHEMA
from mailscope.scratch import new_scratch_path
from mailscope.sources.stored import VersionedTable
from mailscope.sources.tables import read_table

LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def preview_messages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` messages with the lowest IDs."""
    return preview(read_table(spark, tables_dir, "mail_messages"), n, ["msg_id"])


def profile_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile column types and non-empty counts for three subsets of the message table.

    The subsets are all messages, those with text, and those with both a sender and recipients.
    """
    subsets = {
        "all": lit(True),
        "content": views.has_text(),
        "addressed": views.is_addressed(),
    }
    return profile_columns(read_table(spark, tables_dir, "mail_messages"), subsets)


def message_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the text of each non-empty message with its row index in the full table."""
    return views.message_content(read_table(spark, tables_dir, "mail_messages"))


def addressed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the address fields of messages that have both From and To, as the graph requires."""
    messages = read_table(spark, tables_dir, "mail_messages")
    return views.filter_addressed_messages(messages).drop("date_header")


def dated_messages(table_dir: str) -> VersionedTable:
    """Return the month-partitioned table that :func:`dated_message_table` writes."""
    schema = f"{MESSAGE_SCHEMA}, sent_at timestamp, sent_month string"
    return VersionedTable(table_dir, schema, partition_by=["sent_month"])


def dated_message_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all messages with parsed timestamps, partitioned by month.

    Returns the ID, timestamp and month of each message. Rerunning with the same directory
    overwrites the rows, or skips the write if they are unchanged. The output defaults to the
    shared scratch directory.
    """
    dated_df = views.with_sent_time(read_table(spark, tables_dir, "mail_messages"))
    table = dated_messages(output_dir or new_scratch_path(spark, "dated-messages"))
    table.refresh(dated_df)
    return table.read(spark).select("msg_id", "sent_at", "sent_month")


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count and approximate length quantiles of non-empty messages per month."""
    non_empty_df = read_table(spark, tables_dir, "mail_messages").filter(
        views.has_text()
    )
    quantiles = percentile_approx(
        length("message").cast("bigint"),
        list(LENGTH_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(LENGTH_QUANTILES)
    )
    by_month = views.with_sent_time(non_empty_df).groupBy("sent_month")
    return by_month.agg(count("*").alias("messages"), *quantile_cols)
