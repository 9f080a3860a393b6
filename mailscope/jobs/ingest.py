"""Ingest mailboxes and message files into the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from mailscope.operators import digests
from mailscope.operators.messages import parse_messages
from mailscope.sources import delimited
from mailscope.sources.eml import read_eml
from mailscope.sources.mbox import RAW_TABLE_OPTIONS, read_mbox
from mailscope.sources.tables import write_table


def unpack_mailboxes(
    spark: SparkSession, mailbox_path: str, output_dir: str
) -> DataFrame:
    """Split mailboxes into individual messages and store their raw bytes for parallel processing.

    Writes the Parquet table ``raw_messages`` and the report ``unreadable_mailboxes``. Returns a
    manifest of the stored messages: ``path``, ``msg_no``, ``size_bytes`` and ``sha256``.
    """
    mailboxes = read_mbox(spark, mailbox_path)
    mailboxes.unreadable.write.json(f"{output_dir}/unreadable_mailboxes")
    raw_df = write_table(
        mailboxes.messages, f"{output_dir}/raw_messages", **RAW_TABLE_OPTIONS
    )
    return raw_df.select(
        "path",
        "msg_no",
        octet_length("raw_bytes").cast("bigint").alias("size_bytes"),
        sha2("raw_bytes", 256).alias("sha256"),
    )


def load_mailbox_messages(
    spark: SparkSession, mailbox_path: str, output_dir: str, split_digests: bool
) -> DataFrame:
    """The parsed mail of mailboxes. Writes only the report ``unreadable_mailboxes``."""
    mailboxes = read_mbox(spark, mailbox_path, loose=split_digests)
    mailboxes.unreadable.write.json(f"{output_dir}/unreadable_mailboxes")
    parse = digests.split_digests if split_digests else parse_messages
    return parse(mailboxes.balanced())


def parse_mailboxes(
    spark: SparkSession,
    mailbox_path: str,
    output_dir: str,
    *,
    split_digests: bool = False,
) -> DataFrame:
    """Parse mailboxes into the message table, keyed by ``path`` and ``msg_no``, and return it.

    Writes the same outputs as :func:`parse_mail_dump`, plus the report ``unreadable_mailboxes``.
    With ``split_digests``, loosely formatted messages and digest members each get their own row,
    with a ``member_no`` and an ``origin``.
    """
    messages_df = load_mailbox_messages(spark, mailbox_path, output_dir, split_digests)
    return _write_messages(messages_df, output_dir)


def parse_mail_dump(spark: SparkSession, eml_path: str, output_dir: str) -> DataFrame:
    """Parse a directory of message files into the message table, keyed by ``path``, and return it.

    Writes the table as Parquet (``message_table``) and as pipe-delimited files (``messages``).
    Messages with parse errors stay in the table and are also reported in ``damaged_messages``.
    """
    return _write_messages(parse_messages(read_eml(spark, eml_path)), output_dir)


def _write_messages(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    messages_df = write_table(parsed_df, f"{output_dir}/message_table")
    delimited.write_delimited(
        messages_df, f"{output_dir}/messages", delimited.MESSAGES_FORMAT
    )
    errors_df = messages_df.filter(col("parse_error").isNotNull()).drop(
        *delimited.MESSAGES_FORMAT.columns
    )
    errors_df.write.json(f"{output_dir}/damaged_messages")
    return messages_df.drop("parse_error")
