"""Reports on raw email files and other unprocessed text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from mailscope.functions import markup
from mailscope.functions.text import clean_body, flatten_whitespace
from mailscope.operators import address_book as names
from mailscope.operators import digests, edges, messages, threads
from mailscope.sources.mbox import read_mbox_column
from mailscope.sources.tables import read_table_balanced, read_table


def _read_raw_mail(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Read the raw EML files. Deduplication is deferred until the rows are smaller."""
    files = read_table_balanced(spark, tables_dir, "eml_files")
    return files.select("file_id", *columns, "raw_bytes")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the date, address headers, subject and plain-text body of each message file."""
    return messages.decode_messages(_read_raw_mail(spark, tables_dir)).dropDuplicates(
        ["file_id"]
    )


def full_text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each file's text with Unicode and punctuation intact, falling back to HTML."""
    return messages.extract_full_text(_read_raw_mail(spark, tables_dir)).dropDuplicates(
        ["file_id"]
    )


def header_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract all addresses from the From and To headers of each message file."""
    headers = messages.extract_headers(_read_raw_mail(spark, tables_dir))
    return messages.extract_header_addresses(headers, "file_id").distinct()


def parse_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the files per folder that cannot be dated, added to the graph or fully parsed."""
    files = messages.flag_parse_losses(
        _read_raw_mail(spark, tables_dir, "folder")
    ).distinct()
    loss_counts = [count_if(flag).alias(flag) for flag in messages.PARSE_LOSS_FLAGS]
    return files.groupBy("folder").agg(count("*").alias("file_count"), *loss_counts)


def edges_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count sender-recipient links by recipient type (To, Cc and Bcc)."""
    headers = messages.extract_headers(_read_raw_mail(spark, tables_dir))
    return edges.count_links_by_recipient_type(headers, "file_id")


def mail_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each message file to a thread based on its reply headers."""
    return threads.find_threads(
        messages.extract_headers(_read_raw_mail(spark, tables_dir)), "file_id"
    )


def reply_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reply count and response times of each address."""
    return threads.reply_times(
        messages.extract_headers(_read_raw_mail(spark, tables_dir)), "file_id"
    )


def attachment_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the name, type, size and checksum of every attachment in each message file."""
    return messages.extract_attachments(_read_raw_mail(spark, tables_dir)).distinct()


def address_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each address to its most common display name and that name's primary address."""
    return names.build_address_book(_read_raw_mail(spark, tables_dir), "file_id")


def _split_mailboxes(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    mailboxes = read_table(spark, tables_dir, table)
    unpacked = read_mbox_column(mailboxes, "mailbox_id", "gzip_bytes", loose=True)
    return digests.split_digests(unpacked.balanced()).drop("parse_error")


def split_list_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like :func:`split_digests`, but for mailing list mailboxes."""
    return _split_mailboxes(spark, tables_dir, "list_mailboxes")


def split_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse mailboxes into a message table, splitting digests and attached emails into rows.

    An mbox envelope line starts a new message even if the preceding blank line is missing.
    """
    return _split_mailboxes(spark, tables_dir, "mailboxes")


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each HTML page to a single line of text, preserving nulls."""
    pages = read_table_balanced(spark, tables_dir, "pages")
    text = col("text")
    return pages.select(
        "page_id", markup.html_to_text(col("html")).alias("text")
    ).select(
        "page_id", when(text.isNotNull(), flatten_whitespace(text)).alias("page_text")
    )


def clean_body_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document as one line (``flat_text``) and as a cleaned body (``clean_text``)."""
    documents = read_table_balanced(spark, tables_dir, "documents")
    flattened = documents.select(
        "doc_id", flatten_whitespace(col("text")).alias("flat_text")
    )
    return flattened.withColumn("clean_text", clean_body(col("flat_text")))
