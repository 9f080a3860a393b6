"""Parse raw mail into the message table and derive views of that table.

Operators on raw mail read the column ``raw_bytes`` and pass all other columns through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    size,
    when,
)

from mailscope.functions.addresses import extract_addresses, join_addresses
from mailscope.functions.dates import parse_date_header, to_utc_month
from mailscope.functions.headers import (
    has_non_ascii,
    extract_header_block,
    get_header_value,
)
from mailscope.functions.mime import (
    has_plain_body,
    extract_mime_attachments,
    extract_mime_content,
)
from mailscope.functions.text import compose_message, flatten_whitespace, is_filled
from mailscope.operators.tables import with_row_index

PARSE_LOSS_FLAGS = (
    "no_date",
    "no_sender",
    "no_recipient",
    "no_plain_body",
    "non_ascii",
)


def _metadata_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name != "raw_bytes"]


def extract_headers(raw: DataFrame) -> DataFrame:
    """Replace each raw message with the text of its ``headers``."""
    return raw.select(
        *_metadata_columns(raw), extract_header_block(col("raw_bytes")).alias("headers")
    )


def decode_messages(
    raw: DataFrame, *, without_markup: bool = False, thin_by: str | None = None
) -> DataFrame:
    """Decode raw mail, one output row per input row, after stripping non-ASCII bytes.

    Adds the verbatim ``date_header``, ``from_header`` and ``to_header``, the decoded ``subject``
    and plain-text ``body``, and a ``parse_error`` for malformed mail. Missing values are null.

    ``thin_by`` names a key column for best-effort deduplication: among nearby rows with the same
    key, only the first is decoded and kept.
    """
    dedup_key = None if thin_by is None else col(thin_by)
    content = extract_mime_content(
        col("raw_bytes"), without_markup=without_markup, copy_key=dedup_key
    )
    headers = col("_headers")
    decoded = raw.withColumns(
        {"_headers": extract_header_block(col("raw_bytes")), "_content": content}
    )
    if thin_by is not None:
        decoded = decoded.filter(col("_content.body_source").isNotNull())
    return decoded.select(
        *_metadata_columns(raw),
        get_header_value(headers, "Date").alias("date_header"),
        get_header_value(headers, "From").alias("from_header"),
        get_header_value(headers, "To").alias("to_header"),
        "_content.subject",
        "_content.body",
        "_content.parse_error",
    )


def message_fields() -> list[Column]:
    """Return the four message table columns, computed from decoded mail without markup."""
    return [
        col("date_header"),
        join_addresses(extract_addresses(col("from_header"))).alias("from_addrs"),
        join_addresses(extract_addresses(col("to_header"))).alias("to_addrs"),
        compose_message(col("subject"), col("body")).alias("message"),
    ]


def parse_messages(raw: DataFrame, *, thin_by: str | None = None) -> DataFrame:
    """Build the message table from raw mail, one output row per input row, without a shuffle.

    Adds ``date_header``, the comma-joined ``from_addrs`` and ``to_addrs``, the cleaned ASCII
    ``message`` and ``parse_error``. Mail without a plain-text part yields only its subject. If
    neither of the last two columns is used downstream, Spark skips decoding the bodies.
    ``thin_by`` drops nearby duplicates, as in :func:`decode_messages`.
    """
    decoded = decode_messages(raw, without_markup=True, thin_by=thin_by)
    return decoded.select(*_metadata_columns(raw), *message_fields(), "parse_error")


def extract_full_text(raw: DataFrame) -> DataFrame:
    """Extract a readable ``subject`` and ``body_text``, preserving Unicode and punctuation.

    ``body_source`` records where the text came from: ``plain``, ``html`` or ``none``.
    """
    body = col("_content.body")
    return raw.withColumn(
        "_content", extract_mime_content(col("raw_bytes"), full_text=True)
    ).select(
        *_metadata_columns(raw),
        "_content.subject",
        "_content.body_source",
        when(body.isNotNull(), flatten_whitespace(body)).alias("body_text"),
    )


def extract_attachments(raw: DataFrame) -> DataFrame:
    """Return one row per attachment, numbered within its message.

    Attachments are not included in the message table.
    """
    exploded = posexplode(extract_mime_attachments(col("raw_bytes"))).alias(
        "attachment_no", "attachment"
    )
    metadata_cols = _metadata_columns(raw)
    return raw.select(*metadata_cols, exploded).select(
        *metadata_cols, "attachment_no", "attachment.*"
    )


def extract_header_addresses(headers: DataFrame, key: str) -> DataFrame:
    """Return one row per From or To address in the output of :func:`extract_headers`."""
    header_names = ["from", "to"]
    address_arrays = [
        extract_addresses(get_header_value(col("headers"), name))
        for name in header_names
    ]
    by_header = explode(map_from_arrays(lit(header_names), array(*address_arrays)))
    return headers.select(key, by_header.alias("header_name", "addresses")).select(
        key, "header_name", posexplode("addresses").alias("match_no", "address")
    )


def flag_parse_losses(raw: DataFrame) -> DataFrame:
    """Flag missing or lost data in each parsed message, one column per ``PARSE_LOSS_FLAGS`` entry."""
    raw_bytes = col("raw_bytes")
    flagged = raw.withColumns(
        {
            "no_plain_body": ~has_plain_body(raw_bytes),
            "non_ascii": has_non_ascii(raw_bytes),
        }
    )
    return decode_messages(flagged).select(
        *_metadata_columns(raw),
        (~is_filled(col("date_header"))).alias("no_date"),
        (size(extract_addresses(col("from_header"))) == 0).alias("no_sender"),
        (size(extract_addresses(col("to_header"))) == 0).alias("no_recipient"),
        "no_plain_body",
        "non_ascii",
    )


def has_text() -> Column:
    """True for rows of the message table whose text is neither null nor empty."""
    return is_filled(col("message"))


def is_addressed() -> Column:
    """True for rows of the message table that have both address fields."""
    return is_filled(col("from_addrs")) & is_filled(col("to_addrs"))


def filter_addressed_messages(messages: DataFrame) -> DataFrame:
    """Keep messages that have both a From and a To field, and drop the ``message`` column."""
    return messages.filter(is_addressed()).drop("message")


def message_content(
    messages: DataFrame, key: tuple[str, ...] = ("msg_id",)
) -> DataFrame:
    """Build the text corpus: ``row_index``, the key and ``message`` of each message with text.

    Messages are indexed in key order before filtering, so those without text leave gaps.
    """
    indexed = with_row_index(messages.select(*key, "message"), key, "row_index")
    return indexed.filter(has_text())


def with_sent_time(messages: DataFrame) -> DataFrame:
    """Add ``sent_at`` and its UTC ``sent_month``: null and ``undated`` for an unparseable date."""
    timestamped = messages.withColumn("sent_at", parse_date_header(col("date_header")))
    return timestamped.withColumn("sent_month", to_utc_month(col("sent_at")))
