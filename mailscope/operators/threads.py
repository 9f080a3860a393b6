"""Email threading based on the headers that link replies to earlier messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode_outer,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_substr,
    unix_seconds,
    when,
)

from mailscope.functions.addresses import extract_addresses
from mailscope.functions.dates import parse_date_header
from mailscope.functions.headers import get_header_value
from mailscope.operators.graph.components import label_components
from mailscope.operators.skew import salted_join, with_group_summary
from mailscope.scratch import stage_as_parquet

THREAD_HEADERS = ("Message-ID", "In-Reply-To", "References")
IDENTIFIER_PATTERN = "<[^<>]+>"


def find_threads(headers: DataFrame, key: str) -> DataFrame:
    """Group messages into threads by shared message identifiers, directly or transitively.

    A referenced message does not need to be in the input. Subjects are ignored.

    Args:
        headers: raw mail with a ``headers`` column. Duplicate rows count as one message.
        key: the integer column that identifies a message.

    Returns the key, ``thread_id`` (the minimum key in the thread) and ``thread_size``.
    """
    identifier_arrays = [
        regexp_extract_all(
            get_header_value(col("headers"), name), lit(IDENTIFIER_PATTERN), 0
        )
        for name in THREAD_HEADERS
    ]
    identifiers = explode_outer(flatten(array_compact(array(*identifier_arrays))))
    mentions = headers.select(col(key).alias("id"), identifiers.alias("identifier"))
    mentions = stage_as_parquet(mentions.distinct(), "mentions")

    # Link each message to the minimum id per identifier to avoid generating all pairwise edges.
    shared_identifiers = (
        mentions.filter(col("identifier").isNotNull())
        .groupBy("identifier")
        .agg(F.min("id").alias("dst"), count("*").alias("mentions"))
        .filter(col("mentions") > 1)
    )
    edges = salted_join(
        mentions,
        stage_as_parquet(shared_identifiers, "identifiers"),
        ["identifier"],
        load="mentions",
        spread_by="id",
    )
    components = label_components(
        mentions.select("id").distinct(), edges.withColumnRenamed("id", "src")
    )
    return with_group_summary(components, "component", "id").select(
        col("id").alias(key),
        col("first_member").alias("thread_id"),
        col("group_size").alias("thread_size"),
    )


def reply_times(headers: DataFrame, key: str) -> DataFrame:
    """Compute reply time statistics for each sender address.

    Replies are matched to their original message by ``In-Reply-To``. If several messages have
    that identifier, the earliest is used. A reply is excluded if either date cannot be parsed or
    if it predates the original. Rows with the same ``key`` count as one message.

    Returns ``email``, its number of ``replies``, and their ``fastest_seconds``, ``mean_seconds``
    and ``slowest_seconds``.
    """
    raw_headers = col("headers")

    def extract_identifier(header_name: str) -> Column:
        return regexp_substr(
            get_header_value(raw_headers, header_name), lit(IDENTIFIER_PATTERN)
        )

    parsed_headers = headers.select(
        key,
        lower(get(extract_addresses(get_header_value(raw_headers, "From")), 0)).alias(
            "email"
        ),
        unix_seconds(parse_date_header(get_header_value(raw_headers, "Date"))).alias(
            "sent"
        ),
        extract_identifier("Message-ID").alias("own"),
        extract_identifier("In-Reply-To").alias("answered"),
    )
    dated_messages = stage_as_parquet(parsed_headers.distinct(), "replies").dropna(
        subset=["sent"]
    )
    is_reply = col("role") == 1
    originals = (
        dated_messages.select(
            "sent", posexplode(array("own", "answered")).alias("role", "answered")
        )
        .groupBy("answered")
        .agg(
            F.min(when(~is_reply, col("sent"))).alias("asked"),
            count_if(is_reply).alias("answers"),
        )
        .filter(col("answers") > 0)
        .dropna()
    )
    replies = salted_join(
        dated_messages,
        stage_as_parquet(originals, "originals"),
        ["answered"],
        load="answers",
        spread_by=key,
    )
    delay_seconds = col("sent") - col("asked")
    return (
        replies.filter((delay_seconds >= 0) & col("email").isNotNull())
        .groupBy("email")
        .agg(
            count("*").alias("replies"),
            F.min(delay_seconds).alias("fastest_seconds"),
            avg(delay_seconds).alias("mean_seconds"),
            F.max(delay_seconds).alias("slowest_seconds"),
        )
    )
