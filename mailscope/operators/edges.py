"""Build the sender-recipient graph from messages.

An *edge* is one message to one recipient. A *link* is a distinct (sender, recipient) pair.
Both have the columns ``src`` and ``dst``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lower,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from mailscope.arguments import validate_int_at_least
from mailscope.functions.addresses import extract_addresses, sender
from mailscope.functions.arrays import prevent_inlining
from mailscope.functions.headers import get_header_value, get_header_values
from mailscope.functions.text import is_blank, is_filled
from mailscope.operators.skew import salted_join
from mailscope.operators.tables import with_row_index
from mailscope.scratch import stage_as_parquet

RECIPIENT_HEADERS = ("to", "cc", "bcc")


def build_edge_list(
    messages: DataFrame, keep: Sequence[str] = ("msg_id",)
) -> DataFrame:
    """Build one edge from the first sender of each message to each of its distinct recipients.

    Endpoints are lowercased but not trimmed. Edges with a blank endpoint are dropped; self-loops
    are kept. Recipients are deduplicated case-sensitively, so ``b@x`` and ``B@x`` produce two
    identical edges. Each edge includes the message columns listed in ``keep``.
    """
    recipient = explode(array_distinct(split("to_addrs", ","))).alias("dst")
    return (
        _with_sender(messages, keep)
        .select(*keep, "src", recipient)
        .filter(~is_blank(col("dst")))
        .withColumn("dst", lower("dst"))
    )


def edge_targets(to_addrs: Column) -> Column:
    """Return the sorted ``dst`` values that :func:`build_edge_list` produces for a To list."""
    addresses = F.filter(
        array_distinct(split(to_addrs, ",")), lambda addr: ~is_blank(addr)
    )
    return sort_array(transform(addresses, lambda addr: lower(addr)))


def recipient_lists(
    messages: DataFrame, keep: Sequence[str] = ("msg_id",)
) -> DataFrame:
    """Return one row per message with ``src`` and its distinct, lowercased ``recipients``.

    Messages with no edges are dropped.
    """
    addresses = F.filter(split("to_addrs", ","), lambda addr: ~is_blank(addr))
    recipients = array_distinct(transform(addresses, lambda addr: lower(addr)))
    recipients_df = _with_sender(messages, keep).withColumn(
        "recipients", prevent_inlining(recipients)
    )
    return recipients_df.filter(size("recipients") > 0).drop("to_addrs")


def _with_sender(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    endpoints = struct(sender(col("from_addrs")).alias("src"), "to_addrs")
    endpoints_df = messages.select(*keep, prevent_inlining(endpoints).alias("ends"))
    return endpoints_df.select(*keep, "ends.*").dropna(subset=["src", "to_addrs"])


def filter_complete_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null or empty endpoint."""
    return edges.filter(is_filled(col("src")) & is_filled(col("dst")))


def distinct_links(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate complete edges into links, globally or per ``within`` group."""
    return filter_complete_edges(edges).select(*within, "src", "dst").distinct()


def count_edges_per_link(edges: DataFrame) -> DataFrame:
    """Return each link with its ``edge_count``, counting each ``edge_id`` once."""
    by_link = filter_complete_edges(edges).groupBy("src", "dst")
    return by_link.agg(count_distinct("edge_id").alias("edge_count"))


def message_links(messages: DataFrame) -> DataFrame:
    """Return each link in the message table with its number of ``messages``."""
    edges = recipient_lists(messages, keep=()).select(
        "src", explode("recipients").alias("dst")
    )
    return edges.groupBy("src", "dst").agg(count("*").alias("messages"))


def participants(edges: DataFrame) -> DataFrame:
    """Return the distinct addresses (``email``) that appear as ``src`` or ``dst``."""
    return edges.select(explode(array("src", "dst")).alias("email")).distinct()


def build_node_list(edges: DataFrame) -> DataFrame:
    """Assign each participant a zero-based ``node_id`` in ascending address order."""
    return with_row_index(participants(edges), ["email"], "node_id")


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each sender with a sorted array of its distinct recipients and its out-degree.

    A sender's entire list is one row, so it must fit in one task. :func:`paginate_adjacency_lists`
    has no such limit. The graph algorithms use flat links rather than either representation.
    """
    return (
        distinct_links(edges)
        .groupBy("src")
        .agg(sort_array(collect_list("dst")).alias("neighbors"))
        .withColumn("out_degree", size("neighbors").cast("bigint"))
    )


def paginate_adjacency_lists(edges: DataFrame, page_size: int = 1_000) -> DataFrame:
    """Like :func:`build_adjacency_lists`, but hashed into pages of about ``page_size`` recipients.

    ``page`` indexes a sender's rows, and ``out_degree`` counts its recipients across all pages.
    """
    validate_int_at_least("page_size", page_size, minimum=1)
    page = pmod(xxhash64("dst"), ceil(col("out_degree") / page_size)).alias("page")
    return (
        with_out_degree(distinct_links(edges))
        .groupBy("src", page, "out_degree")
        .agg(sort_array(collect_list("dst")).alias("neighbors"))
        .select("src", "page", "neighbors", "out_degree")
    )


def with_out_degree(links: DataFrame, senders: DataFrame | None = None) -> DataFrame:
    """Add the source's ``out_degree`` to each distinct link.

    If ``senders`` (one row per ``src``) is given, inner-join it to filter links and add its columns.
    """
    links = stage_as_parquet(links, "links")
    degrees = links.groupBy("src").agg(count("*").alias("out_degree"))
    per_source = stage_as_parquet(
        degrees if senders is None else degrees.join(senders, "src"), "senders"
    )
    return salted_join(links, per_source, ["src"], load="out_degree", spread_by="dst")


def count_links_by_recipient_type(headers: DataFrame, key: str) -> DataFrame:
    """Count messages per link from raw mail ``headers``, including Cc and Bcc recipients.

    ``to_messages``, ``cc_messages`` and ``bcc_messages`` count the messages that list the
    recipient in a header of that type, and ``messages`` counts those that list it in any of them.
    Rows sharing a ``key`` count as one message.
    """
    lowercase_headers = col("headers")
    src = get(extract_addresses(get_header_value(lowercase_headers, "from")), 0)
    recipient_arrays = [
        extract_addresses(
            array_join(get_header_values(lowercase_headers, header_name), ",")
        )
        for header_name in RECIPIENT_HEADERS
    ]
    count_cols = [f"{header_name}_messages" for header_name in RECIPIENT_HEADERS]
    per_message = (
        headers.select(key, prevent_inlining(lower("headers")).alias("headers"))
        .select(key, "headers", prevent_inlining(src).alias("src"))
        .filter(col("src").isNotNull())
        .select(
            key, "src", posexplode(array(*recipient_arrays)).alias("kind", "recipients")
        )
        .select(key, "src", "kind", explode("recipients").alias("dst"))
        .groupBy(key, "src", "dst")
        .agg(
            *(
                bool_or(col("kind") == index).alias(name)
                for index, name in enumerate(count_cols)
            )
        )
    )
    return per_message.groupBy("src", "dst").agg(
        *(count_if(name).alias(name) for name in count_cols),
        count("*").alias("messages"),
    )
