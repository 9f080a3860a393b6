"""Build the input files for topic and network analysis from the message table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from mailscope.functions.addresses import sender
from mailscope.jobs.imports import import_files
from mailscope.jobs.ingest import parse_mailboxes
from mailscope.operators.edges import edge_targets, build_node_list, recipient_lists
from mailscope.operators.messages import has_text, is_addressed
from mailscope.operators.tables import with_nested_row_index
from mailscope.session import run_concurrently
from mailscope.sources import delimited


def build_graph_files(
    spark: SparkSession, messages_path: str, output_dir: str, *, has_ids: bool = False
) -> DataFrame:
    """Write the ``content``, ``edges`` and ``nodes`` of a pipe-separated message table.

    Also writes a ``summary`` that counts messages with text and messages with both address fields.

    Args:
        spark: the Spark session.
        messages_path: files with the header ``Date|From|To|Message``.
        output_dir: the output directory.
        has_ids: whether each record starts with an unnamed, unique message id. Otherwise ids are
            assigned by sorting the messages on their fields.

    Returns the edges as written: ``edge_index``, ``msg_id``, ``src`` and ``dst``.
    """
    layout = (
        delimited.MESSAGES_WITH_IDS_FORMAT if has_ids else delimited.MESSAGES_FORMAT
    )
    messages = import_files(spark, messages_path, layout, output_dir).drop("path")
    if has_ids:
        edges = _write_graph(messages, ["msg_id"], output_dir, keep=["msg_id"])
    else:
        # A unique final sort key lets duplicate messages spread across range partitions.
        messages = messages.withColumn("copy", monotonically_increasing_id())
        edges = _write_graph(messages, [*layout.columns, "copy"], output_dir)
        edges = edges.withColumnRenamed("row_index", "msg_id")
    return edges.select("edge_index", "msg_id", "src", "dst")


def digests_to_graph(
    spark: SparkSession, mailbox_path: str, output_dir: str
) -> DataFrame:
    """Split mailboxes and their digests into individual messages, and write the graph files.

    Writes the outputs of ``parse_mailboxes`` and :func:`build_graph_files`. Returns one row per
    edge (``src``, ``dst``) with its ``messages`` count and ``inner_messages``, the number of those
    that were embedded in other messages.
    """
    messages = parse_mailboxes(spark, mailbox_path, output_dir, split_digests=True)
    _write_graph(messages, ["path", "msg_no", "member_no"], output_dir)
    edges = recipient_lists(messages, ["origin"]).withColumn(
        "dst", explode("recipients")
    )
    return edges.groupBy("src", "dst").agg(
        count("*").alias("messages"),
        count_if(col("origin") != "mailbox").alias("inner_messages"),
    )


def _write_graph(
    messages: DataFrame,
    order_by: Sequence[str],
    output_dir: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Write the graph files and return the edges. A single sort orders both messages and edges."""
    null_string = lit(None).cast("string")
    targets = when(col("src").isNotNull(), edge_targets(col("to_addrs")))
    entries = concat(
        array(struct("message", null_string.alias("dst"))),
        transform(
            coalesce(targets, array()),
            lambda dst: struct(null_string.alias("message"), dst.alias("dst")),
        ),
    )
    sorted_messages = messages.orderBy(*order_by).withColumn(
        "src", sender(col("from_addrs"))
    )
    content, edges = with_nested_row_index(
        sorted_messages.select(*keep, "src", entries.alias("entries")),
        "row_index",
        "entries",
        "edge_index",
    )
    summary = messages.agg(
        count("*").alias("messages"),
        count_if(has_text()).alias("with_text"),
        count_if(is_addressed()).alias("addressed"),
    )
    write = delimited.write_delimited
    run_concurrently(
        messages.sparkSession,
        lambda: write(
            build_node_list(edges), f"{output_dir}/nodes", delimited.NODES_FORMAT
        ),
        lambda: write(
            content.filter(has_text()),
            f"{output_dir}/content",
            delimited.CONTENT_FORMAT,
        ),
        lambda: write(edges, f"{output_dir}/edges", delimited.EDGES_FORMAT),
        lambda: summary.write.json(f"{output_dir}/summary"),
    )
    return edges
