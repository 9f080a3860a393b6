"""Streaming jobs that update the mail graph and its PageRank results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from mailscope.arguments import validate_int_at_least
from mailscope.operators.edges import (
    filter_complete_edges,
    build_edge_list,
    recipient_lists,
)
from mailscope.operators.graph.ranking import ITERATIONS, pagerank, top_ranks
from mailscope.operators.messages import with_sent_time
from mailscope.operators.tables import with_row_index
from mailscope.scratch import checkpoint, stage_as_parquet
from mailscope.sources.stored import VersionedTable
from mailscope.streaming.batches import start_foreach_batch


def link_counts_table(table_dir: str) -> VersionedTable:
    """Return the table of message counts (``messages``) and latest times (``last_at``) per link."""

    def combine(df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("messages").alias("messages"), F.max("last_at").alias(
            "last_at"
        )
        return df.groupBy("src", "dst").agg(*agg_exprs)

    return VersionedTable(
        table_dir, "src string, dst string, messages bigint, last_at timestamp", combine
    )


def count_links(
    messages: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`link_counts_table` from a stream of the message table."""
    table = link_counts_table(table_dir)
    edges_df = recipient_lists(with_sent_time(messages), keep=["sent_at"]).select(
        "src",
        explode("recipients").alias("dst"),
        lit(1).alias("messages"),
        col("sent_at").alias("last_at"),
    )
    return start_foreach_batch(edges_df, table.merge, table_dir, interval)


def addresses_table(table_dir: str) -> VersionedTable:
    """Return the table of addresses, each with its stable ``node_id`` and lowest message ID."""

    def combine(df: DataFrame) -> DataFrame:
        min_exprs = (F.min(name).alias(name) for name in ("node_id", "first_msg_id"))
        return df.groupBy("email").agg(*min_exprs)

    return VersionedTable(
        table_dir, "email string, node_id bigint, first_msg_id bigint", combine
    )


def register_addresses(
    messages: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert addresses into :func:`addresses_table` from a stream of the message table.

    New addresses in each batch are assigned the next sequential node IDs, in ascending order.
    """
    table = addresses_table(table_dir)

    def upsert_addresses(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        incoming_df = stage_as_parquet(
            batch_df.groupBy("email").agg(F.min("msg_id").alias("first_msg_id")), "seen"
        )
        existing_df = table.read(spark, keys=incoming_df.select("email"))
        joined_df = checkpoint(
            incoming_df.join(
                existing_df.toDF("email", "node_id", "stored"), "email", "left"
            )
        )

        max_node_id = table.read_uncombined(spark).agg(F.max("node_id")).first()[0]
        next_node_id = 0 if max_node_id is None else max_node_id + 1
        inserts_df = with_row_index(
            joined_df.filter(col("node_id").isNull()), ["email"], "position"
        )
        inserts_df = inserts_df.withColumn(
            "node_id", col("position") + next_node_id
        ).drop("position")
        updates_df = joined_df.filter(col("first_msg_id") < col("stored"))
        table.merge(inserts_df.unionByName(updates_df).drop("stored"), batch_id)

    endpoints_df = build_edge_list(messages).select(
        "msg_id", explode(array("src", "dst")).alias("email")
    )
    return start_foreach_batch(endpoints_df, upsert_addresses, table_dir, interval)


def top_ranks_table(output_dir: str) -> VersionedTable:
    """Return the table of the current top 100 addresses: ``place``, ``email`` and ``pagerank``."""
    return VersionedTable(
        f"{output_dir}/ranks", "place int, email string, pagerank double"
    )


def refresh_ranks(
    edges_df: DataFrame,
    output_dir: str,
    iterations: int = ITERATIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming edges into a link table and overwrite :func:`top_ranks_table` every batch.

    PageRank is recomputed from scratch each time, so it depends only on the links seen so far.
    """
    validate_int_at_least("iterations", iterations, minimum=0)
    links_table = VersionedTable(
        f"{output_dir}/links", "src string, dst string", lambda df: df.distinct()
    )
    ranks_table = top_ranks_table(output_dir)

    def update_ranks(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        links_table.merge(batch_df, batch_id)
        if ranks_table.version(spark) < batch_id:
            ranks_df = pagerank(links_table.read_uncombined(spark), iterations)
            ranks_table.replace(top_ranks(ranks_df), batch_id)

    return start_foreach_batch(
        filter_complete_edges(edges_df).select("src", "dst"),
        update_ranks,
        output_dir,
        interval,
    )
