"""Run PageRank on edge files or mailboxes and write the top-ranked addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.arguments import validate_int_at_least
from mailscope.jobs.imports import import_files
from mailscope.jobs.ingest import load_mailbox_messages
from mailscope.operators.edges import build_edge_list
from mailscope.operators.graph.ranking import ITERATIONS, pagerank, top_ranks
from mailscope.scratch import checkpoint
from mailscope.sources import delimited


def rank_top_addresses(
    spark: SparkSession, edges_path: str, output_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Rank the addresses in ``,From,To`` files, write the top 100 to ``ranks`` and return them."""
    validate_int_at_least("iterations", iterations, minimum=0)
    edges_df = import_files(spark, edges_path, delimited.EDGES_FORMAT, output_dir)
    return _write_top_ranks(edges_df, output_dir, iterations)


def archive_to_ranks(
    spark: SparkSession,
    mailbox_path: str,
    output_dir: str,
    iterations: int = ITERATIONS,
    *,
    split_digests: bool = False,
) -> DataFrame:
    """Rank the addresses in mailboxes, write the top 100 to ``ranks`` and return them.

    Only message headers are parsed, unless ``split_digests`` is set to extract digest members.
    """
    validate_int_at_least("iterations", iterations, minimum=0)
    messages_df = load_mailbox_messages(spark, mailbox_path, output_dir, split_digests)
    return _write_top_ranks(
        build_edge_list(messages_df, keep=()), output_dir, iterations
    )


def _write_top_ranks(
    edges_df: DataFrame, output_dir: str, iterations: int
) -> DataFrame:
    top_ranks_df = checkpoint(top_ranks(pagerank(edges_df, iterations)))
    delimited.write_ranks(top_ranks_df, f"{output_dir}/ranks")
    return top_ranks_df
