"""Reports on address centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators.contacts import induced_subgraph
from mailscope.operators.edges import build_edge_list
from mailscope.operators.graph import ranking
from mailscope.operators.messages import with_sent_time
from mailscope.sources.tables import read_table


def _read_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_edges")


def pagerank_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank over the edge list, omitting addresses dropped during iteration."""
    return ranking.pagerank(_read_edges(spark, tables_dir))


def correspondent_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank over the message table, omitting addresses dropped during iteration."""
    return ranking.pagerank(
        build_edge_list(read_table(spark, tables_dir, "mail_messages"))
    )


def central_correspondents(
    spark: SparkSession, tables_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` addresses in the message table by PageRank."""
    return ranking.top_ranks(correspondent_ranks(spark, tables_dir), n)


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each link's rank contribution in the final iteration of :func:`pagerank_all`."""
    edges = _read_edges(spark, tables_dir)
    return ranking.rank_contributions(
        edges, ranking.pagerank(edges, ranking.ITERATIONS - 1)
    )


def rank_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the addresses that :func:`pagerank_all` drops, with the last iteration each is in."""
    return ranking.find_dropped_addresses(_read_edges(spark, tables_dir))


def central_subgraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the subgraph induced by the top 100 addresses by PageRank, small enough to plot."""
    top_addresses = ranking.top_ranks(pagerank_all(spark, tables_dir))
    return induced_subgraph(_read_edges(spark, tables_dir), top_addresses)


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute standard PageRank, which retains every address and conserves total rank."""
    return ranking.converged_pagerank(_read_edges(spark, tables_dir))


def pagerank_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute PageRank with each link weighted by its email count."""
    return ranking.weighted_pagerank(_read_edges(spark, tables_dir))


def pagerank_personalized(
    spark: SparkSession, tables_dir: str, origin: str | None = None
) -> DataFrame:
    """Compute personalized PageRank from ``origin``, which defaults to the most emailed address."""
    return ranking.personalized_pagerank(_read_edges(spark, tables_dir), origin)


def pagerank_by_month(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Compute PageRank separately for each month and return the top ``n`` addresses of each."""
    group_cols = ["sent_month"]
    edges = build_edge_list(
        with_sent_time(read_table(spark, tables_dir, "mail_messages")), keep=group_cols
    )
    return ranking.top_ranks(
        ranking.pagerank(edges, within=group_cols), n, within=group_cols
    )


def hubs_and_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each address."""
    return ranking.hubs_and_authorities(_read_edges(spark, tables_dir))
