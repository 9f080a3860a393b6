"""Reports on the sender-recipient graph."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators import co_recipients, contacts, edges
from mailscope.operators.graph import brokers, cohesion, communities, components, paths
from mailscope.operators.messages import with_sent_time
from mailscope.scratch import new_scratch_path, stage_as_parquet
from mailscope.sources import delimited
from mailscope.sources.tables import read_table

KNOWN_SINCE = datetime(2022, 1, 1, tzinfo=UTC)


def _read_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_edges")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mail_messages")


def message_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an edge list with one edge per message and recipient."""
    return edges.build_edge_list(_messages(spark, tables_dir))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct sender-recipient pairs in the edge list."""
    return edges.distinct_links(_read_edges(spark, tables_dir))


def node_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a node ID to every address in the message graph, in ascending address order."""
    return edges.build_node_list(message_edges(spark, tables_dir))


def numbered_links(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export links between node IDs, weighted by message count, for network analysis tools.

    Writes ``links`` and the matching ``nodes``, by default to the shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "numbered-links")
    nodes, links = contacts.assign_node_ids(
        edges.message_links(_messages(spark, tables_dir))
    )
    links = stage_as_parquet(links, "links")
    delimited.write_delimited(nodes, f"{output_dir}/nodes", delimited.NODES_FORMAT)
    delimited.write_delimited(
        links, f"{output_dir}/links", delimited.NUMBERED_LINKS_FORMAT
    )
    return links


def correspondent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the sent and received message counts and the active period of each address."""
    return contacts.correspondent_activity(_messages(spark, tables_dir))


def co_recipient_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of addresses that are co-recipients of at least two messages."""
    return co_recipients.co_recipient_pairs(_messages(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender with a sorted list of its distinct recipients."""
    return edges.build_adjacency_lists(_read_edges(spark, tables_dir))


def adjacency_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paginate adjacency lists at about 1,000 recipients per row, for senders with millions."""
    return edges.paginate_adjacency_lists(_read_edges(spark, tables_dir))


def address_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the sent and received edge counts, in-degree and out-degree of each address."""
    return contacts.address_degrees(_read_edges(spark, tables_dir))


def approx_distinct_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct outgoing and incoming contacts of each address."""
    return contacts.estimate_contacts(_read_edges(spark, tables_dir))


def top_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent recipients of each sender."""
    return contacts.top_contacts(_read_edges(spark, tables_dir))


def domain_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate email traffic by sender domain and recipient domain."""
    return contacts.domain_flows(_read_edges(spark, tables_dir))


def mutual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of addresses with edges in both directions."""
    return contacts.mutual_pairs(_read_edges(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each address."""
    return cohesion.triangle_counts(_read_edges(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the k-core number of each address."""
    return cohesion.core_numbers(_read_edges(spark, tables_dir))


def connected_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.connected_groups(_read_edges(spark, tables_dir))


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strongly connected components of the graph."""
    return components.strong_components(_read_edges(spark, tables_dir))


def address_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect communities of addresses that mostly email each other."""
    return communities.find_communities(_read_edges(spark, tables_dir))


def hop_distances(
    spark: SparkSession, tables_dir: str, origin: str | None = None
) -> DataFrame:
    """Compute shortest paths from ``origin``, which defaults to the most emailed address."""
    return paths.hop_distances(_read_edges(spark, tables_dir), origin)


def earliest_knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the earliest arrival time at each address over time-respecting paths.

    Paths start from the most emailed address at ``KNOWN_SINCE`` (the start of 2022).
    """
    dated_df = with_sent_time(_messages(spark, tables_dir))
    return paths.earliest_arrival_times(
        edges.build_edge_list(dated_df, ["msg_id", "sent_at"]), KNOWN_SINCE
    )


def approx_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate how many addresses are reachable from each address within three hops."""
    return paths.estimate_reach(_read_edges(spark, tables_dir))


def approx_brokers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the betweenness centrality of each address."""
    return brokers.estimate_betweenness(_read_edges(spark, tables_dir))
