"""Non-iterative aggregations over the sender-recipient graph.

Edges are reduced to links before grouping by address or domain, and every group is partially
aggregated map-side, so a bulk sender does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from mailscope.functions.addresses import domain
from mailscope.functions.dates import to_utc_date
from mailscope.operators.edges import (
    filter_complete_edges,
    count_edges_per_link,
    recipient_lists,
)
from mailscope.operators.messages import with_sent_time
from mailscope.operators.skew import salted_join
from mailscope.operators.tables import top_n_rows, with_row_index
from mailscope.scratch import stage_as_parquet

# 2^13 registers give a standard error of about 1.2%; small sets are counted almost exactly.
CONTACT_SKETCH_BITS = 13


def _explode_endpoints() -> Column:
    """Explode each edge into one row per endpoint: ``email``, ``contact`` and a ``sends`` flag."""
    endpoints = [
        struct(
            col(endpoint).alias("email"),
            col(opposite).alias("contact"),
            lit(is_sender).alias("sends"),
        )
        for endpoint, opposite, is_sender in (
            ("src", "dst", True),
            ("dst", "src", False),
        )
    ]
    return inline(array(*endpoints))


def address_degrees(edges: DataFrame) -> DataFrame:
    """Compute the sent and received edge counts, out-degree and in-degree of each address."""
    is_sender = col("sends")
    edge_count = col("edge_count")
    endpoints = count_edges_per_link(edges).select(_explode_endpoints(), edge_count)
    return endpoints.groupBy("email").agg(
        F.sum(when(is_sender, edge_count).otherwise(0)).alias("sent_edges"),
        F.sum(when(~is_sender, edge_count).otherwise(0)).alias("received_edges"),
        count_if(is_sender).alias("out_degree"),
        count_if(~is_sender).alias("in_degree"),
    )


def estimate_contacts(edges: DataFrame) -> DataFrame:
    """Estimate the distinct ``out_contacts`` and ``in_contacts`` of every address.

    Uses a single shuffle of HyperLogLog sketches instead of deduplicating pairs.
    """

    def approx_distinct_contacts(condition: Column) -> Column:
        sketch = hll_sketch_agg(
            when(condition, xxhash64("contact")), CONTACT_SKETCH_BITS
        )
        return hll_sketch_estimate(sketch)

    return (
        filter_complete_edges(edges)
        .select(_explode_endpoints())
        .groupBy("email")
        .agg(
            approx_distinct_contacts(col("sends")).alias("out_contacts"),
            approx_distinct_contacts(~col("sends")).alias("in_contacts"),
        )
    )


def top_contacts(edges: DataFrame, n: int = 5) -> DataFrame:
    """Return each sender's top ``n`` recipients and their ``fraction`` of its edges.

    Self-loops are excluded.
    """
    links = stage_as_parquet(
        count_edges_per_link(edges.filter(col("src") != col("dst"))), "links"
    )
    totals = links.groupBy("src").agg(F.sum("edge_count").alias("total"))
    fraction = (col("edge_count") / col("total")).alias("fraction")
    top_links = top_n_rows(links, n, [desc("edge_count"), "dst"], within=["src"])
    return top_links.join(totals, "src").select(
        "src", "place", "dst", "edge_count", fraction
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Return reciprocal address pairs with both edge counts and their min/max ``balance``."""
    canonical_edges = filter_complete_edges(edges).select(
        "edge_id",
        least("src", "dst").alias("email_a"),
        greatest("src", "dst").alias("email_b"),
        (col("src") < col("dst")).alias("forward"),
    )
    min_count = least("a_to_b", "b_to_a")
    max_count = greatest("a_to_b", "b_to_a")
    return (
        canonical_edges.distinct()
        .groupBy("email_a", "email_b")
        .agg(
            count_if("forward").alias("a_to_b"),
            count_if(~col("forward")).alias("b_to_a"),
        )
        .filter(min_count > 0)
        .withColumn("balance", min_count / max_count)
    )


def domain_flows(edges: DataFrame) -> DataFrame:
    """Count the edges, distinct senders and distinct recipients for each pair of domains."""
    domain_cols = domain(col("src")).alias("src_domain"), domain(col("dst")).alias(
        "dst_domain"
    )
    per_address = (
        count_edges_per_link(edges)
        .select("*", *domain_cols)
        .select("src_domain", "dst_domain", "edge_count", _explode_endpoints())
        .groupBy("src_domain", "dst_domain", "sends", "email")
        .agg(F.sum("edge_count").alias("edge_count"))
    )
    return per_address.groupBy("src_domain", "dst_domain").agg(
        F.sum(when(col("sends"), col("edge_count"))).alias("edge_count"),
        count_if("sends").alias("senders"),
        count_if(~col("sends")).alias("recipients"),
    )


def induced_subgraph(edges: DataFrame, ranked_nodes: DataFrame) -> DataFrame:
    """Return the links among ``ranked_nodes`` (``email``, ``place``) with edge counts and ranks."""
    ranked_nodes = stage_as_parquet(ranked_nodes.select("email", "place"), "places")
    for endpoint in ("src", "dst"):
        edges = edges.join(ranked_nodes.toDF(endpoint, f"{endpoint}_place"), endpoint)
    by_link = edges.groupBy("src", "dst", "src_place", "dst_place")
    return by_link.agg(count_distinct("edge_id").alias("edge_count"))


def assign_node_ids(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the node list of distinct links, and the links keyed by ``src_id`` and ``dst_id``."""
    links = stage_as_parquet(links, "links")
    passthrough_cols = [name for name in links.columns if name not in ("src", "dst")]
    degrees = links.select(_explode_endpoints()).groupBy("email").count()
    nodes = stage_as_parquet(with_row_index(degrees, ["email"], "node_id"), "nodes")
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        node_ids = nodes.toDF(f"{endpoint}_id", endpoint, "_links")
        links = salted_join(
            links, node_ids, [endpoint], load="_links", spread_by=opposite
        ).drop("_links")
    return nodes.select("node_id", "email"), links.select(
        "src_id", "dst_id", *passthrough_cols
    )


def correspondent_activity(messages: DataFrame) -> DataFrame:
    """Compute sent and received counts, first and last times, and active UTC days per address."""
    recipients_df = recipient_lists(with_sent_time(messages), keep=["sent_at"])
    roles = posexplode(concat(array("src"), "recipients")).alias("role", "email")
    per_day = (
        recipients_df.select("sent_at", roles)
        .groupBy("email", to_utc_date(col("sent_at")).alias("day"))
        .agg(
            count_if(col("role") == 0).alias("sent"),
            count_if(col("role") > 0).alias("received"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
    )
    return per_day.groupBy("email").agg(
        F.sum("sent").alias("sent_messages"),
        F.sum("received").alias("received_messages"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        count("day").alias("active_days"),
    )
