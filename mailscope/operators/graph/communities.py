"""Community detection on the email graph by modularity optimisation."""

from __future__ import annotations

import itertools
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from mailscope.arguments import validate_fraction
from mailscope.operators.edges import distinct_links
from mailscope.operators.graph.indexing import (
    to_bidirectional,
    index_graph,
    with_endpoint_values,
)
from mailscope.operators.graph.iteration import (
    along_links,
    at_receivers,
    self_loop_value,
    receiver_id,
    with_self_loops,
)
from mailscope.operators.skew import salted_join, with_group_summary
from mailscope.scratch import checkpoint, stage_as_parquet
from mailscope.session import MAX_ROWS_PER_KEY

MIN_MODULARITY_GAIN = 0.002
# Each sweep skips some nodes, so the gain is measured over this many sweeps.
_SWEEPS_PER_GAIN = 3


def find_communities(
    edges: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Assign each address to a community whose members mostly email each other.

    Returns ``email``, the community's first address in sort order as ``community_email``, and
    ``community_size``. Edge direction and self-loops are ignored.

    Uses the Louvain method (Blondel et al. 2008) with synchronous updates. In each sweep, nodes
    move to the neighbouring community with the highest modularity gain. Once sweeps gain less than
    ``min_gain``, communities are contracted into the nodes of the next level. The algorithm stops
    at the first level that gains less than ``min_gain``. Modularity penalises large communities,
    so a bulk sender does not merge all of its recipients into one.
    """
    validate_fraction("min_gain", min_gain)
    graph = index_graph(distinct_links(edges), ordered=True)
    links = to_bidirectional(
        stage_as_parquet(graph.neighbour_pairs(), "pairs")
    ).withColumn("weight", lit(1))
    total_weight = links.count()

    members = graph.nodes.select("email", "id")
    gain = min_gain
    while total_weight and gain >= min_gain:
        assignments, gain = _run_louvain_level(links, total_weight, min_gain)
        joined = salted_join(
            members, assignments, ["id"], load="degree", spread_by="email", how="left"
        )
        members = joined.select("email", coalesce("community", "id").alias("id"))
        if gain >= min_gain:
            by_community_pair = with_endpoint_values(
                links, assignments, "community"
            ).groupBy(
                col("src_community").alias("src"), col("dst_community").alias("dst")
            )
            links = stage_as_parquet(
                by_community_pair.agg(F.sum("weight").alias("weight")), "links"
            )
    return with_group_summary(
        stage_as_parquet(members, "communities"), "id", "email"
    ).select(
        "email",
        col("first_member").alias("community_email"),
        col("group_size").alias("community_size"),
    )


def _run_louvain_level(
    links: DataFrame, total_weight: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run one Louvain level and return the community assignments and the modularity gain.

    The assignments hold each non-isolated node's ``id``, weighted ``degree`` and ``community``.
    """
    aggregates = F.sum("weight").alias("degree"), count("*").alias("links")
    node_stats = stage_as_parquet(
        links.groupBy(receiver_id()).agg(*aggregates), "degrees"
    )
    is_hub = col("links") > MAX_ROWS_PER_KEY.get(links.sparkSession)
    size, min_hub_degree = node_stats.agg(
        F.sum("links"), F.min(when(is_hub, col("degree")))
    ).first()
    nodes = node_stats.drop("links")
    message_links = with_self_loops(links.filter(col("src") != col("dst")), nodes)
    assignments = nodes.withColumn("community", col("id"))
    links_with_degree = with_endpoint_values(message_links, nodes, "degree", ["dst"])
    best_assignments, best_scores = assignments, []
    with ExitStack() as stack:
        if min_hub_degree is not None:
            # A hub has too many incoming edges for one task, so partition those by source instead.
            dst_is_hub = col("dst_degree") >= min_hub_degree
            send_to_hubs = stack.enter_context(
                along_links(links_with_degree.filter(dst_is_hub), size)
            )
            links_with_degree = links_with_degree.filter(~dst_is_hub)
        send = stack.enter_context(at_receivers(links_with_degree, size))
        for sweep in itertools.count():
            values = _with_community_volume(assignments, total_weight).select(
                "id", "community", "volume"
            )
            moves = _compute_node_moves(send(values), total_weight, sweep, "home")
            if min_hub_degree is not None:
                moves = moves.union(
                    _compute_node_moves(send_to_hubs(values), total_weight, sweep)
                )
            moves = stage_as_parquet(moves, "choices")

            modularity = round(moves.agg(F.sum("share")).first()[0], 12)
            best_scores.append(max([modularity, *best_scores]))
            best_assignments = (
                assignments if modularity == best_scores[-1] else best_assignments
            )
            recent_scores = best_scores[-1 - _SWEEPS_PER_GAIN :]
            if (
                sweep >= _SWEEPS_PER_GAIN
                and recent_scores[-1] - recent_scores[0] < min_gain
            ):
                return best_assignments, best_scores[-1] - best_scores[0]
            assignments = moves.drop("share")


def _compute_node_moves(
    messages: DataFrame, total_weight: int, sweep: int, *partition_cols: str
) -> DataFrame:
    """Return each node's next ``community`` and its current modularity contribution, ``share``."""
    aggregates = zeroifnull(F.sum("weight")).alias("weight"), bool_or("own").alias(
        "own"
    )
    candidates = messages.groupBy(
        *partition_cols, "dst", "dst_degree", "community", "volume"
    ).agg(*aggregates)
    # A node's modularity contribution within a community, excluding its self-loops.
    expected_weight = col("dst_degree") * (col("volume") / total_weight)
    contributions = candidates.withColumn(
        "share", (col("weight") - expected_weight) / total_weight
    )
    best_community = max_by("community", _modularity_gain(total_weight, sweep)).alias(
        "community"
    )
    by_node = contributions.groupBy(
        *partition_cols, receiver_id(), col("dst_degree").alias("degree")
    )
    return by_node.agg(best_community, self_loop_value("share").alias("share")).drop(
        *partition_cols
    )


def _with_community_volume(assignments: DataFrame, total_weight: int) -> DataFrame:
    """Add ``volume``, the total degree of each node's community."""
    volumes = assignments.groupBy("community").agg(
        F.sum("degree").alias("volume"), count("*").alias("members")
    )
    if total_weight <= MAX_ROWS_PER_KEY.get(assignments.sparkSession):
        return assignments.join(volumes, "community")
    return salted_join(
        assignments, checkpoint(volumes), ["community"], load="members", spread_by="id"
    )


def _modularity_gain(total_weight: int, sweep: int) -> Column:
    """Return a node's gain in a community: its edge weight into it minus the expected weight."""
    volume_without_node = col("volume") - when(col("own"), col("dst_degree")).otherwise(
        0
    )
    gain = col("weight") - col("dst_degree") * (volume_without_node / total_weight)
    # Moving all nodes at once would oscillate, so each sweep skips a pseudo-random third of them.
    is_skipped = pmod(xxhash64("dst", lit(sweep)), lit(3)) == 0
    tie_break = pmod(xxhash64("community"), lit(1 << 20)) / float(1 << 45)
    return when(col("own") | ~is_skipped, gain + tie_break)
