"""Betweenness centrality: find addresses that lie on the shortest paths between others."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailscope.arguments import validate_int_at_least
from mailscope.operators.edges import distinct_links
from mailscope.operators.graph.components import label_components
from mailscope.operators.graph.indexing import (
    to_bidirectional,
    index_graph,
    compute_undirected_degrees,
    with_endpoint_values,
)
from mailscope.operators.graph.iteration import Step, along_links, receiver_id
from mailscope.operators.skew import with_group_summary
from mailscope.operators.tables import with_row_index
from mailscope.scratch import checkpoint, stage_as_parquet

SOURCES_PER_GROUP = 128

# Searches are batched into one row, one column each, to share join and hashing costs. Wider rows
# take longer to plan, so a column is added only once per this many edge visits.
_VISITS_PER_COLUMN = 5_000_000
_MAX_SEARCHES_PER_ROW = 16


def estimate_betweenness(
    edges: DataFrame, sources: int = SOURCES_PER_GROUP
) -> DataFrame:
    """Estimate the normalised betweenness centrality of each address, ignoring edge direction.

    Runs Brandes' algorithm from a stratified sample of ``sources`` nodes per connected component,
    regardless of graph size. Components are disjoint, so they share the same iterations and
    columns. The result is exact for components with at most ``sources`` nodes, and is always 0 for
    an address that lies on no shortest path between other addresses.
    """
    validate_int_at_least("sources", sources, minimum=1)
    graph = index_graph(distinct_links(edges), ordered=True)
    pairs = stage_as_parquet(graph.neighbour_pairs(), "pairs")
    nodes = compute_undirected_degrees(pairs)
    link_count = 2 * graph.link_count
    members = _sample_stratified_sources(pairs, nodes, link_count, sources)
    source_nodes = checkpoint(members.filter(col("source_no").isNotNull()))

    batch_size = min(
        2 + sources * link_count // _VISITS_PER_COLUMN, _MAX_SEARCHES_PER_ROW
    )
    state_count = members.agg(zeroifnull(F.sum("picks"))).first()[0]
    size = max(link_count, state_count)
    with along_links(to_bidirectional(pairs), size, nodes) as send:
        levels = _count_shortest_paths(source_nodes, send, batch_size)
    if len(levels) < 3:
        return graph.nodes.select("email", lit(0.0).alias("betweenness"))

    depths = stage_as_parquet(
        nodes.join(_pack_depths(levels, batch_size), "id"), "depths"
    )
    links = with_endpoint_values(to_bidirectional(pairs), depths, "depths", ["dst"])
    with along_links(links, size, nodes) as send:
        dependencies = _accumulate_dependencies(levels, send, batch_size)

    pair_count = (graph.node_count - 1) * (graph.node_count - 2) / 2
    by_node = reduce(DataFrame.union, dependencies).groupBy("id")
    totals = by_node.agg(F.sum("dependency").alias("sum"))
    estimate = col("sum") * col("group_size") / col("picks") / pair_count
    estimates = totals.join(members, "id").select("id", estimate.alias("betweenness"))
    return (
        graph.nodes.join(estimates, "id", "left")
        .select("email", "betweenness")
        .fillna(0.0)
    )


def _sample_stratified_sources(
    pairs: DataFrame, nodes: DataFrame, link_count: int, max_sources: int
) -> DataFrame:
    """Return the nodes of components with at least three nodes, with ``group_size``, the
    component's sample size ``picks``, and a zero-based ``source_no`` for each sampled node.

    A source's dependency scores are driven mostly by its maximum neighbour degree and its own
    degree, so each component is sorted by these and sampled at regular intervals.
    """
    labelled = label_components(nodes, pairs)
    with along_links(to_bidirectional(pairs), link_count, nodes) as send:
        strata = checkpoint(
            send(labelled)
            .groupBy(receiver_id(), "component")
            .agg(F.max("degree").alias("busiest"), count("*").alias("degree"))
            .withColumn("shuffled", xxhash64("id"))
        )
    indexed = with_row_index(
        strata, ["component", "busiest", "degree", "shuffled"], "position"
    )
    size = col("group_size")
    position = col("position") - col("first_member")
    sample_size = least(size, lit(max_sources))
    stratum = floor((position + 0.5) * sample_size / size)
    source_no = when(position == floor((stratum + 0.5) * size / sample_size), stratum)
    members = with_group_summary(indexed, "component", "position").filter(size >= 3)
    return stage_as_parquet(
        members.select(
            "id", size, sample_size.alias("picks"), source_no.alias("source_no")
        ),
        "sources",
    )


def _slot_column_names(prefix: str, batch_size: int) -> list[str]:
    return [f"{prefix}_{slot}" for slot in range(batch_size)]


def _count_shortest_paths(
    source_nodes: DataFrame, send: Step, batch_size: int
) -> list[DataFrame]:
    """Run a breadth-first search (BFS) from each source and return shortest-path counts per level.

    Each row holds one node and one ``batch`` of ``batch_size`` sources.
    """
    path_cols = _slot_column_names("paths", batch_size)
    source_slot = col("source_no") % batch_size
    frontier = source_nodes.select(
        "id",
        floor(col("source_no") / batch_size).alias("batch"),
        lit(0).alias("distance"),
        *(
            (source_slot == slot).cast("double").alias(name)
            for slot, name in enumerate(path_cols)
        ),
    )
    # An already visited neighbour must be in one of the last two levels, so mask those with -inf.
    visited_masks = [
        when(col(name) > 0, -math.inf).otherwise(0.0) for name in path_cols
    ]
    sums = [greatest(F.sum(name), lit(0.0)).alias(name) for name in path_cols]
    distance = (F.max("distance") + 1).alias("distance")
    is_reached = greatest(*path_cols) > 0
    levels = []
    while frontier.count():
        levels.append(frontier)
        visited = reduce(DataFrame.union, levels[-2:]).select(
            "id", "batch", "distance", *visited_masks
        )
        messages = (
            send(frontier)
            .select(receiver_id(), "batch", "distance", *path_cols)
            .union(visited)
        )
        frontier = checkpoint(
            messages.groupBy("id", "batch").agg(distance, *sums).filter(is_reached)
        )
    return levels


def _reached_bitmask(batch_size: int) -> Column:
    """Return a bitmask with two bits per slot, the low bit set if the slot has any paths."""
    path_cols = enumerate(_slot_column_names("paths", batch_size))
    return sum((col(name) > 0).cast("bigint") * 4**slot for slot, name in path_cols)


def _pack_depths(levels: list[DataFrame], batch_size: int) -> DataFrame:
    """Pack each node's source distances into ``depths``: one integer per batch, two bits per slot.

    Distances of adjacent nodes differ by at most 1, so the lowest two bits identify the closer one.
    """
    bits = F.sum(_reached_bitmask(batch_size) * (col("distance") % 4)).alias("bits")
    by_batch = reduce(DataFrame.union, levels).groupBy("id", "batch").agg(bits)
    sorted_bits = sort_array(collect_list(struct("batch", "bits")))["bits"]
    return by_batch.groupBy("id").agg(sorted_bits.alias("depths"))


def _mask_non_predecessors(messages: DataFrame, value_cols: list[str]) -> DataFrame:
    """Keep each slot's value only on edges that lead one hop closer to that slot's source."""
    reached = col("reached")
    depths = get("dst_depths", col("batch").cast("int"))
    diff_bits = depths.bitwiseXOR(reached * ((col("distance") - 1) % 4))
    predecessor_mask = reached.bitwiseAND(
        bitwise_not(diff_bits.bitwiseOR(shiftright(diff_bits, 1)))
    )
    # A conditional per slot would make the generated method too large for the JVM to compile.
    masked_cols = {
        name: col(name) * shiftright("nearer", 2 * slot).bitwiseAND(1)
        for slot, name in enumerate(value_cols)
    }
    return (
        messages.withColumn("nearer", zeroifnull(predecessor_mask))
        .filter("nearer <> 0")
        .withColumns(masked_cols)
    )


def _accumulate_dependencies(
    levels: list[DataFrame], send: Step, batch_size: int
) -> list[DataFrame]:
    """Accumulate each node's dependency scores, traversing the BFS levels in reverse.

    Linear scaling (Geisberger, Sanders and Schultes 2008) weights each path by the node's relative
    position along it, which avoids overestimating the neighbours of a sampled source.
    Most edges are on no shortest path from a source, so their messages are filtered pre-shuffle.
    """
    distance = col("distance")
    value_cols = _slot_column_names("beyond", batch_size)
    slots = list(
        zip(
            map(col, _slot_column_names("paths", batch_size)),
            map(zeroifnull, value_cols),
        )
    )
    contributions = [
        when(paths > 0, 1 / (paths * distance) + downstream).otherwise(0.0).alias(name)
        for (paths, downstream), name in zip(slots, value_cols)
    ]
    reached = _reached_bitmask(batch_size).alias("reached")
    sums = [F.sum(name).alias(name) for name in value_cols]
    dependency = (
        distance * sum(paths * downstream for paths, downstream in slots)
    ).alias("dependency")

    frontier = levels[-1].withColumns(dict.fromkeys(value_cols, lit(0.0)))
    dependencies = []
    for level in reversed(levels[1:-1]):
        messages = send(
            frontier.select("id", "batch", "distance", reached, *contributions)
        )
        totals = (
            _mask_non_predecessors(messages, value_cols)
            .groupBy(receiver_id(), "batch")
            .agg(*sums)
        )
        frontier = checkpoint(
            level.join(totals.hint("shuffle_hash"), ["id", "batch"], "left")
        )
        dependencies.append(frontier.select("id", dependency))
    return dependencies
