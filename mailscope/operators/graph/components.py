"""Connected and strongly connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from mailscope.operators.edges import distinct_links
from mailscope.operators.graph.indexing import (
    to_bidirectional,
    index_graph,
    compute_undirected_degrees,
    reverse_links,
    to_undirected,
    with_endpoint_values,
)
from mailscope.operators.graph.iteration import (
    along_links,
    self_loop_value,
    receiver_id,
    propagate_until_converged,
    with_self_loops,
)
from mailscope.operators.skew import salted_join, with_group_summary
from mailscope.scratch import stage_as_parquet

# Nodes up to this many hops apart can merge in one level, which shortens a path about sixfold.
_MERGE_RADIUS = 5


def connected_groups(edges: DataFrame) -> DataFrame:
    """Assign each address to its connected component, ignoring edge direction.

    Returns ``email``, the component's first address in sort order as ``group_email``, and
    ``group_size``.
    """
    graph = index_graph(distinct_links(edges))
    members = label_components(graph.nodes.select("id", "email"), graph.links)
    return with_group_summary(members, "component", "email").select(
        "email", col("first_member").alias("group_email"), "group_size"
    )


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``component`` label to indexed nodes (``id``), unique to each connected component.

    Each level merges nearby nodes and continues on the much smaller contracted graph. The number
    of levels is logarithmic in the length of the longest path.
    """
    levels = []
    pairs = stage_as_parquet(to_undirected(links), "pairs")
    while pair_count := pairs.count():
        leaders = _find_local_leaders(pairs, pair_count, seed=len(levels))
        levels.append(leaders)
        labelled = with_endpoint_values(pairs, leaders, "component")
        contracted = labelled.select("src_component", "dst_component").toDF(
            "src", "dst"
        )
        pairs = stage_as_parquet(to_undirected(contracted), "pairs")

    components = None
    for leaders in reversed(levels):
        components = (
            leaders if components is None else _resolve_components(leaders, components)
        )
    if components is None:
        return nodes.withColumn("component", col("id"))
    labelled = nodes.join(components.select("id", "component"), "id", "left")
    return stage_as_parquet(
        labelled.withColumn("component", coalesce("component", "id")), "components"
    )


def _random_priority(id_col: str, seed: int) -> Column:
    # This hash is a permutation of a single 64-bit input, so priorities never collide.
    return xxhash64(lit(seed), col(id_col))


def _find_local_leaders(pairs: DataFrame, pair_count: int, seed: int) -> DataFrame:
    """Set ``component`` to the node with the lowest priority within ``_MERGE_RADIUS`` hops."""
    nodes = compute_undirected_degrees(pairs)
    updates = (
        min_by("component", _random_priority("component", seed)).alias("component"),
        self_loop_value("degree").alias("degree"),
    )
    with along_links(
        with_self_loops(to_bidirectional(pairs), nodes), 2 * pair_count, nodes
    ) as send:
        leaders = nodes.withColumn("component", col("id"))
        for _ in range(_MERGE_RADIUS):
            leaders = send(leaders).groupBy(receiver_id()).agg(*updates)
        return stage_as_parquet(leaders, "leaders")


def _resolve_components(leaders: DataFrame, next_level: DataFrame) -> DataFrame:
    """Relabel each node with the component its leader merged into at a later level, if any."""
    final_labels = next_level.select(
        col("id").alias("component"), col("component").alias("final")
    )
    label_mapping = (
        leaders.groupBy("component").count().join(final_labels, "component", "left")
    )
    joined = salted_join(
        leaders,
        stage_as_parquet(label_mapping, "moves"),
        ["component"],
        load="count",
        spread_by="id",
    )
    return joined.select("id", coalesce("final", "component").alias("component"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Assign each address to its strongly connected component.

    Returns ``email``, the component's first address in sort order as ``component_email``, and
    ``component_size``.

    Each node is labelled with its best ancestor and descendant, ranked by random priority. If both
    are the same pivot node, it belongs to that pivot's component. Nodes that are unreachable from
    any cycle, or cannot reach one, are singleton components. The rest go to the next round, minus
    the edges whose endpoints have different labels, since a component always shares its labels.
    """
    graph = index_graph(distinct_links(edges))
    links = stage_as_parquet(graph.proper_links(), "links")
    # The node with the highest in-degree is most likely in the largest component, so try it first.
    preferred_pivot = graph.most_written_to()
    resolved_dfs = []
    while links.count():
        nodes = _find_best_ancestors_and_descendants(
            links, preferred_pivot, seed=len(resolved_dfs)
        )
        is_resolved = col("relatives.ancestor") == col("relatives.descendant")
        resolved_dfs.append(
            nodes.filter(is_resolved).select(
                "id", col("relatives.ancestor").alias("pivot")
            )
        )
        unresolved = nodes.filter(~is_resolved & col("between_cycles"))
        same_label_links = with_endpoint_values(links, unresolved, "relatives").filter(
            col("src_relatives") == col("dst_relatives")
        )
        links = stage_as_parquet(same_label_links.select("src", "dst"), "links")

    members = graph.nodes.withColumn("component", col("id"))
    if resolved_dfs:
        pivots = members.join(reduce(DataFrame.union, resolved_dfs), "id", "left")
        members = pivots.select("email", coalesce("pivot", "id").alias("component"))
    return with_group_summary(
        stage_as_parquet(members, "components"), "component", "email"
    ).select(
        "email",
        col("first_member").alias("component_email"),
        col("group_size").alias("component_size"),
    )


def _find_best_ancestors_and_descendants(
    links: DataFrame, preferred_pivot: int, seed: int
) -> DataFrame:
    """Return each node's best ancestor and descendant, and whether it lies between cycles.

    The forward and backward passes share iterations: node ``~n`` is node ``n`` in the reversed
    graph. ``feeders`` counts a node's predecessors that may still be reachable from a cycle. When
    it drops to zero, the node is trimmed and notifies its successors. Only changed nodes propagate
    updates. A node is deactivated once no better label can reach it; if its ``feeders`` count is
    still positive then, it is simply processed again in the next round.
    """
    endpoints = links.select(posexplode(array("src", "dst")).alias("end", "id"))
    degree_aggs = count("*").alias("degree"), F.sum("end").alias("in_degree")
    nodes = stage_as_parquet(endpoints.groupBy("id").agg(*degree_aggs), "degrees")
    directions = array(
        struct("id", col("in_degree").alias("feeders")),
        struct(
            bitwise_not("id").alias("id"),
            (col("degree") - col("in_degree")).alias("feeders"),
        ),
    )
    initial_state = nodes.select(
        inline(directions), col("id").alias("best")
    ).withColumns({"ran_dry": col("feeders") == 0, "changed": lit(True)})
    backward_links = reverse_links(links).select(bitwise_not("src"), bitwise_not("dst"))

    is_self_loop = col("own")
    priority = when(col("best") == preferred_pivot, -(2**63)).otherwise(
        _random_priority("best", seed)
    )
    best_label = min_by("best", priority)
    trimmed_count = count_if(~is_self_loop & col("ran_dry"))
    is_newly_trimmed = (trimmed_count > 0) & (
        trimmed_count == self_loop_value("feeders")
    )
    updates = (
        best_label.alias("best"),
        (self_loop_value("feeders") - trimmed_count).alias("feeders"),
        is_newly_trimmed.alias("ran_dry"),
        (is_newly_trimmed | (best_label != self_loop_value("best"))).alias("changed"),
    )

    def is_final(changed: DataFrame) -> Column:
        return (col("feeders") == 0) | (
            priority <= changed.agg(F.min(priority)).first()[0]
        )

    converged = propagate_until_converged(
        initial_state,
        links.union(backward_links),
        nodes.select(explode(array("id", bitwise_not("id"))).alias("id"), "degree"),
        gather=lambda messages: messages.filter(is_self_loop | col("changed"))
        .groupBy(receiver_id())
        .agg(*updates),
        is_final=is_final,
    )

    is_forward = col("id") >= 0
    labels = struct(
        F.max(when(is_forward, col("best"))).alias("ancestor"),
        F.max(when(~is_forward, col("best"))).alias("descendant"),
    )
    node_labels = converged.groupBy(greatest("id", bitwise_not("id")).alias("id")).agg(
        labels.alias("relatives"), bool_and(col("feeders") > 0).alias("between_cycles")
    )
    return stage_as_parquet(node_labels.join(nodes, "id"), "relatives")
