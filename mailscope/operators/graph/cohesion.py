"""Triangle counting and k-core decomposition. Edge direction and self-loops are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    nvl2,
    posexplode,
    size,
    when,
    zeroifnull,
)

from mailscope.operators.edges import distinct_links
from mailscope.operators.graph.indexing import (
    to_bidirectional,
    index_graph,
    compute_undirected_degrees,
    with_endpoint_values,
)
from mailscope.operators.graph.iteration import (
    self_loop_value,
    receiver_id,
    propagate_until_converged,
)
from mailscope.operators.skew import salted_join
from mailscope.scratch import stage_as_parquet


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return the ``degree``, ``triangles`` and ``clustering`` coefficient of each address.

    Each edge is oriented towards its higher-degree endpoint, which bounds out-degree by
    ``sqrt(2m)`` for ``m`` edges, even for hubs. Triangles are found by intersecting the adjacency
    lists of an edge's endpoints, so neighbour pairs are never enumerated.
    """
    graph = index_graph(distinct_links(edges))
    pairs = stage_as_parquet(graph.neighbour_pairs(), "pairs")
    degrees = compute_undirected_degrees(pairs)

    src_is_lower = col("src_degree") <= col("dst_degree")
    oriented = with_endpoint_values(pairs, degrees, "degree").select(
        when(src_is_lower, col("src")).otherwise(col("dst")).alias("id"),
        least("src_degree", "dst_degree").alias("degree"),
        when(src_is_lower, col("dst")).otherwise(col("src")).alias("target"),
    )
    adjacency = oriented.groupBy("id", "degree").agg(
        collect_list("target").alias("targets")
    )
    adjacency = stage_as_parquet(adjacency, "targets")
    candidate_edges = adjacency.filter(size("targets") > 1).select(
        col("id").alias("lowest"),
        col("targets").alias("known"),
        explode("targets").alias("id"),
    )
    joined = salted_join(
        candidate_edges, adjacency, ["id"], load="degree", spread_by="lowest"
    )
    common_neighbours = joined.select(
        "lowest", "id", array_intersect("known", "targets").alias("highest")
    )
    triangle_nodes = common_neighbours.select(
        size("highest").alias("found"),
        posexplode(concat(array("lowest", "id"), "highest")).alias("corner", "id"),
    )
    triangles = triangle_nodes.groupBy("id").agg(
        F.sum(when(col("corner") < 2, col("found")).otherwise(1)).alias("triangles")
    )

    degree = col("degree")
    max_triangles = degree * (degree - 1.0) / 2
    clustering = when(degree > 1, col("triangles") / max_triangles).otherwise(0.0)
    node_stats = (
        graph.nodes.join(degrees, "id", "left").join(triangles, "id", "left").fillna(0)
    )
    return node_stats.select(
        "email", "degree", "triangles", clustering.alias("clustering")
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each address's ``core_number``: the largest ``k`` for which it is in the k-core.

    Starting from its degree, each node lowers its estimate to the largest ``k`` for which ``k``
    neighbours have an estimate of at least ``k`` (Montresor, De Pellegrini and Miorandi 2013).
    Neighbours are pre-aggregated by estimate, so even a hub only needs to sort a histogram.
    """
    graph = index_graph(distinct_links(edges))
    pairs = stage_as_parquet(graph.neighbour_pairs(), "pairs")
    nodes = compute_undirected_degrees(pairs)
    estimates = nodes.withColumnRenamed("degree", "core")
    links = to_bidirectional(pairs).withColumns(
        {"fixed": lit(None).cast("long"), "weight": lit(1)}
    )
    cores = propagate_until_converged(
        estimates,
        links,
        nodes,
        _update_core_estimates,
        _is_unaffected,
        _collapse_converged_neighbors,
    )
    core_number = zeroifnull("core").cast("int").alias("core_number")
    return graph.nodes.join(cores, "id", "left").select("email", core_number)


def _update_core_estimates(sent: DataFrame) -> DataFrame:
    """Return each node's updated estimate as ``core`` and its previous estimate as ``before``."""
    aggregates = zeroifnull(F.sum("weight")).alias("neighbours"), bool_or("own").alias(
        "own"
    )
    histogram = sent.groupBy(
        receiver_id(), coalesce("fixed", "core").alias("heard")
    ).agg(*aggregates)
    desc_window = Window.partitionBy("id").orderBy(desc("heard"))
    cumulative_count = F.sum("neighbours").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        histogram.withColumn("supported", least("heard", cumulative_count))
        .groupBy("id")
        .agg(F.max("supported").alias("core"), self_loop_value("heard").alias("before"))
        .withColumn("changed", col("core") < col("before"))
    )


def _is_unaffected(changed: DataFrame) -> Column:
    """Return a predicate for estimates that the latest changes cannot affect.

    A decrease from ``a`` to ``b`` can only lower estimates in ``(b, a]``, and only to ``b``.
    """
    min_core, max_previous = changed.agg(F.min("core"), F.max("before")).first()
    return ~col("core").between(min_core + 1, max_previous)


def _collapse_converged_neighbors(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace an active node's converged neighbours with one self-loop per ``fixed`` value."""
    final_cores = nodes.withColumn("final", when(col("settled"), col("core")))
    active_links = with_endpoint_values(links, final_cores, "final").filter(
        col("dst_final").isNull()
    )
    src = nvl2("src_final", "dst", "src").alias("src")
    fixed = coalesce("fixed", "src_final").alias("fixed")
    return active_links.groupBy(src, "dst", fixed).agg(F.sum("weight").alias("weight"))
