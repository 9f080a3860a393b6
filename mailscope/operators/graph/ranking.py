"""Centrality measures: PageRank variants and HITS (hubs and authorities)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, least, lit, when

from mailscope.arguments import validate_int_at_least, validate_fraction
from mailscope.operators.edges import (
    count_edges_per_link,
    distinct_links,
    with_out_degree,
)
from mailscope.operators.graph.indexing import Graph, index_graph, reverse_links
from mailscope.operators.graph.iteration import (
    STEPS_PER_CHECKPOINT,
    along_links,
    self_loop_value,
    receiver_id,
    iterate_with_checkpoints,
    with_self_loops,
)
from mailscope.operators.tables import desc_rounded, top_n_rows
from mailscope.scratch import checkpoint

ITERATIONS = 20
DAMPING = 0.85
TOP_ADDRESSES = 100


def pagerank(
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank addresses by a fixed number of unnormalised PageRank iterations.

    Every sender starts at 1 and splits its rank evenly over its distinct recipients. An address
    that receives contributions gets ``1 - damping`` plus ``damping`` times their sum.

    This is not textbook PageRank: an address that receives nothing is dropped and stops
    contributing, and the rank of dangling nodes (addresses that never send) is not redistributed.
    See :func:`find_dropped_addresses` for the dropped addresses and :func:`converged_pagerank`
    for the textbook form.

    Returns ``email`` and ``pagerank``. With ``within``, each group of edges is ranked
    independently, all in the same iterations, and the grouping columns come first.
    """
    _validate_params(iterations, damping)
    graph = index_graph(distinct_links(edges, within), within=within)
    return _run_pagerank(graph, iterations, damping).select(
        *within, "email", "pagerank"
    )


def weighted_pagerank(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Like :func:`pagerank`, but weight each link by its number of edges."""
    _validate_params(iterations, damping)
    graph = index_graph(count_edges_per_link(edges), weight="edge_count")
    return _run_pagerank(graph, iterations, damping).select("email", "pagerank")


def _validate_params(iterations: int, damping: float) -> None:
    validate_int_at_least("iterations", iterations, minimum=0)
    validate_fraction("damping", damping)


def _damped_sum(contribution: Column, damping: float) -> Column:
    return (1 - damping) + damping * F.sum(contribution)


def _run_pagerank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    ranks = graph.nodes.filter(col("out_degree") > 0).select(
        "id", lit(1.0).alias("pagerank")
    )
    new_rank = _damped_sum(col("pagerank") * col("share"), damping).alias("pagerank")
    with along_links(
        graph.links.drop("weight"), graph.link_count, graph.out_degrees()
    ) as send:
        ranks = iterate_with_checkpoints(
            ranks,
            lambda prev: send(prev).groupBy(receiver_id()).agg(new_rank),
            iterations,
        )
    return graph.nodes.join(ranks, "id")


def rank_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute each link's contribution: its source's rank divided by the source's ``out_degree``.

    Links whose source has no row in ``ranks`` are excluded.
    """
    links = with_out_degree(
        distinct_links(edges), ranks.withColumnRenamed("email", "src")
    )
    contribution = (col("pagerank") / col("out_degree")).alias("contribution")
    return links.select("src", "dst", "out_degree", contribution)


def update_ranks(contributions: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the next iteration's ranks from the output of :func:`rank_contributions`."""
    new_rank = _damped_sum(col("contribution"), damping).alias("pagerank")
    return contributions.groupBy(col("dst").alias("email")).agg(new_rank)


def top_ranks(
    ranks: DataFrame, n: int = TOP_ADDRESSES, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` highest ranks with their ``place``, breaking ties by address."""
    top = top_n_rows(ranks, n, [desc_rounded("pagerank"), "email"], within)
    return top.select(*within, "place", "email", "pagerank")


def find_dropped_addresses(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return the addresses that :func:`pagerank` drops, with the last iteration that ranked them.

    An address is ranked in iteration ``t`` if and only if a walk of ``t`` links ends at it, so
    ``last_round`` is the length of the longest such walk.
    """
    validate_int_at_least("iterations", iterations, minimum=1)
    graph = index_graph(distinct_links(edges))
    walks = graph.nodes.select("id", lit(0).alias("last_round"))
    max_length = F.max(when(col("own"), 0).otherwise(col("last_round") + 1)).alias(
        "last_round"
    )
    links = with_self_loops(graph.links.select("src", "dst"), graph.nodes)
    with along_links(links, graph.link_count, graph.out_degrees()) as send:
        walks = iterate_with_checkpoints(
            walks,
            lambda prev: send(prev).groupBy(receiver_id()).agg(max_length),
            iterations,
        )
    dropped = walks.filter(col("last_round") < iterations)
    return graph.nodes.join(dropped, "id").select(
        "email", "last_round", "in_degree", "out_degree"
    )


def converged_pagerank(
    edges: DataFrame, tolerance: float = 0.001, damping: float = DAMPING
) -> DataFrame:
    """Compute textbook PageRank: every address is ranked, and the ranks sum to the node count.

    Every rank is within the relative ``tolerance`` of the exact solution. Redistributing the rank
    of dangling nodes uniformly only rescales the solution, so the iterations skip that step and
    the result is normalised once at the end.
    """
    validate_fraction("tolerance", tolerance)
    validate_fraction("damping", damping)
    graph = index_graph(distinct_links(edges))
    # A rank is a sum of increments ("gain") starting at 1; each step propagates only the latest.
    ranks = graph.nodes.select("id", lit(1.0).alias("gain"), lit(1.0).alias("total"))
    gain = damping * coalesce(F.sum(col("gain") * col("share")), lit(0.0))
    updates = gain.alias("gain"), (self_loop_value("total") + gain).alias("total")

    links = with_self_loops(graph.links.drop("weight"), graph.nodes)
    with along_links(links, graph.link_count, graph.out_degrees()) as send:
        for steps in itertools.count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
            ranks = iterate_with_checkpoints(
                ranks,
                lambda prev: send(prev).groupBy(receiver_id()).agg(*updates),
                STEPS_PER_CHECKPOINT,
            )
            # Both terms bound the fraction of any rank that later increments can still add.
            error_bound = least(
                F.max("gain"), (steps + 1) * F.max(col("gain") / col("total"))
            )
            error, total = ranks.agg(error_bound, F.sum("total")).first()
            if error is None or error <= tolerance / (1 + tolerance):
                break
    normalised_rank = col("total") * (graph.node_count / (total or 1.0))
    return graph.nodes.join(ranks, "id").select(
        "email", normalised_rank.alias("pagerank")
    )


def personalized_pagerank(
    edges: DataFrame,
    origin: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Score addresses by proximity to ``origin``, by default the one with the highest in-degree.

    The random walk starts at the origin, and returns to it on a restart or from a dangling node.
    Returns ``email`` and ``score`` for scores above 0; the scores sum to 1.
    """
    _validate_params(iterations, damping)
    graph = index_graph(distinct_links(edges))
    origin_id = lit(
        graph.most_written_to() if origin is None else graph.find(origin)
    ).cast("bigint")
    teleport_links = graph.nodes.filter(col("out_degree") == 0).select(
        col("id").alias("src"), origin_id.alias("dst"), lit(1.0).alias("share")
    )
    origin_node = graph.nodes.filter(col("id") == origin_id)
    links = with_self_loops(
        graph.links.drop("weight").unionByName(teleport_links), origin_node
    )

    incoming_score = coalesce(F.sum(col("score") * col("share")), lit(0.0))
    restart_score = when(bool_or("own"), 1 - damping).otherwise(0.0)
    score = (damping * incoming_score + restart_score).alias("score")
    scores = origin_node.select("id", lit(1.0).alias("score"))
    with along_links(links, graph.link_count, graph.out_degrees()) as send:
        scores = iterate_with_checkpoints(
            scores,
            lambda prev: send(prev).groupBy(receiver_id()).agg(score),
            iterations,
        )
    return graph.nodes.join(scores.filter(col("score") > 0), "id").select(
        "email", "score"
    )


def hubs_and_authorities(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute Kleinberg's HITS ``hub`` and ``authority`` scores, each scaled to a maximum of 1.

    An authority receives mail from good hubs, and a hub sends mail to good authorities. Scaling
    preserves the ratios between scores, so it is done only at checkpoints, to prevent overflow.
    """
    validate_int_at_least("iterations", iterations, minimum=1)
    graph = index_graph(distinct_links(edges))
    links = checkpoint(graph.links.select("src", "dst"))

    def sum_by_receiver(incoming: DataFrame) -> DataFrame:
        return incoming.groupBy(receiver_id()).agg(F.sum("value").alias("value"))

    def normalise(scores: DataFrame) -> DataFrame:
        scores = checkpoint(scores)
        max_score = scores.agg(F.max("value")).first()[0]
        return scores.withColumn("value", col("value") / (max_score or 1.0))

    with (
        along_links(links, graph.link_count, graph.out_degrees()) as send_to_recipients,
        along_links(
            reverse_links(links), graph.link_count, graph.degrees()
        ) as send_to_senders,
    ):
        hubs = graph.nodes.select("id", lit(1.0).alias("value"))
        for iteration in range(1, iterations + 1):
            authorities = sum_by_receiver(send_to_recipients(hubs))
            if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                authorities = normalise(authorities)
            hubs = sum_by_receiver(send_to_senders(authorities))
        hubs = normalise(hubs)
    return (
        graph.nodes.join(hubs.withColumnRenamed("value", "hub"), "id", "left")
        .join(authorities.withColumnRenamed("value", "authority"), "id", "left")
        .select("email", "hub", "authority")
        .fillna(0.0)
    )
