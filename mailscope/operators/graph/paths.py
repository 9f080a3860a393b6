"""Graph traversal: hop distances, earliest arrival times and reachability estimates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from mailscope.arguments import validate_int_at_least
from mailscope.operators.edges import distinct_links
from mailscope.operators.graph.indexing import index_graph, compute_undirected_degrees
from mailscope.operators.graph.iteration import (
    along_links,
    self_loop_value,
    receiver_id,
    propagate_until_converged,
    with_self_loops,
)
from mailscope.scratch import checkpoint, stage_as_parquet

# 2^11 registers give a standard error of about 2.3% and take the space of about 32 narrow rows.
REACH_SKETCH_BITS = 11
_ROWS_PER_SKETCH = 32


def hop_distances(edges: DataFrame, origin: str | None = None) -> DataFrame:
    """Compute the shortest-path distance, in hops, from ``origin`` to every address.

    The default origin is the address with the highest in-degree.

    Returns ``email``, ``hops`` (null if unreachable) and ``via_email``, the predecessor on a
    shortest path. Ties go to the address that sorts first.
    """
    graph = index_graph(distinct_links(edges), ordered=True)
    origin_id = graph.most_written_to() if origin is None else graph.find(origin)
    initial_state = graph.nodes.filter(col("id") == origin_id).select(
        "id",
        lit(0).alias("hops"),
        lit(None).cast("bigint").alias("via"),
        lit(True).alias("changed"),
    )
    is_self_loop = col("own")
    is_new = ~bool_or(is_self_loop)
    updates = (
        F.min(when(is_self_loop, col("hops")).otherwise(col("hops") + 1)).alias("hops"),
        when(is_new, F.min("src")).otherwise(self_loop_value("via")).alias("via"),
        is_new.alias("changed"),
    )
    distances = propagate_until_converged(
        initial_state,
        graph.proper_links(),
        graph.degrees(),
        gather=lambda incoming: incoming.filter(is_self_loop | col("changed"))
        .groupBy(receiver_id())
        .agg(*updates),
        is_final=lambda frontier: lit(True),
    )

    # A bulk sender can be the predecessor of most addresses, so propagate its email along the
    # tree links to avoid a skewed join.
    tree = (
        distances.filter(col("via").isNotNull()).select("via", "id").toDF("src", "dst")
    )
    with along_links(tree, graph.node_count, graph.out_degrees()) as send:
        emails = graph.nodes.select("id", col("email").alias("via_email"))
        predecessors = checkpoint(send(emails).select(receiver_id(), "via_email"))
    joined = graph.nodes.join(distances, "id", "left").join(predecessors, "id", "left")
    return joined.select("email", "hops", "via_email")


def earliest_arrival_times(
    edges: DataFrame, since: datetime, origin: str | None = None
) -> DataFrame:
    """Compute the earliest arrival time at each address, leaving ``origin`` at time ``since``.

    An edge (``msg_id``, ``sent_at``, ``src``, ``dst``) can be traversed only if it is dated after
    the arrival time at its sender. The default origin is the address with the most distinct senders.

    Returns ``email``, ``known_at`` (null if unreachable), and the lowest ``via_msg_id`` that
    arrives at that time, with its sender ``via_email``.
    """
    edges = stage_as_parquet(edges.select("src", "dst", "sent_at", "msg_id"), "edges")
    nodes = compute_undirected_degrees(edges)
    if origin is None:
        in_degrees = distinct_links(edges).groupBy(receiver_id()).count()
        origin_node = checkpoint(in_degrees.orderBy(desc("count"), "id").limit(1))
    elif (origin_node := nodes.filter(col("id") == origin)).isEmpty():
        raise ValueError(f"{origin!r} is not in the graph")

    def make_arrival(time: Column, msg_id: Column, sender: Column) -> Column:
        return struct(
            time.alias("time"), msg_id.alias("msg_id"), sender.alias("sender")
        )

    typed_nulls = [
        lit(None).cast(edges.schema[name].dataType) for name in ("msg_id", "src")
    ]
    initial_arrival = make_arrival(unix_micros(lit(since)), *typed_nulls).alias("heard")
    is_self_loop = col("own")
    sent_at = unix_micros("sent_at")
    arrived_at = col("heard.time")
    should_propagate = is_self_loop | col("changed") & (sent_at > arrived_at)
    candidate = make_arrival(sent_at, col("msg_id"), col("src"))
    earliest = F.min(when(is_self_loop, col("heard")).otherwise(candidate))
    updates = earliest.alias("heard"), (
        ~earliest.eqNullSafe(self_loop_value("heard"))
    ).alias("changed")
    arrivals = propagate_until_converged(
        origin_node.select("id", initial_arrival, lit(True).alias("changed")),
        edges.filter(col("sent_at") > since),
        nodes,
        gather=lambda incoming: incoming.filter(should_propagate)
        .groupBy(receiver_id())
        .agg(*updates),
        is_final=lambda frontier: arrived_at
        <= frontier.agg(F.min(arrived_at)).first()[0],
    )
    return nodes.join(arrivals, "id", "left").select(
        col("id").alias("email"),
        timestamp_micros(arrived_at).alias("known_at"),
        col("heard.msg_id").alias("via_msg_id"),
        col("heard.sender").alias("via_email"),
    )


def estimate_reach(edges: DataFrame, hops: int = 3) -> DataFrame:
    """Estimate how many addresses, itself included, each address reaches within ``hops`` links.

    Each node holds a fixed-size HyperLogLog sketch of its reachable set and merges those of its
    recipients once per hop (HyperANF; Boldi, Rosa and Vigna 2011), so paths are never enumerated.
    """
    validate_int_at_least("hops", hops, minimum=1)
    graph = index_graph(distinct_links(edges))
    reversed_links = graph.proper_links().toDF("dst", "src")
    equivalent_rows = graph.link_count * _ROWS_PER_SKETCH
    with along_links(
        with_self_loops(reversed_links, graph.nodes), equivalent_rows
    ) as send:
        sketches = graph.nodes.select("id", xxhash64("email").alias("reached"))
        sketch_agg = hll_sketch_agg("reached", REACH_SKETCH_BITS)
        for _ in range(hops):
            sketches = (
                send(sketches).groupBy(receiver_id()).agg(sketch_agg.alias("reached"))
            )
            sketch_agg = hll_union_agg("reached")
        reach = checkpoint(
            sketches.select("id", hll_sketch_estimate("reached").alias("reach"))
        )
    capped_reach = least("reach", lit(graph.node_count)).alias("reach")
    return graph.nodes.join(reach, "id").select("email", capped_reach)
