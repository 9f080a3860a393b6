"""Message passing for iterative algorithms: pre-partitioned edges and checkpointed loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, zeroifnull

from mailscope.operators.graph.indexing import with_endpoint_values
from mailscope.operators.skew import HotKeys
from mailscope.scratch import checkpoint, stage_as_parquet
from mailscope.session import (
    MAX_ROWS_PER_KEY,
    choose_partition_count,
    temporary_settings,
)

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 10
# Check for convergence more often, since any steps after the last change are wasted.
STEPS_PER_CONVERGENCE_CHECK = 5

# Every step has the same, known query plan. Replanning each stage would add overhead and lose the
# co-partitioning of edges and values. Stable class names let steps reuse generated code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


@contextmanager
def along_links(
    links: DataFrame, size: int, nodes: DataFrame | None = None
) -> Iterator[Step]:
    """Cache ``links`` for repeated joins and yield a function that sends messages along them.

    The function takes per-node values keyed by ``id`` and returns one row per outgoing edge of
    those nodes, with the edge's columns and the source node's values.

    Edges are partitioned by source once, checkpointed and cached, so each step shuffles only
    pre-aggregated values and executor loss costs only a re-read. Hot source keys (bulk senders)
    are salted across several partitions. Checkpoint any result that is used outside the block.

    Args:
        links: ``src``, ``dst`` and any additional columns.
        size: the approximate row count per step, used to choose the number of partitions.
        nodes: the materialised ``id`` and ``degree`` of the source nodes, if available. Avoids
            writing the edges a second time just to detect hot keys.
    """
    spark = links.sparkSession
    hot_keys = HotKeys(("src",))
    if size > MAX_ROWS_PER_KEY.get(spark):
        if nodes is None:
            links = checkpoint(links)
            nodes = links.groupBy("src").count().toDF("id", "degree")
        hot_keys = HotKeys.find(nodes.withColumnRenamed("id", "src"), ["src"], "degree")
    num_partitions = choose_partition_count(spark, size)
    partitioned_links = hot_keys.salt(links, spread_by="dst").repartition(
        num_partitions, *hot_keys.join_columns
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitioned_links = checkpoint(partitioned_links).persist()

    def send(values: DataFrame) -> DataFrame:
        src_values = hot_keys.replicate(values.withColumnRenamed("id", "src"))
        return partitioned_links.join(
            src_values.hint("shuffle_hash"), hot_keys.join_columns
        )

    try:
        with temporary_settings(
            spark,
            {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            yield send
    finally:
        partitioned_links.unpersist()


@contextmanager
def at_receivers(links: DataFrame, size: int) -> Iterator[Step]:
    """Like :func:`along_links`, but for messages that cannot be combined map-side.

    Edges are partitioned by destination, with the partition ID in ``home``. Each step shuffles a
    node's values once per partition that needs them, and grouping by keys that include ``home``
    needs no shuffle. Use :func:`along_links` for nodes with too many incoming edges for one task.
    """
    spark = links.sparkSession
    num_partitions = choose_partition_count(spark, size)
    keyed_links = links.withColumn("home", pmod(F.hash("dst"), lit(num_partitions)))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitioned_links = checkpoint(
            keyed_links.repartitionById(num_partitions, "home")
        )
        routing_table = checkpoint(
            partitioned_links.select("src", "home")
            .distinct()
            .repartition(num_partitions, "src")
        )
        partitioned_links, routing_table = (
            partitioned_links.persist(),
            routing_table.persist(),
        )

    def send(values: DataFrame) -> DataFrame:
        src_values = values.withColumnRenamed("id", "src").hint("shuffle_hash")
        replicated = routing_table.join(src_values, "src").repartitionById(
            num_partitions, "home"
        )
        return partitioned_links.join(replicated.hint("shuffle_hash"), ["home", "src"])

    try:
        with temporary_settings(
            spark,
            {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            yield send
    finally:
        partitioned_links.unpersist()
        routing_table.unpersist()


def with_self_loops(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop to every node, flagged by the ``own`` column.

    Each node then receives its own values along with those of its neighbours. This avoids a
    second join to compare the two, which would double the size of the query plan at each step.
    """
    self_loops = nodes.select(
        col("id").alias("src"), col("id").alias("dst"), lit(True).alias("own")
    )
    return links.withColumn("own", lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )


def self_loop_value(name: str) -> Column:
    """Return an aggregate that selects the value a node received over its self-loop."""
    return F.max(when(col("own"), col(name)))


def receiver_id() -> Column:
    """Return ``dst`` aliased as ``id``, for grouping messages by destination node."""
    return col("dst").alias("id")


def iterate_with_checkpoints(
    values: DataFrame, step: Step, num_iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times, checkpointing periodically and at the end."""
    for iteration in range(1, num_iterations + 1):
        values = step(values)
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == num_iterations:
            values = checkpoint(values)
    return values


def links_between_open(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are both still active (not ``settled``)."""
    active_links = with_endpoint_values(links, nodes.filter(~col("settled")), "settled")
    return active_links.select(*links.columns)


def propagate_until_converged(
    values: DataFrame,
    links: DataFrame,
    nodes: DataFrame,
    gather: Step,
    is_final: Callable[[DataFrame], Column],
    prune_links: Callable[[DataFrame, DataFrame], DataFrame] = links_between_open,
) -> DataFrame:
    """Propagate values along edges until none change, with no iteration limit.

    Whenever converged nodes account for over half of all edge endpoints, they are pruned along
    with their edges. Each step on a long path then processes only that path, not the whole graph.

    Args:
        values: the ``id`` and initial values of some or all nodes.
        links: ``src``, ``dst`` and any additional columns. Self-loops are added automatically.
        nodes: the materialised ``id`` and ``degree`` of all nodes.
        gather: aggregates incoming messages into new values and sets the ``changed`` flag.
        is_final: takes the rows that just changed and returns a predicate for the other rows
            that can no longer change.
        prune_links: takes the edges, and the nodes with their values and ``settled`` flag, and
            returns the edges that the active nodes still need.
    """
    converged_dfs = []
    total_load = zeroifnull(F.sum(col("degree") + 1))
    while True:
        size = nodes.agg(total_load).first()[0]
        with along_links(with_self_loops(links, nodes), size, nodes) as send:
            converged_size = 0
            while 2 * converged_size <= size:
                values = iterate_with_checkpoints(
                    values, lambda df: gather(send(df)), STEPS_PER_CONVERGENCE_CHECK
                )
                if values.filter("changed").count() == 0:
                    return reduce(DataFrame.union, [*converged_dfs, values]).drop(
                        "changed"
                    )
                is_converged = ~col("changed") & is_final(values.filter("changed"))
                converged_size = (
                    nodes.join(values.filter(is_converged), "id")
                    .agg(total_load)
                    .first()[0]
                )

        flagged_nodes = nodes.join(
            values.withColumn("settled", is_converged), "id", "left"
        )
        flagged_nodes = stage_as_parquet(
            flagged_nodes.fillna({"settled": False}), "nodes"
        )
        links = stage_as_parquet(prune_links(links, flagged_nodes), "links")
        nodes = flagged_nodes.filter(~col("settled")).select("id", "degree")
        converged_dfs.append(values.filter(is_converged))
        values = values.filter(~is_converged)
