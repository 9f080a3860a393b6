"""Map addresses to integer node IDs so that iterations hash and shuffle eight-byte keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from mailscope.operators.skew import salted_join
from mailscope.operators.tables import with_row_index
from mailscope.scratch import stage_as_parquet
from mailscope.session import MAX_ROWS_PER_KEY


@dataclass(frozen=True)
class Graph:
    """A directed graph with integer node IDs.

    Attributes:
        nodes: ``id``, ``email``, ``out_degree``, ``in_degree`` and any grouping columns.
        links: ``src``, ``dst``, ``weight``, and the edge's ``share`` of its source's out-weight.
        node_count: the number of nodes.
        link_count: the number of edges.
    """

    nodes: DataFrame
    links: DataFrame
    node_count: int
    link_count: int

    def proper_links(self) -> DataFrame:
        """Return the ``src`` and ``dst`` of each edge, excluding self-loops."""
        return self.links.select("src", "dst").filter(col("src") != col("dst"))

    def neighbour_pairs(self) -> DataFrame:
        """Return distinct undirected edges without self-loops, with the lower ID as ``src``."""
        return to_undirected(self.links)

    def degrees(self) -> DataFrame:
        """Return each node's ``id`` and total ``degree`` (in-degree plus out-degree)."""
        return self.nodes.select(
            "id", (col("out_degree") + col("in_degree")).alias("degree")
        )

    def out_degrees(self) -> DataFrame:
        """Return each node's ``id`` and its out-degree as ``degree``."""
        return self.nodes.select("id", col("out_degree").alias("degree"))

    def most_written_to(self) -> int | None:
        """Return the ID of the node with the highest in-degree, breaking ties by address."""
        top_node = self.nodes.orderBy(desc("in_degree"), "email").first()
        return None if top_node is None else top_node["id"]

    def find(self, email: str) -> int:
        """Return the node ID of an address. Raises ``ValueError`` if it is not in the graph."""
        node = self.nodes.filter(col("email") == email).first()
        if node is None:
            raise ValueError(f"{email!r} is not in the graph")
        return node["id"]


def index_graph(
    links: DataFrame,
    *,
    weight: str | None = None,
    within: Sequence[str] = (),
    ordered: bool = False,
) -> Graph:
    """Build a graph from deduplicated edges, assigning an integer ID to each address.

    Args:
        links: one row per ``src`` and ``dst``, and per group if ``within`` is set.
        weight: the edge weight column. If omitted, every edge has weight 1.
        within: non-null grouping columns that split the edges into separate graphs.
        ordered: assign IDs from 0 in address order, at the cost of a sort. This makes the IDs
            independent of the input partitioning.
    """
    weight_col = lit(1) if weight is None else col(weight)
    links = stage_as_parquet(
        links.select(*within, "src", "dst", weight_col.alias("weight")), "links"
    )

    is_src = col("end") == 0
    nodes = (
        links.select(
            *within, "weight", posexplode(array("src", "dst")).alias("end", "email")
        )
        .groupBy(*within, "email")
        .agg(
            count_if(is_src).alias("out_degree"),
            count_if(~is_src).alias("in_degree"),
            F.sum(when(is_src, col("weight"))).alias("out_weight"),
        )
    )
    if ordered:
        nodes = with_row_index(nodes, [*within, "email"], "id")
    else:
        nodes = nodes.withColumn("id", monotonically_increasing_id())
    nodes = stage_as_parquet(nodes, "nodes")
    stats = nodes.agg(
        count("*").alias("nodes"),
        zeroifnull(F.sum("out_degree")).alias("links"),
        *(
            zeroifnull(F.max(degree_col)).alias(degree_col)
            for degree_col in ("out_degree", "in_degree")
        ),
    ).first()

    def index_endpoint(
        df: DataFrame,
        endpoint: str,
        other_endpoint: str,
        degree_col: str,
        *extra_cols: str,
    ) -> DataFrame:
        id_lookup = nodes.select(
            *within, col("email").alias(endpoint), "id", degree_col, *extra_cols
        )
        if stats[degree_col] > MAX_ROWS_PER_KEY.get(df.sparkSession):
            joined = salted_join(
                df,
                id_lookup,
                [*within, endpoint],
                load=degree_col,
                spread_by=other_endpoint,
            )
        else:
            joined = df.join(id_lookup, [*within, endpoint])
        return joined.drop(endpoint, degree_col).withColumnRenamed("id", endpoint)

    links = index_endpoint(links, "src", "dst", "out_degree", "out_weight")
    links = index_endpoint(links, "dst", "src", "in_degree")
    share = (col("weight") / col("out_weight")).alias("share")
    return Graph(
        nodes=nodes.drop("out_weight"),
        links=links.select("src", "dst", "weight", share),
        node_count=stats["nodes"],
        link_count=stats["links"],
    )


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse each edge by swapping ``src`` and ``dst``."""
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def to_undirected(links: DataFrame) -> DataFrame:
    """Return distinct undirected edges without self-loops, with the lower endpoint as ``src``."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return links.filter(col("src") != col("dst")).select(*endpoints).distinct()


def to_bidirectional(pairs: DataFrame) -> DataFrame:
    """Expand each undirected edge into one edge per direction, in a single scan."""
    reversed_link = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in pairs.columns if name not in ("src", "dst")]
    return pairs.select(inline(array(struct("src", "dst"), reversed_link)), *other_cols)


def compute_undirected_degrees(pairs: DataFrame) -> DataFrame:
    """Compute and materialise the ``id`` and ``degree`` of each node in an undirected edge list."""
    endpoints = pairs.select(explode(array("src", "dst")).alias("id"))
    return stage_as_parquet(
        endpoints.groupBy("id").agg(count("*").alias("degree")), "degrees"
    )


def with_endpoint_values(
    links: DataFrame,
    nodes: DataFrame,
    column: str,
    endpoints: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Join a node column onto the edges as ``<endpoint>_<column>``.

    ``nodes`` must be materialised and include ``id`` and ``degree``.
    """
    for endpoint in endpoints:
        values = nodes.select("id", column, "degree").toDF(
            endpoint, f"{endpoint}_{column}", "degree"
        )
        other_endpoint = "dst" if endpoint == "src" else "src"
        links = salted_join(
            links, values, [endpoint], load="degree", spread_by=other_endpoint
        )
        links = links.drop("degree")
    return links
