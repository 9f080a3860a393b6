"""Exact top-k inner product search using a Voronoi-partitioned kNN join (Lu et al., 2012).

Queries and candidates are assigned to the cell of their nearest pivot. Per-cell statistics bound
the neighbour distance for each query group, so a candidate is replicated only to groups that may
need it. Each group is processed in bounded-size tiles, which spreads skewed cells across tasks.
Pivots and pruning bounds affect only performance: scores are exact integers.

Vectors whose norm is large enough to risk overflow fall back to a brute-force comparison using
Python's arbitrary-precision integers.
"""

from __future__ import annotations

import heapq
import math
import operator
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from mailscope.arguments import validate_int_at_least
from mailscope.functions.arrays import l2_norm
from mailscope.llm.batches import map_batches
from mailscope.llm.tables import store
from mailscope.llm.voronoi import (
    VoronoiCells,
    SphereProjection,
    to_padded_matrix,
    choose_pivots,
    distances,
    group_cells,
    compute_pruning_bounds,
)
from mailscope.operators.tables import top_n_rows
from mailscope.session import PlanThreshold

# Approximate maximum number of queries and candidates compared in one task.
TILE_QUERIES = PlanThreshold("spark.mailscope.tileQueries", 8192)
TILE_CANDIDATES = PlanThreshold("spark.mailscope.tileCandidates", 16384)
# Caps the size of the sample, the cell statistics and the routing table (one row per pivot pair).
MAX_PIVOTS = 512

_SAMPLES_PER_PIVOT = 16
_SCORES_PER_BATCH = 1 << 20
# Inner products fit in int64 for norms below the first limit. Products below the second limit are
# also exact as doubles.
_MAX_NORM = 3e9
_MAX_EXACT_DOUBLE = 2.0**52
# Python integer arithmetic is slow, so fallback tiles shrink by this factor in each dimension.
_UNBOUNDED_TILE_DIVISOR = 16

_TILE_KEYS = ("group", "part", "slice")
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to floor(scale * x), or null if that is null, infinite or NaN.

    The results are whole numbers stored as doubles, since they may not fit in int64.
    """

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        floored = when(F.abs(scaled) < _MAX_EXACT_DOUBLE, floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return transform(embedding, quantise_component)


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all if there are fewer.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id, and self-matches are
    excluded. A pair whose inner product overflows int64 is ranked exactly but has a null ``score``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate ids keep their lexicographically smallest vector.

    The result is empty if either input is empty. Extra columns are ignored, regardless of name.
    """
    validate_int_at_least("k", k, minimum=1)
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    may_overflow = col("too_long")
    scores = _compute_bounded_scores(
        _filter_bounded_vectors(queries), _filter_bounded_vectors(candidates), k
    )
    scores = scores.withColumn("excess", lit(_encode_sort_key(0)))
    scores = scores.union(
        _compute_unbounded_scores(queries.filter(may_overflow), candidates, k)
    )
    scores = scores.union(
        _compute_unbounded_scores(
            _filter_bounded_vectors(queries), candidates.filter(may_overflow), k
        )
    )
    top_k = top_n_rows(
        scores, k, [desc("score"), desc("excess"), "vec_id"], within=["query_id"]
    )
    score = when(col("excess") == lit(_encode_sort_key(0)), col("score")).alias("score")
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", score)


def _vector_norm() -> Column:
    return l2_norm(col("vector").cast("array<double>"))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by ``vec_id`` and flag int64 overflow risk as ``too_long``."""
    is_float = vectors.select("vector").dtypes[0][1] in (
        "array<float>",
        "array<double>",
    )
    vector = col("vector").cast("array<double>" if is_float else "array<long>")
    typed_df = vectors.select(col("vec_id").cast("long"), vector)
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    valid_df = typed_df.filter(col("vec_id").isNotNull() & is_finite)
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return store(
        deduplicated_df.withColumn("too_long", _vector_norm() > _MAX_NORM), "vectors"
    )


def _filter_bounded_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(~col("too_long")).select(
        "vec_id", col("vector").cast("array<long>")
    )


def _compute_bounded_scores(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Score vectors that cannot overflow int64, returning a superset of each query's top ``k``."""
    num_candidates, candidate_dim, max_norm = candidates.agg(
        count("*"), F.max(F.size("vector")), F.max(_vector_norm())
    ).first()
    query_dim = queries.agg(F.max(F.size("vector"))).first()[0]
    if num_candidates == 0 or query_dim is None:
        return candidates.sparkSession.createDataFrame([], _SCORES_SCHEMA)
    projection = SphereProjection(max(candidate_dim, query_dim), max(max_norm, 1.0))
    query_tiles, candidate_tiles = _build_tiles(
        queries, candidates, projection, num_candidates, k
    )
    tiles = query_tiles.groupBy(*_TILE_KEYS).cogroup(
        candidate_tiles.groupBy(*_TILE_KEYS)
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(k, projection, left, right), _SCORES_SCHEMA
    )


def _compute_unbounded_scores(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Score vectors of any norm. ``score`` is clamped to int64; ``excess`` orders the overflow."""
    spark = queries.sparkSession
    schema = f"{_SCORES_SCHEMA}, excess binary"
    num_parts = math.ceil(
        queries.count() * _UNBOUNDED_TILE_DIVISOR / TILE_QUERIES.get(spark)
    )
    num_slices = math.ceil(
        candidates.count() * _UNBOUNDED_TILE_DIVISOR / TILE_CANDIDATES.get(spark)
    )
    if num_parts == 0 or num_slices == 0:
        return spark.createDataFrame([], schema).limit(0)
    tiling = {"group": lit(0), "parts": lit(num_parts), "slices": lit(num_slices)}
    tiling = {name: value.cast("long") for name, value in tiling.items()}
    query_tiles = _replicate_to_tiles(queries.withColumns(tiling), "part", "slice")
    candidate_tiles = _replicate_to_tiles(
        candidates.withColumns(tiling), "slice", "part"
    )
    tiles = query_tiles.groupBy(*_TILE_KEYS).cogroup(
        candidate_tiles.groupBy(*_TILE_KEYS)
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile_unbounded(k, left, right), schema
    )


def _replicate_to_tiles(
    rows: DataFrame, partition_key: str, replication_key: str
) -> DataFrame:
    bucket = pmod(xxhash64("vec_id"), f"{partition_key}s").alias(partition_key)
    replica = explode(sequence(lit(0), col(f"{replication_key}s") - 1)).alias(
        replication_key
    )
    return rows.select("group", bucket, replica, "vec_id", "vector")


def _build_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    projection: SphereProjection,
    num_candidates: int,
    k: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and candidates, with each row replicated to the tiles that need it."""
    num_pivots = min(math.isqrt(num_candidates), MAX_PIVOTS)
    sample = candidates.orderBy(xxhash64("vec_id")).limit(
        _SAMPLES_PER_PIVOT * num_pivots
    )
    pivots = choose_pivots(
        projection.candidates(sample.toArrow()["vector"]), num_pivots
    )
    queries = _with_nearest_pivot(queries, projection.queries, pivots)
    candidates = _with_nearest_pivot(candidates, projection.candidates, pivots)
    # Compute bounds for k + 1 neighbours, since one of them may be the query itself.
    groups, routes = _plan_cell_routing(queries, candidates, pivots, k + 1)

    routed_candidates = candidates.join(broadcast(routes), "cell").filter(
        "distance >= min_distance"
    )
    grouped_queries = queries.join(broadcast(groups), "cell")
    return _replicate_to_tiles(grouped_queries, "part", "slice"), _replicate_to_tiles(
        routed_candidates, "slice", "part"
    )


def _with_nearest_pivot(
    vectors: DataFrame, lift: Callable, pivots: np.ndarray
) -> DataFrame:
    """Add each vector's nearest pivot as ``cell`` and its ``distance`` to that pivot."""
    schema = "vec_id bigint, vector array<bigint>, cell bigint, distance double"
    return store(
        map_batches(vectors, partial(_assign_nearest_pivot, lift, pivots), schema),
        "cells",
    )


def _assign_nearest_pivot(
    lift: Callable, pivots: np.ndarray, batch: pa.RecordBatch
) -> Iterator[tuple]:
    chunk_size = _SCORES_PER_BATCH // len(pivots)
    for chunk in (
        batch[start : start + chunk_size] for start in range(0, len(batch), chunk_size)
    ):
        pivot_distances = distances(lift(chunk["vector"]), pivots)
        yield chunk["vec_id"], chunk["vector"], pivot_distances.argmin(
            axis=1
        ), pivot_distances.min(axis=1)


def _summarise_cells(assignments: DataFrame, num_cells: int) -> VoronoiCells:
    cells = VoronoiCells(np.zeros(num_cells, np.int64), np.full(num_cells, -np.inf))
    cell_stats = assignments.groupBy("cell").agg(count("*"), F.max("distance"))
    for cell, size, radius in cell_stats.collect():
        cells.sizes[cell], cells.radii[cell] = size, radius
    return cells


def _plan_cell_routing(
    queries: DataFrame, candidates: DataFrame, pivots: np.ndarray, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return lookup tables mapping query cells to their group and candidate cells to target groups.

    A route applies only to candidates at least ``min_distance`` from their pivot. Both tables hold
    each group's number of query partitions (``parts``) and candidate partitions (``slices``).
    """
    spark = queries.sparkSession
    query_cells, candidate_cells = (
        _summarise_cells(df, len(pivots)) for df in (queries, candidates)
    )
    knn_distances = np.full((len(pivots), k), np.inf)
    nearest_df = top_n_rows(
        candidates.select("cell", "distance"), k, ["distance"], within=["cell"]
    )
    cell_ids, distance, rank = (
        column.to_numpy() for column in nearest_df.toArrow().columns
    )
    knn_distances[cell_ids, rank - 1] = distance

    pivot_distances, groups, routes = distances(pivots, pivots), [], []
    max_queries = TILE_QUERIES.get(spark)
    max_candidates = TILE_CANDIDATES.get(spark)
    queries_per_core = math.ceil(
        query_cells.sizes.sum() / spark.sparkContext.defaultParallelism
    )
    for group, member_cells in enumerate(
        group_cells(pivot_distances, query_cells, min(queries_per_core, max_queries))
    ):
        min_distances = compute_pruning_bounds(
            member_cells, pivot_distances, query_cells, knn_distances
        )
        source_cells = np.flatnonzero(min_distances <= candidate_cells.radii).tolist()
        num_candidates = int(candidate_cells.sizes[source_cells].sum())
        num_parts = math.ceil(query_cells.sizes[member_cells].sum() / max_queries)
        tiling = {
            "group": group,
            "parts": num_parts,
            "slices": math.ceil(num_candidates / max_candidates),
        }
        groups += [{"cell": cell, **tiling} for cell in member_cells]
        routes += [
            {"cell": cell, "min_distance": min_distances[cell], **tiling}
            for cell in source_cells
        ]
    return tuple(
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (groups, routes)
    )


def _search_tile(
    k: int, projection: SphereProjection, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return a superset of the top ``k`` candidates for each query in one tile."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = (
        to_padded_matrix(table["vector"], projection.width)
        for table in (queries, candidates)
    )
    if (
        np.linalg.norm(query_matrix, axis=1).max(initial=0) * projection.radius
        < _MAX_EXACT_DOUBLE
    ):
        query_matrix = query_matrix.astype(float)
        candidate_matrix = candidate_matrix.astype(float)

    results = [np.empty((3, 0), np.int64)]
    limit = min(k + 1, len(candidate_ids))
    batch_size = math.ceil(_SCORES_PER_BATCH / max(len(candidate_ids), 1))
    for start in range(0, len(query_ids) if limit else 0, batch_size):
        scores = query_matrix[start : start + batch_size] @ candidate_matrix.T
        cutoff = np.partition(scores, -limit, axis=1)[:, -limit, None]
        is_tied = scores == cutoff
        rows, columns = np.nonzero(
            (scores > cutoff) | is_tied & (is_tied.cumsum(axis=1) <= limit)
        )
        matches = [
            query_ids[start + rows],
            candidate_ids[columns],
            scores[rows, columns].astype(np.int64),
        ]
        results.append(np.stack(matches)[:, matches[0] != matches[1]])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _search_tile_unbounded(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Search one tile like ``_search_tile``, using arbitrary-precision integers."""
    query_rows, candidate_rows = (
        [
            (row["vec_id"], [int(value) for value in row["vector"]])
            for row in table.to_pylist()
        ]
        for table in (queries, candidates)
    )
    results = []
    for query_id, query in query_rows:
        scores = (
            (-sum(map(operator.mul, query, vector)), candidate_id)
            for candidate_id, vector in candidate_rows
            if candidate_id != query_id
        )
        for negated_score, vec_id in heapq.nsmallest(k, scores):
            clamped_score = min(max(-negated_score, -(2**63)), 2**63 - 1)
            results.append(
                (
                    query_id,
                    vec_id,
                    clamped_score,
                    _encode_sort_key(-negated_score - clamped_score),
                )
            )
    int_fields = [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
    rows = pa.array(results, pa.struct([*int_fields, ("excess", pa.binary())]))
    return pa.Table.from_struct_array(rows)


def _encode_sort_key(value: int) -> bytes:
    """Encode an integer as order-preserving bytes: a sign and length header, then the value."""
    num_bytes = (value.bit_length() + 7) // 8
    header = 2**15 + (num_bytes if value > 0 else -num_bytes)
    return header.to_bytes(2) + (value % 256**num_bytes).to_bytes(num_bytes)
