"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Two fingerprints within distance ``d`` differ in at most ``d // 2`` bits in one of their two halves
(Norouzi, Punjani and Fleet, 2012), so each half serves as an index. For each half, a fingerprint
probes the small Hamming ball around its value and is assigned to the bucket (``cell``) of every
probed value present in the index. Full distances are then verified within each bucket.

An oversized bucket, caused by a large cluster of near-duplicates, is split recursively on the two
halves of its remaining bits. Buckets emit a spanning forest of their edges rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from mailscope.arguments import validate_int_at_least
from mailscope.functions.arrays import constant_array
from mailscope.llm.batches import map_batches
from mailscope.llm.tables import store
from mailscope.operators.skew import salted_join
from mailscope.session import PlanThreshold

# Buckets with more fingerprints than this are split into sub-buckets.
BUCKET_SIZE = PlanThreshold("spark.mailscope.fingerprintsPerCell", 2048)

# Segment width at each level. So few bits remain after the last level that bucket size is bounded.
_SEGMENT_BITS = (32, 16, 8, 4)


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``src``, ``dst``) between materialised, distinct ``fingerprint`` values.

    Two fingerprints end up in the same connected component if and only if there is a path between
    them in which each step has a Hamming distance of at most ``max_distance``.
    """
    validate_int_at_least("max_distance", max_distance, minimum=0)
    max_bucket_size = BUCKET_SIZE.get(fingerprints.sparkSession)
    members_df = fingerprints.select(
        "fingerprint", lit(0).alias("cell"), lit(0).alias("open_at")
    )
    leaf_bucket_dfs = []
    for segment_bits in _SEGMENT_BITS:
        matches_df = store(
            _split_into_sub_buckets(members_df, segment_bits, max_distance // 2),
            "matches",
        )
        bucket_sizes_df = store(
            matches_df.groupBy("cell").count().filter(col("count") > 1), "cells"
        )
        sized_df = salted_join(
            matches_df, bucket_sizes_df, ["cell"], load="count", spread_by="fingerprint"
        )
        is_oversized = col("count") > max_bucket_size
        if (
            segment_bits == _SEGMENT_BITS[-1]
            or bucket_sizes_df.filter(is_oversized).count() == 0
        ):
            leaf_bucket_dfs.append(sized_df)
            break
        leaf_bucket_dfs.append(sized_df.filter(~is_oversized))
        members_df = store(sized_df.filter(is_oversized).drop("count"), "crowded")

    by_bucket = reduce(DataFrame.union, leaf_bucket_dfs).groupBy("cell")
    buckets_df = by_bucket.agg(collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return map_batches(
        buckets_df, partial(_verify_candidates, max_distance), "src bigint, dst bigint"
    )


def _split_into_sub_buckets(
    members_df: DataFrame, segment_bits: int, radius: int
) -> DataFrame:
    """Assign each bucket's members to sub-buckets by the two segments starting at ``open_at``."""
    low_offset = col("open_at")
    high_offset = col("open_at") + segment_bits
    halves = array(
        struct(low_offset.alias("at"), high_offset.alias("open_at")),
        struct(high_offset.alias("at"), low_offset.alias("open_at")),
    )
    shifted = call_function("shiftrightunsigned", col("fingerprint"), col("at"))
    segments_df = members_df.select("fingerprint", "cell", inline(halves)).withColumn(
        "value", shifted.bitwiseAND((1 << segment_bits) - 1)
    )
    index_df = segments_df.select(
        xxhash64("cell", "at", "value").alias("cell")
    ).distinct()

    # The higher value of each pair probes the lower, so half of each Hamming ball is enough.
    probe_value = col("value").bitwiseXOR(col("flip"))
    probes_df = (
        segments_df.withColumn(
            "flip",
            explode(
                constant_array(_hamming_ball_masks(segment_bits, radius), "bigint")
            ),
        )
        .filter(probe_value <= col("value"))
        .select(
            xxhash64("cell", "at", probe_value).alias("cell"), "fingerprint", "open_at"
        )
    )
    # A materialised index has no aggregation above its shuffle, so Spark can split skewed buckets.
    return probes_df.join(
        store(index_df, "index").hint("shuffle_hash"), "cell", "left_semi"
    )


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all bitmasks of width ``n_bits`` with at most ``radius`` bits set."""
    combos_by_distance = (
        combinations(range(n_bits), distance) for distance in range(radius + 1)
    )
    return [
        sum(1 << bit for bit in positions)
        for combos in combos_by_distance
        for positions in combos
    ]


def _verify_candidates(max_distance: int, cells: pa.RecordBatch) -> Iterator[tuple]:
    """Compare all pairs in each bucket and link each fingerprint to the root of its component."""
    members = cells["members"].flatten().to_numpy()
    sizes = cells["members"].value_lengths()
    bucket_ends = np.repeat(np.cumsum(sizes.to_numpy()), sizes.to_numpy())
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(members))
    offset = 1
    while len(left := left[left + offset < bucket_ends[left]]):
        distances = np.bitwise_count(
            (members[left] ^ members[left + offset]).view(np.uint64)
        )
        matched = left[distances <= max_distance]
        roots = _union_sets(roots, node_ids[matched], node_ids[matched + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    yield nodes[roots[non_roots]], nodes[non_roots]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every node points to its set's lowest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
