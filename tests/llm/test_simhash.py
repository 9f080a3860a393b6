import random

import pytest
import xxhash

from mailscope.llm.hamming import BUCKET_SIZE, find_spanning_edges
from mailscope.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from mailscope.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df, get_executed_plan


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def brute_force_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(fingerprints, max_distance=3):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, pairs)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [prose(rng, 400) for _ in range(12)]
    texts += [
        text.replace(text.split()[n], "changed", 1) for n, text in enumerate(texts * 3)
    ]
    texts += [texts[0].replace(" ", "\n ")] * 20 + [
        prose(rng, 40_000),
        "A row WITHOUT an id",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, "alone and without an id")]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [(doc_id, brute_force_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_groups({value for _, value in fingerprints})

    def get_min_doc_id(value):
        ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in components[value] and doc_id is not None
        )
        return min(ids, default=None)

    return [
        (doc_id, value, get_min_doc_id(value), components[value])
        for doc_id, value in fingerprints
    ]


def test_clusters_match_brute_force(spark, rows, expected):
    assert any(len(component) > 1 for *_, component in expected)
    assert_rows(
        cluster_near_duplicates(make_documents_df(spark, rows)),
        [row[:3] for row in expected],
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows, expected):
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
        )
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(min_doc_id,) for min_doc_id, _ in {row[2:] for row in expected}],
    )


@pytest.mark.parametrize(("distance", "cell_size"), [(3, 2048), (3, 12), (4, 2048)])
def test_spanning_edge_components_match_brute_force(spark, distance, cell_size):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        flippable_bits = rng.sample(range(64), 24)
        flips = (rng.sample(flippable_bits, rng.randint(0, 7)) for _ in range(80))
        fingerprints.update(
            to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips
        )
    with temporary_settings(spark, {BUCKET_SIZE.key: str(cell_size)}):
        edges = collect_rows(
            find_spanning_edges(
                make_df(spark, "fingerprint bigint", zip(fingerprints)), distance
            )
        )
    assert find_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
