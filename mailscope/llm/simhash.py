"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are split on whitespace, with A-Z lowercased, into shingles of ``shingle_words`` words.
Repeated shingles are kept, and a shorter text is a single shingle. A fingerprint bit is set if it
is set in more than half of the shingles' XXH64 hashes. A text without words has fingerprint 0 and
is matched like any other. Clusters are the connected components of the graph that links
fingerprints within a Hamming distance of ``max_distance``.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, to_json

from mailscope.arguments import validate_int_at_least
from mailscope.llm.batches import make_text_udf
from mailscope.llm.hamming import find_spanning_edges
from mailscope.llm.segments import concat_ranges, sizes_to_segment_ids, find_run_offsets
from mailscope.llm.tables import to_keyed_rows, row_key, store
from mailscope.llm.words import LOWERCASE_TABLE, split_words
from mailscope.operators.graph.components import label_components
from mailscope.operators.skew import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
# Number of shingles hashed per batch. Small enough for the per-bit counts to fit in 16 bits.
_SHINGLES_PER_BATCH = 1 << 14


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer."""
    validate_int_at_least("shingle_words", shingle_words, minimum=1)
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in the row's cluster.

    Rows with a null id still connect other rows. A cluster of only such rows has a null id.

    Null text is treated as empty. The output has one row per input row, including duplicates, so
    empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    clusters = store(_classes(fingerprints, max_distance), "classes")
    labelled = salted_join(
        fingerprints, clusters, ["fingerprint"], load="rows", spread_by="key"
    )
    return labelled.select(
        "key.doc_id", "fingerprint", col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the lowest id, with nulls ordered last.

    Ties are broken by a hash of the text and then by the remaining columns.
    """
    clusters = _classes(_fingerprint_documents(documents, shingle_words), max_distance)
    canonical_keys = clusters.filter(col("first") == col("own_first")).select(
        "first.key"
    )
    tiebreaker = to_json(col("row").withField("text", col("row.text").isNull()))
    distinct_rows = (
        to_keyed_rows(documents)
        .groupBy("key")
        .agg(min_by("row", tiebreaker).alias("row"))
    )
    return distinct_rows.join(
        store(canonical_keys, "keepers"), "key", "left_semi"
    ).select("row.*")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = documents.select(
        row_key(), simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    return store(fingerprints, "fingerprints")


def _classes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Cluster the fingerprints and return one row per distinct fingerprint.

    ``rows`` is its row count, ``own_first`` its first row and ``first`` its cluster's first row.
    """
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("rows"), F.min(sort_key).alias("own_first")
    )
    distinct_fingerprints = store(distinct_fingerprints, "distinct")
    nodes = distinct_fingerprints.withColumn("id", col("fingerprint"))
    members = label_components(
        nodes, find_spanning_edges(distinct_fingerprints, max_distance)
    )
    component_stats = members.groupBy("component").agg(
        F.min("own_first").alias("first"), count("*").alias("size")
    )
    clusters = salted_join(
        members,
        store(component_stats, "summary"),
        ["component"],
        load="size",
        spread_by="id",
    )
    return clusters.select("fingerprint", "rows", "own_first", "first")


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> np.ndarray:
    words = split_words(texts, LOWERCASE_TABLE)
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    all_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    all_rows = sizes_to_segment_ids(shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(all_rows), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        starts, rows = all_starts[batch], all_rows[batch]
        shingles = words.phrases(starts, starts + shingle_widths[rows])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        run_starts = find_run_offsets(rows)[:-1]
        # View as uint64 so that each addition sums four 16-bit counters at once.
        packed_sums = np.add.reduceat(bits.view(np.uint64).reshape(-1, 16), run_starts)
        bit_counts[rows[run_starts]] += packed_sums.view(np.uint16)
    majority_bits = 2 * bit_counts > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
