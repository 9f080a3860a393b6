import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from mailscope.operators import topic_em


def measure_peak_memory(action):
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_em_step_reuses_buffers_across_blocks():
    num_topics, num_messages, num_terms = 40, 100, 50
    entries = np.tile(np.arange(num_terms), num_messages), np.ones(
        num_messages * num_terms
    )
    block = topic_em._Block(
        np.full(num_messages, num_terms),
        *entries,
        [np.ones((num_topics, num_messages))],
    )
    broadcast_models = SimpleNamespace(value=[np.ones((num_topics, num_terms))])
    outputs = topic_em._run_em_step(
        [block] * 2, np.ones(num_terms), broadcast_models, [3.5]
    )
    next(outputs)
    assert (
        measure_peak_memory(lambda: next(outputs))
        < 8 * num_topics * num_messages * num_terms / 2
    )
    assert next(outputs)[0] == pytest.approx(
        np.full((num_topics, num_terms), 2 * num_messages / num_topics)
    )


def test_rng_matches_java_random_in_bounded_memory(spark):
    rng = topic_em._JavaRandom(123)
    samples = np.empty(200_000)
    rng.fill(samples[:7])
    assert measure_peak_memory(lambda: rng.fill(samples[7:])) < samples.nbytes / 4
    java_rng = spark._jvm.java.util.Random(123)
    assert samples[:9_000].tolist() == [java_rng.nextDouble() for _ in range(9_000)]


@pytest.mark.parametrize(("largest", "width"), [(255, 1), (256, 2), (65_536, 4)])
def test_pack_vectors_uses_smallest_lossless_dtype(spark, largest, width):
    counts = Vectors.sparse(largest + 1, {0: 9, 1: 2, largest: largest})
    term_weights = np.append(0, np.ones(largest))
    vectors_df = spark.createDataFrame([(counts,)]).coalesce(1)
    (row,) = topic_em.pack_vectors(vectors_df, term_weights).collect()
    block = topic_em._unpack_block(row)
    assert (block.term_ids.tolist(), block.occurrences.tolist()) == (
        [1, largest],
        [2, largest],
    )
    assert len(row["term_ids"]) == len(row["occurrences"]) == 2 * width


def make_random_counts(num_messages, num_terms):
    """Return random term counts for messages of varying length, including an empty message.

    The last term does not occur in any message.
    """
    rng = np.random.default_rng(0)
    mask = (
        rng.random((num_messages, num_terms)) < np.linspace(0, 1, num_messages)[:, None]
    )
    mask[:, -1] = False
    return rng.permutation(mask * rng.integers(1, 4, (num_messages, num_terms)))


def pack_counts(spark, counts, partitions=1):
    rows = [
        (Vectors.sparse(len(row), np.flatnonzero(row), row[row > 0]),) for row in counts
    ]
    vectors_df = spark.sparkContext.parallelize(rows, partitions).toDF()
    return topic_em.pack_vectors(vectors_df, np.ones(counts.shape[1]))


def test_initialization_yields_one_block_for_a_thousand_messages(spark):
    counts = make_random_counts(1_000, 40)
    rows = pack_counts(spark, counts).collect()
    block, (topic_term_counts,) = topic_em._initialize_assignments(
        rows, np.ones(40), [(3, 40)], seed=1
    )
    assert block.lengths.tolist() == sorted(
        filter(None, np.count_nonzero(counts, axis=1))
    )
    tokens_per_message = np.add.reduceat(
        block.occurrences, block.lengths.cumsum() - block.lengths
    )
    assert block.counts[0].sum(axis=0) == pytest.approx(tokens_per_message)
    assert topic_term_counts.sum(axis=0) == pytest.approx(counts.sum(axis=0))


def test_em_step_is_exact_without_materializing_responsibilities():
    rng = np.random.default_rng(1)
    counts = make_random_counts(500, 300)
    counts = counts[counts.any(axis=1)]
    topic_terms = rng.random((40, 300))
    doc_topic_counts = rng.random((40, len(counts)))
    term_weights = rng.random(300)
    entries = counts.nonzero()[1], counts[counts > 0]
    block = topic_em._Block(
        np.count_nonzero(counts, axis=1), *entries, [doc_topic_counts]
    )
    outputs = []
    em_step = topic_em._run_em_step(
        [block], term_weights, SimpleNamespace(value=[topic_terms]), [3.5]
    )
    assert (
        measure_peak_memory(lambda: outputs.extend(em_step))
        < 8 * len(topic_terms) * len(block.term_ids) / 4
    )
    unnormalized = (doc_topic_counts + 2.5)[:, :, None] * topic_terms[:, None, :]
    expected_counts = unnormalized / unnormalized.sum(axis=0) * counts * term_weights
    np.testing.assert_allclose(
        outputs[0].counts[0], expected_counts.sum(axis=2), rtol=1e-12
    )
    np.testing.assert_allclose(outputs[1][0], expected_counts.sum(axis=1), rtol=1e-12)


def test_splitting_large_partitions_preserves_topics(spark, monkeypatch):
    def fit(blocks_df):
        priors = {"doc_concentrations": [3.5, 2.0], "topic_concentration": 1.1}
        return topic_em.fit_term_counts(
            blocks_df, np.ones(40), [2, 3], iterations=2, seed=1, **priors
        )

    counts = make_random_counts(400, 40)
    baseline_df = pack_counts(spark, counts, partitions=2)
    assert topic_em._split_large_partitions(baseline_df, 5) is baseline_df
    expected = fit(baseline_df)
    monkeypatch.setattr(topic_em, "_ENTRIES_PER_BLOCK", 200)
    monkeypatch.setattr(topic_em, "_BYTES_PER_TASK", 4_000)
    packed_df = pack_counts(spark, counts, partitions=2)
    num_partitions = topic_em._split_large_partitions(
        packed_df, 5
    ).rdd.getNumPartitions()
    assert (
        num_partitions >= 8
        and num_partitions % spark.sparkContext.defaultParallelism == 0
    )
    np.testing.assert_allclose(
        np.vstack(fit(packed_df)), np.vstack(expected), rtol=1e-12
    )
