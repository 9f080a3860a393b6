"""Latent Dirichlet allocation by expectation-maximisation (EM), with no per-iteration message shuffle.

The updates follow Asuncion et al. (2009), and a given seed produces the same model as Spark ML.
Spark ML keeps a graph with one edge per message-term pair and shuffles the topic counts of all
messages in every iteration. Here each message stays in its partition with its topic counts. Only
the topic-term counts, whose size is bounded by the vocabulary, are aggregated and broadcast.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, unwrap_udt, zeroifnull

# Each block has a fixed caching overhead, plus overhead per distinct term and message length.
_ENTRIES_PER_BLOCK = 1 << 19
# These sizes, multiplied by the number of topics, should fit in the CPU cache.
_ENTRIES_PER_INIT_CHUNK = 4_096
_ENTRIES_PER_MATMUL = 1_024
# A task streams its blocks to the Python worker and back, and can stall if they fill the socket.
_BYTES_PER_TASK = 24 << 20
# Partial sums whose total size exceeds this are pre-aggregated on the executors.
_MAX_COLLECTED_BYTES = 16 << 20
_RANDOM_BATCH_SIZE = 4_096
_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 11
_STATE_MASK = (1 << 48) - 1


class _Block(NamedTuple):
    """A batch of complete messages: their lengths, sparse entries and per-model topic counts.

    Blocks are cached in every iteration, so each entry is stored as two downcast integers.
    """

    lengths: np.ndarray
    term_ids: np.ndarray
    occurrences: np.ndarray
    counts: Sequence[np.ndarray] = ()


# A partition holds its blocks, followed by a list of their topic-term counts for each model.
_StateItem = _Block | list[np.ndarray]


def pack_vectors(vectors: DataFrame, term_weights: np.ndarray) -> DataFrame:
    """Pack a column of sparse term counts into blocks of complete vectors, preserving order.

    Zero-weight terms contribute to no topic and are dropped. A block's ``partition`` and the
    ``offset`` of its first entry in that partition determine its random initialisation,
    regardless of which task processes it.
    """
    (features_col,) = vectors.columns
    sparse_vectors = vectors.select(unwrap_udt(features_col).alias("vector"))
    entries = sparse_vectors.select("vector.indices", "vector.values")
    pack = partial(_pack_batches, weighted=term_weights != 0)
    schema = "lengths binary, term_ids binary, occurrences binary, offset bigint"
    return entries.mapInArrow(pack, schema).withColumn(
        "partition", spark_partition_id()
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], weighted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        term_ids, values = (column.flatten().to_numpy() for column in batch.columns)
        keep_mask = weighted[term_ids]
        lengths = np.bincount(
            pc.list_parent_indices(batch["values"]).to_numpy()[keep_mask]
        )
        lengths, term_ids, values = (
            lengths[lengths > 0],
            term_ids[keep_mask],
            values[keep_mask],
        )
        for message_slice, entry_slice in _chunk_slices(lengths, _ENTRIES_PER_BLOCK):
            entries = _downcast_ints(term_ids[entry_slice]), _downcast_ints(
                values[entry_slice]
            )
            fields = [
                array.tobytes()
                for array in (lengths[message_slice].astype(np.int32), *entries)
            ]
            columns = [pa.array([field]) for field in (*fields, offset)]
            yield pa.record_batch(
                columns, ["lengths", "term_ids", "occurrences", "offset"]
            )
            offset += len(entries[0])


def _chunk_slices(lengths: np.ndarray, size: int) -> Iterator[tuple[slice, slice]]:
    """Yield (message slice, entry slice) chunks of about ``size`` entries, never splitting a message."""
    offsets = np.append(0, lengths.cumsum())
    _, starts = np.unique(offsets[:-1] // size, return_index=True)
    for start, end in itertools.pairwise([*starts, len(lengths)]):
        yield slice(start, end), slice(offsets[start], offsets[end])


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


def _unpack_block(row: Row) -> _Block:
    lengths = np.frombuffer(row["lengths"], np.int32)
    entries = (
        np.frombuffer(data, f"u{len(data) // lengths.sum()}") for data in row[1:3]
    )
    return _Block(lengths, *entries)


def fit_term_counts(
    packed: DataFrame,
    term_weights: np.ndarray,
    topic_counts: Sequence[int],
    *,
    iterations: int,
    seed: int,
    doc_concentrations: Sequence[float],
    topic_concentration: float,
) -> list[np.ndarray]:
    """Fit one model per topic count and return their expected counts as topic-by-term matrices.

    All models share the same passes over ``packed``, the materialised output of
    :func:`pack_vectors`. Each occurrence of a term is weighted by its value in ``term_weights``.
    Per-message topic counts are cached between iterations and recomputed if an executor loses
    them.
    """
    sc = packed.sparkSession.sparkContext
    term_count = len(term_weights)
    shapes = [(topic_count, term_count) for topic_count in topic_counts]
    initialize = partial(
        _initialize_assignments, term_weights=term_weights, shapes=shapes, seed=seed
    )
    em_step = partial(
        _run_em_step, term_weights=term_weights, doc_concentrations=doc_concentrations
    )
    states = [
        _split_large_partitions(packed, sum(topic_counts)).rdd.mapPartitions(initialize)
    ]
    broadcasts = []
    partial_sums_bytes = (
        8 * sum(topic_counts) * term_count * states[0].getNumPartitions()
    )
    depth = 1 if partial_sums_bytes <= _MAX_COLLECTED_BYTES else 2
    try:
        models = _cache_and_sum(states[-1], depth)
        for _ in range(iterations):
            smoothed = (counts + (topic_concentration - 1) for counts in models)
            broadcasts.append(
                sc.broadcast([c / c.sum(axis=1, keepdims=True) for c in smoothed])
            )
            states.append(
                states[-1].mapPartitions(partial(em_step, models=broadcasts[-1]))
            )
            models = _cache_and_sum(states[-1], depth)
            states.pop(0).unpersist()
        return models
    finally:
        for state in states:
            state.unpersist()
        for broadcast in broadcasts:
            broadcast.destroy()


def _split_large_partitions(packed: DataFrame, topic_count: int) -> DataFrame:
    """Repartition to a multiple of the core count if partitions exceed the target task size."""
    counts_bytes = F.length("lengths") / 4 * 8 * topic_count
    block_bytes = counts_bytes + F.length("term_ids") + F.length("occurrences")
    task_count = math.ceil(
        packed.agg(zeroifnull(F.sum(block_bytes))).first()[0] / _BYTES_PER_TASK
    )
    if task_count <= packed.rdd.getNumPartitions():
        return packed
    core_count = packed.sparkSession.sparkContext.defaultParallelism
    return packed.repartition(math.ceil(task_count / core_count) * core_count)


def _cache_and_sum(state: RDD[_StateItem], depth: int) -> list[np.ndarray]:
    partial_sums = state.persist(StorageLevel.MEMORY_AND_DISK).filter(
        lambda item: isinstance(item, list)
    )
    return partial_sums.treeReduce(
        lambda left, right: list(map(np.add, left, right)), depth
    )


def _initialize_assignments(
    rows: Iterator[Row],
    term_weights: np.ndarray,
    shapes: list[tuple[int, int]],
    seed: int,
) -> Iterator[_StateItem]:
    partial_sums = [np.zeros(shape) for shape in shapes]
    buffer_pool = _BufferPool()
    for row in rows:
        block, counts = _unpack_block(row), []
        values = block.occurrences * term_weights[block.term_ids]
        for term_counts in partial_sums:
            rng = _JavaRandom(
                seed + row["partition"], skipped=row["offset"] * len(term_counts)
            )
            counts.append(
                _assign_random_topics(block, values, rng, term_counts, buffer_pool)
            )
        yield _sort_by_length(block._replace(counts=counts))
    yield partial_sums


def _sort_by_length(block: _Block) -> _Block:
    message_order = np.argsort(block.lengths, kind="stable")
    entry_order = np.argsort(
        np.repeat(_downcast_ints(block.lengths), block.lengths), kind="stable"
    )
    return _Block(
        block.lengths[message_order],
        block.term_ids[entry_order],
        block.occurrences[entry_order],
        [counts.T[message_order].T for counts in block.counts],
    )


def _assign_random_topics(
    block: _Block,
    values: np.ndarray,
    rng: _JavaRandom,
    term_counts: np.ndarray,
    buffer_pool: _BufferPool,
) -> np.ndarray:
    """Randomly distribute ``values`` across topics and add them to ``term_counts`` in place.

    Returns the topic-by-message count matrix.
    """
    message_counts = np.empty((len(term_counts), len(block.lengths)), order="F")
    for message_slice, entry_slice in _chunk_slices(
        block.lengths, _ENTRIES_PER_INIT_CHUNK
    ):
        lengths = block.lengths[message_slice]
        term_ids = block.term_ids[entry_slice].astype(np.intp)
        assignments, samples = buffer_pool.shaped(2, len(term_counts), len(term_ids))
        rng.fill(samples.reshape(-1))
        assignments[:] = samples.reshape(len(term_ids), -1).T
        assignments *= values[entry_slice] / assignments.sum(axis=0)
        for counts, topic_assignments in zip(term_counts, assignments):
            counts += np.bincount(term_ids, topic_assignments, len(counts))
        message_counts[:, message_slice] = np.add.reduceat(
            assignments, lengths.cumsum() - lengths, axis=1
        )
    return message_counts


def _run_em_step(
    parts: Iterator[_StateItem],
    term_weights: np.ndarray,
    models: Broadcast[list[np.ndarray]],
    doc_concentrations: Sequence[float],
) -> Iterator[_StateItem]:
    """Run one EM iteration on a partition, redistributing each entry's value across topics.

    An entry's assignment to a topic is the product of its term's probability in that topic, its
    message's weight for that topic and a per-entry scale factor. The per-message and per-term sums
    are therefore matrix products with the scale factors, and assignments are never materialised.
    """
    term_probs = [np.ascontiguousarray(topics.T) for topics in models.value]
    partial_sums = [np.zeros_like(probs) for probs in term_probs]
    buffer_pool = _BufferPool()
    for block in (item for item in parts if isinstance(item, _Block)):
        term_order = np.argsort(block.term_ids, kind="stable")
        message_indices = np.repeat(
            _downcast_ints(np.arange(len(block.lengths))), block.lengths
        ).take(term_order)
        term_runs = _find_runs(block.term_ids.take(term_order))
        counts = []
        for model_idx, term_sums in enumerate(partial_sums):
            topic_weights = np.add(
                block.counts[model_idx].T, doc_concentrations[model_idx] - 1, order="C"
            )
            scales = term_weights.take(block.term_ids)
            scales *= block.occurrences
            counts.append(
                _update_message_topic_counts(
                    block, scales, topic_weights, term_probs[model_idx], buffer_pool
                ).T
            )
            scales = scales.take(term_order)
            for term_id, start, end in term_runs:
                term_sums[term_id] += scales[start:end].dot(
                    topic_weights.take(message_indices[start:end], axis=0)
                )
        yield block._replace(counts=counts)
    yield [
        topics * term_sums.T for topics, term_sums in zip(models.value, partial_sums)
    ]


def _update_message_topic_counts(
    block: _Block,
    values: np.ndarray,
    topic_weights: np.ndarray,
    term_probs: np.ndarray,
    buffer_pool: _BufferPool,
) -> np.ndarray:
    """Return the updated message-by-topic counts, overwriting ``values`` with the scale factors.

    Consecutive messages of equal length are multiplied in batches, so this is fastest on a block
    sorted by length.
    """
    counts = np.empty_like(topic_weights)
    entry_slice = slice(0, 0)
    for length, run_start, run_end in _find_runs(block.lengths):
        batch_size = math.ceil(_ENTRIES_PER_MATMUL / length)
        for start in range(run_start, run_end, batch_size):
            stop = min(start + batch_size, run_end)
            entry_slice = slice(
                entry_slice.stop, entry_slice.stop + (stop - start) * length
            )
            batch_probs = buffer_pool.rows(
                term_probs, block.term_ids[entry_slice].reshape(-1, length)
            )
            scales = values[entry_slice].reshape(-1, 1, length)
            scales /= topic_weights[start:stop, None] @ batch_probs.mT
            np.matmul(scales, batch_probs, out=counts[start:stop, None])
    counts *= topic_weights
    return counts


def _find_runs(values: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (value, start, exclusive end) for each run of consecutive equal ``values``."""
    starts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
    return list(zip(values[starts].tolist(), starts, [*starts[1:], len(values)]))


class _BufferPool:
    """A scratch buffer that a task reuses for all its blocks.

    Arrays of this size are returned to the OS when freed and are slow to reallocate.
    """

    def __init__(self) -> None:
        self._cells = np.empty(0)

    def shaped(self, *shape: int) -> np.ndarray:
        """Return an uninitialised array of the given shape, valid until the next call."""
        size = math.prod(shape)
        if size > len(self._cells):
            self._cells = np.empty(size)
        return self._cells[:size].reshape(shape)

    def rows(self, matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return ``matrix[indices]``, valid until the next call."""
        # In its default mode, ``take`` would allocate a temporary array and copy it to ``out``.
        out = self.shaped(*indices.shape, matrix.shape[1])
        return matrix.take(indices, axis=0, out=out, mode="clip")


class _JavaRandom:
    """Vectorised ``java.util.Random``, to match Spark ML's initialisation for the same seed."""

    def __init__(self, seed: int, skipped: int = 0) -> None:
        # LCG jump-ahead: state = power * earlier state + offset. Each double consumes two states.
        power = pow(_MULTIPLIER, 2 * skipped, (_MULTIPLIER - 1) * (_STATE_MASK + 1))
        offset = (power - 1) // (_MULTIPLIER - 1) * _INCREMENT
        self._state = np.uint64((power * (seed ^ _MULTIPLIER) + offset) & _STATE_MASK)
        powers = np.full(2 * _RANDOM_BATCH_SIZE, _MULTIPLIER, np.uint64).cumprod()
        offsets = (powers.cumsum() - powers + 1) * _INCREMENT
        self._jumps = [
            (powers[parity::2].copy(), offsets[parity::2].copy()) for parity in (0, 1)
        ]

    def fill(self, out: np.ndarray) -> None:
        """Fill ``out`` in place with the next uniform random doubles in [0, 1)."""
        for start in range(0, len(out), _RANDOM_BATCH_SIZE):
            batch = out[start : start + _RANDOM_BATCH_SIZE]
            high, low = (
                (powers[: len(batch)] * self._state + offsets[: len(batch)])
                & _STATE_MASK
                for powers, offsets in self._jumps
            )
            self._state = low[-1]
            np.multiply(
                ((high >> 22 << 27) + (low >> 21)).view(np.int64), 2.0**-53, out=batch
            )
