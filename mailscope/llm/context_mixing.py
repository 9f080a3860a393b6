"""A byte-level language model using logistic context mixing, as in the PAQ family of compressors.

Each bit of a text is predicted from six contexts: the previous 0 to 5 bytes, together with the
preceding bits of the current byte. Every observed context has its own counts. A ``Mixer`` combines
the predictions, gated on the bit position and how often the three longest contexts have been seen.

The prediction for a byte depends only on the six-byte n-gram that ends with it, so the corpus is
first aggregated into n-gram counts. The mixer is then trained online on shards of those counts in
parallel, using leave-one-out counts for each bit. The model is frozen during scoring, so a text's
score does not depend on the other texts in its task.

The costs of the most frequent n-grams are broadcast for map-side lookup. All other distinct n-grams
are shuffled and cogrouped with their context counts, so the broadcast size does not affect scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailscope.arguments import validate_int_at_least
from mailscope.llm.batches import (
    map_batches,
    make_text_udf,
    slice_texts_by_bytes,
    to_utf8_bytes,
)
from mailscope.llm.mixer import Mixer
from mailscope.llm.segments import concat_ranges, sizes_to_offsets, find_run_offsets
from mailscope.llm.tables import store
from mailscope.llm.unigrams import LARGE_CHUNK_BYTES, tokenize_texts

# Maximum number of n-gram costs to broadcast, at 16 bytes per entry.
TABLE_SLOTS = 1_048_573

_MAX_ORDER = 5
_ORDERS = np.arange(_MAX_ORDER + 1)
# An n-gram is packed into a little-endian integer. The byte to predict is the most significant,
# followed by its history from newest to oldest.
_HISTORY_BITS = 8 * _MAX_ORDER
_ROW_BITS = 64 - _HISTORY_BITS - 8
# Padding used as the history of a text's first byte. This value never occurs in valid UTF-8.
_START_BYTE = 0xFE
# Contexts of at least this many bytes are bucketed by their most recent bytes (the ``stem``
# column). This bounds skew: for any corpus, at most 17 * (1 + 256 + 256**2) contexts share a stem,
# and the same bound applies to the total number of shorter contexts.
_PREFIX_BYTES = 3

# Each context has a 15-node binary tree that encodes a nibble. A node's state packs its counts of
# 0s and 1s.
_NIBBLE_TREE_NODES = (16 + np.arange(16)[:, None]) >> np.arange(4, 0, -1)
_ONES, _ZEROS = np.divmod(np.arange(1 << 16), 256)
_STATE_LOGITS = np.log((_ONES + 0.4) / (_ZEROS + 0.4)).astype(np.float32)
_STATE_CONFIDENCE = np.digitize(_ONES + _ZEROS, [1, 4, 32]).astype(np.int16)
_GATED_ORDERS = 3
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.uint16)
_BIT_PREFIXES = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)

# Slightly larger than a chunk, so that only very long texts are sorted in multiple segments.
_SEGMENT_BYTES = LARGE_CHUNK_BYTES * 5 // 4
_NGRAMS_PER_SHARD = 100_000
_NGRAMS_PER_UPDATE = 1024
_NGRAMS_PER_BATCH = 2048
_ROWS_PER_BUCKET = 200_000
_LOOKUP_SCHEMA = "struct<bits: double, n_bytes: bigint, rare: array<struct<gram: bigint, count: bigint>>>"

# Sorted keys and their values. The last entry is a sentinel with the maximum key and a zero value.
LookupTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContextStates:
    """Per-context states: ``short`` contexts are broadcast, ``long`` ones are keyed by ``stem``."""

    short: Broadcast
    long: DataFrame
    long_count: int

    @classmethod
    def of(cls, grams: DataFrame) -> ContextStates:
        """Build the states by summing the ``count`` of each ``gram`` into all of its contexts."""
        nibble, count = col("nibble"), col("count")
        nibble_counts = [
            F.sum(when(nibble == value, count).otherwise(0)) for value in range(16)
        ]
        counts_df = (
            grams.select("count", _context_nibbles_expr())
            .groupBy("context")
            .agg(array(*nibble_counts).alias("counts"))
        )
        states_df = store(
            map_batches(
                counts_df, _compute_bit_states, "context bigint, states binary"
            ),
            "states",
        )

        order = shiftright(col("context") % 256, 5).cast("int")
        stem = call_function(
            "shiftright", col("context"), 8 * (order - _PREFIX_BYTES + 1)
        )
        short_table = _build_state_table(
            states_df.filter(order < _PREFIX_BYTES).toArrow()
        )
        long_df = states_df.filter(order >= _PREFIX_BYTES).withColumn("stem", stem)
        return cls(
            grams.sparkSession.sparkContext.broadcast(short_table),
            long_df,
            long_df.count(),
        )

    def apply(self, grams: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup n-grams with their contexts by hash bucket of ``stem`` and apply ``func``.

        ``grams`` should be materialized. ``func`` receives a function that looks up the states of
        n-grams, and the rows of one bucket. It returns a table matching ``schema``.
        """
        short_broadcast = self.short
        num_buckets = (self.long_count + grams.count()) // _ROWS_PER_BUCKET + 1

        def group_by_bucket(rows: DataFrame) -> GroupedData:
            bucket = pmod(xxhash64("stem"), lit(num_buckets))
            return rows.withColumn("bucket", bucket).drop("stem").groupBy("bucket")

        def process_bucket(rows: pa.Table, long: pa.Table) -> pa.Table:
            look_up = partial(
                _look_up_states, short_broadcast.value, _build_state_table(long)
            )
            return func(look_up, rows.drop_columns("bucket"))

        stem = shiftright(
            col("gram") % (1 << _HISTORY_BITS), _HISTORY_BITS - 8 * _PREFIX_BYTES
        )
        cogrouped = group_by_bucket(grams.withColumn("stem", stem)).cogroup(
            group_by_bucket(self.long)
        )
        return cogrouped.applyInArrow(
            lambda rows, long: process_bucket(rows, long), schema
        )

    def costs(self, grams: DataFrame, mixer: Mixer) -> DataFrame:
        """Return each ``gram`` of a materialized table with its last byte's cost in ``bits``."""
        return self.apply(
            grams, partial(_build_ngram_cost_table, mixer), "gram bigint, bits double"
        )


@dataclass(frozen=True)
class ContextMixingModel:
    """Fitted ``contexts`` and ``mixer``, with a broadcast ``table`` of frequent n-gram costs."""

    contexts: ContextStates
    mixer: Mixer
    table: Broadcast

    @classmethod
    def fit(
        cls, texts: DataFrame, table_slots: int = TABLE_SLOTS
    ) -> ContextMixingModel:
        """Fit the model on the ``text`` column. With no training data, each byte costs 8 bits."""
        validate_int_at_least("table_slots", table_slots, minimum=1)
        partial_counts_df = map_batches(
            texts, _count_ngrams, "gram bigint, count bigint"
        )
        grams = store(
            partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")),
            "grams",
        )
        contexts = ContextStates.of(grams)
        mixer = _train_mixer(grams, contexts)
        frequent_costs = contexts.costs(
            _select_most_frequent_ngrams(grams, table_slots), mixer
        ).toArrow()
        table = _build_lookup_table(
            frequent_costs["gram"].to_numpy(), frequent_costs["bits"].to_numpy()
        )
        return cls(contexts, mixer, texts.sparkSession.sparkContext.broadcast(table))

    def look_up(self, text: Column | str) -> Column:
        """Return the ``code`` struct column that ``code_lengths`` needs to score a text."""
        score_udf = make_text_udf(
            partial(_score_frequent_ngrams, self.table),
            _LOOKUP_SCHEMA,
            LARGE_CHUNK_BYTES,
        )
        return score_udf(text).alias("code")

    def code_lengths(self, rows: DataFrame) -> DataFrame:
        """Replace ``code`` with the text's code length in ``bits`` and its size in ``n_bytes``.

        Both are measured on the text's tokens, including the end token, joined by single spaces.
        """
        passthrough = struct(*(name for name in rows.columns if name != "code")).alias(
            "row"
        )
        indexed_df = rows.select(
            passthrough, "code.*", monotonically_increasing_id().alias("row_no")
        )
        indexed_df = store(indexed_df, "codes")
        rare_df = indexed_df.select("row_no", inline("rare"))
        costs_df = self.contexts.costs(
            store(rare_df.select("gram").distinct(), "grams"), self.mixer
        )
        rare_bits_df = (
            rare_df.join(store(costs_df, "costs").hint("shuffle_hash"), "gram")
            .groupBy("row_no")
            .agg(F.sum(col("count") * col("bits")).alias("rare_bits"))
        )
        total_bits = (col("bits") + zeroifnull("rare_bits")).alias("bits")
        return indexed_df.join(rare_bits_df, "row_no", "left").select(
            "row.*", total_bits, "n_bytes"
        )


def _concat_padded_texts(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate the normalized texts, each after start padding. Return the bytes and offsets."""
    tokens = tokenize_texts(texts)
    normalized_texts = tokens.phrases(tokens.offsets[:-1], tokens.offsets[1:])
    stream = bytes([_START_BYTE] * _MAX_ORDER).join([b"", *normalized_texts]) + bytes(
        [_START_BYTE] * 8
    )
    return stream, sizes_to_offsets(
        [len(text) + _MAX_ORDER for text in normalized_texts]
    )


def _iter_stream_segments(stream: bytes, offsets: np.ndarray) -> Iterator[tuple]:
    """Split the stream into segments whose row indices fit in 16 bits. Yields the index of each
    segment's first text, followed by the arrays from ``_build_ngram_index``."""
    byte_windows = np.ndarray(offsets[-1], "<u8", stream, strides=(1,))
    boundaries = {
        *range(0, len(byte_windows), _SEGMENT_BYTES),
        *offsets[:: 1 << _ROW_BITS],
        len(byte_windows),
    }
    for start, stop in pairwise(sorted(boundaries)):
        first_row = np.searchsorted(offsets, start, side="right") - 1
        text_sizes = np.diff(offsets[first_row:].clip(start, stop))[: 1 << _ROW_BITS]
        yield first_row, *_build_ngram_index(byte_windows[start:stop], text_sizes)


def _build_ngram_index(
    byte_windows: np.ndarray, text_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build an inverted index: distinct n-grams, occurrence offsets and each occurrence's row id.

    N-grams that end in padding are included.
    """
    keys = byte_windows << np.uint64(_ROW_BITS)
    keys |= np.repeat(np.arange(len(text_sizes), dtype=np.uint16), text_sizes)
    keys.sort()
    row_ids = keys.astype(np.uint16)
    keys >>= np.uint64(_ROW_BITS)
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]].view(np.int64), run_offsets, row_ids


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple]:
    grams, counts = np.empty((2, 0), np.int64)
    for chunk in slice_texts_by_bytes(batch["text"], LARGE_CHUNK_BYTES):
        for _, segment_grams, offsets, _ in _iter_stream_segments(
            *_concat_padded_texts(to_utf8_bytes(batch["text"][chunk]))
        ):
            grams = np.append(grams, segment_grams)
            counts = np.append(counts, np.diff(offsets))
            sort_order = np.argsort(grams, kind="stable")
            run_starts = find_run_offsets(grams[sort_order])[:-1]
            grams = grams[sort_order[run_starts]]
            counts = np.add.reduceat(counts[sort_order], run_starts)
    is_valid = grams >> _HISTORY_BITS != _START_BYTE
    yield grams[is_valid], counts[is_valid]


def _compute_context_ids(grams: np.ndarray) -> np.ndarray:
    """Return the context id for each order, n-gram and nibble.

    An id packs the history, the order and, for a low nibble, the preceding high nibble.
    """
    history = grams & ((1 << _HISTORY_BITS) - 1)
    orders = _ORDERS[:, None]
    high_context = (history >> (_HISTORY_BITS - 8 * orders)) * 256 + 32 * orders
    return np.stack(
        [high_context, high_context + (16 + (grams >> (_HISTORY_BITS + 4)))], axis=-1
    )


def _context_nibbles_expr() -> Column:
    """Explode ``gram`` into ``context`` and ``nibble`` rows, mirroring ``_compute_context_ids``."""
    history = col("gram") % (1 << _HISTORY_BITS)
    byte = shiftright("gram", _HISTORY_BITS)
    high_nibble, entries = shiftright(byte, 4), []
    for order in _ORDERS.tolist():
        high_context = shiftright(history, _HISTORY_BITS - 8 * order) * 256 + 32 * order
        for context, nibble in (high_context, high_nibble), (
            high_context + 16 + high_nibble,
            byte % 16,
        ):
            entries.append(struct(context.alias("context"), nibble.alias("nibble")))
    return inline(array(*entries))


def _select_most_frequent_ngrams(grams: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` n-grams, taking whole log-scale count bins from the highest down."""
    count_bin = floor(8 * log2("count"))
    histogram = sorted(
        grams.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    selected_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= limit
    ]
    return grams.filter(count_bin.isin(selected_bins)).select("gram")


def _build_lookup_table(keys: np.ndarray, values: np.ndarray) -> LookupTable:
    sort_order = np.argsort(keys)
    sentinel_value = np.zeros((1, *values.shape[1:]), values.dtype)
    return np.append(keys[sort_order], np.iinfo(np.int64).max), np.concatenate(
        [values[sort_order], sentinel_value]
    )


def _find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``keys``, or the sentinel's index if it is missing."""
    indices = np.searchsorted(keys, query_keys)
    return np.where(keys.take(indices) == query_keys, indices, len(keys) - 1)


def _pack_states(states: np.ndarray) -> pa.Array:
    """Serialize each row of states as one binary value."""
    buffers = [None, pa.py_buffer(states.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(states[0].nbytes), len(states), buffers
    ).cast("binary")


def _unpack_states(packed: pa.Array | pa.ChunkedArray, *shape: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), "<u2"
    ).reshape(-1, *shape)


def _build_state_table(contexts: pa.Table) -> LookupTable:
    return _build_lookup_table(
        contexts["context"].to_numpy(), _unpack_states(contexts["states"], 16)
    )


def _compute_bit_states(contexts: pa.RecordBatch) -> Iterator[tuple]:
    """Convert nibble counts to bit counts, scaling down any that would overflow a byte."""
    tree = np.zeros((len(contexts), 32))
    tree[:, 16:] = contexts["counts"].flatten().to_numpy().reshape(-1, 16)
    for node in range(15, 1, -1):
        tree[:, node] = tree[:, 2 * node] + tree[:, 2 * node + 1]
    bit_counts = tree.reshape(-1, 2)
    scale = 255 / np.maximum(bit_counts[:, :1], bit_counts[:, 1:]).clip(min=255)
    yield contexts["context"], _pack_states(
        np.rint(bit_counts * scale).astype(np.uint8).reshape(-1, 32)
    )


def _look_up_states(
    short: LookupTable, long: LookupTable, grams: np.ndarray
) -> np.ndarray:
    """Return the state for each order, n-gram and bit."""
    byte, results = grams >> _HISTORY_BITS, []
    nodes = _NIBBLE_TREE_NODES.take(np.stack([byte >> 4, byte & 15], axis=-1), axis=0)
    for (keys, states), context_ids in zip(
        (short, long), np.split(_compute_context_ids(grams), [_PREFIX_BYTES])
    ):
        results.append(
            states.take(16 * _find_key_indices(keys, context_ids)[..., None] + nodes)
        )
    return np.concatenate(results).reshape(len(_ORDERS), -1, 8)


def _iter_ngram_batches(rows: pa.Table) -> Iterator[np.ndarray]:
    grams = rows["gram"].to_numpy()
    return (
        grams[start : start + _NGRAMS_PER_BATCH]
        for start in range(0, len(grams), _NGRAMS_PER_BATCH)
    )


def _with_states(look_up: Callable, rows: pa.Table) -> pa.Table:
    states = [
        _pack_states(look_up(grams).swapaxes(0, 1))
        for grams in _iter_ngram_batches(rows)
    ]
    return rows.append_column("states", pa.chunked_array(states, pa.binary()))


def _build_mixer_inputs(
    states: np.ndarray, grams: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the predictor logits, gate and refinement context for each bit of each n-gram."""
    gates = np.arange(8, dtype=np.int16)
    for order_states in states[-_GATED_ORDERS:]:
        gates = 4 * gates + _STATE_CONFIDENCE.take(order_states)
    inputs = _STATE_LOGITS.take(states).reshape(len(_ORDERS), -1).T
    return (
        inputs,
        gates.ravel(),
        _BIT_PREFIXES.take(grams >> _HISTORY_BITS, axis=0).ravel(),
    )


def _create_mixer() -> Mixer:
    return Mixer.untrained(len(_ORDERS), gates=8 * 4**_GATED_ORDERS, contexts=256)


def _train_mixer(grams: DataFrame, contexts: ContextStates) -> Mixer:
    num_shards = math.ceil(grams.count() / _NGRAMS_PER_SHARD)
    if num_shards == 0:
        return _create_mixer()
    states_df = contexts.apply(
        grams, _with_states, "gram bigint, count bigint, states binary"
    )
    hashed_df = states_df.withColumn("turn", xxhash64("gram"))
    shard_evidence_df = (
        hashed_df.withColumn("shard", pmod("turn", lit(num_shards)))
        .repartitionById(num_shards, col("shard").cast("int"))
        .groupBy(col("shard").cast("int"))
        .applyInArrow(lambda shard: _train_shard(shard), "place long, value double")
    )
    evidence = (
        shard_evidence_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    return _create_mixer().with_evidence(evidence.sort_by("place")["value"].to_numpy())


def _train_shard(shard: pa.Table) -> pa.Table:
    mixer = _create_mixer()
    for batch in shard.sort_by("turn").combine_chunks().to_batches(_NGRAMS_PER_UPDATE):
        grams = batch["gram"].to_numpy()
        counts = batch["count"].to_numpy()
        states = _unpack_states(batch["states"], len(_ORDERS), 8).swapaxes(0, 1).copy()
        bits = _BYTE_BITS[grams >> _HISTORY_BITS]
        target_bit_counts = (states >> 8 * bits) & 255
        states -= np.minimum(target_bit_counts, 1) << 8 * bits
        mixer.learn(
            *_build_mixer_inputs(states, grams), bits.ravel(), np.repeat(counts, 8)
        )
    evidence = mixer.evidence()
    return pa.table({"place": np.arange(len(evidence)), "value": evidence})


def _compute_ngram_bits(
    states: np.ndarray, mixer: Mixer, grams: np.ndarray
) -> np.ndarray:
    """Return the cost in bits of encoding the last byte of each n-gram."""
    byte = grams >> _HISTORY_BITS
    logits = mixer.predict(*_build_mixer_inputs(states, grams)).reshape(-1, 8)
    error_logits = (
        logits * (1 - 2 * _BYTE_BITS.take(byte, axis=0).astype(np.float32))
    ).clip(max=30)
    return np.log1p(np.exp(error_logits)).sum(axis=1, dtype=float) / math.log(2)


def _build_ngram_cost_table(
    mixer: Mixer, look_up: Callable, rows: pa.Table
) -> pa.Table:
    bits = [
        _compute_ngram_bits(look_up(grams), mixer, grams)
        for grams in _iter_ngram_batches(rows)
    ]
    return pa.table(
        {"gram": rows["gram"], "bits": pa.chunked_array(bits, pa.float64())}
    )


def _score_frequent_ngrams(table: Broadcast, texts: list[bytes]) -> pa.Array:
    """Return each text's total cost for frequent n-grams, byte length and rare n-gram counts."""
    (stream, offsets), (keys, costs) = _concat_padded_texts(texts), table.value
    bits, rare_counts = np.zeros(len(texts)), []
    for first_row, grams, run_offsets, row_ids in _iter_stream_segments(
        stream, offsets
    ):
        key_indices = _find_key_indices(keys, grams)
        run_lengths = np.diff(run_offsets)
        for start in range(0, len(grams), _NGRAMS_PER_BATCH):
            batch_slice = slice(start, start + _NGRAMS_PER_BATCH)
            bounds = run_offsets[start : start + _NGRAMS_PER_BATCH + 1]
            occurrence_costs = np.repeat(
                costs[key_indices[batch_slice]], run_lengths[batch_slice]
            )
            row_costs = np.bincount(row_ids[bounds[0] : bounds[-1]], occurrence_costs)
            bits[first_row : first_row + len(row_costs)] += row_costs

        rare_indices = np.flatnonzero(
            (keys[key_indices] != grams) & (grams >> _HISTORY_BITS != _START_BYTE)
        )
        text_ids = (
            row_ids[
                concat_ranges(run_offsets[rare_indices], run_lengths[rare_indices])
            ].astype(np.int64)
            + first_row
        )
        rare_grams = np.repeat(grams[rare_indices], run_lengths[rare_indices])
        group_offsets = find_run_offsets(rare_grams, text_ids)
        rare_counts.append(
            np.stack(
                [
                    text_ids[group_offsets[:-1]],
                    rare_grams[group_offsets[:-1]],
                    np.diff(group_offsets),
                ]
            )
        )

    text_ids, grams, counts = np.hstack(rare_counts)
    sort_order = np.argsort(text_ids, kind="stable")
    entries = pa.StructArray.from_arrays(
        [grams[sort_order], counts[sort_order]], ["gram", "count"]
    )
    rare_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_ids, minlength=len(texts))), entries
    )
    columns = bits, np.diff(offsets) - _MAX_ORDER, rare_lists
    return pa.StructArray.from_arrays(columns, ["bits", "n_bytes", "rare"])
