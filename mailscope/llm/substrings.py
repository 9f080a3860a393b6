"""Exact substring deduplication across documents, using super-k-mer partitioning.

Words are split on whitespace and compared without normalisation. A window is ``window_words``
consecutive words of one document. A word is removed if it lies in a window that also occurs in a
document with a lower id. Windows are matched on the original input, not on the deduplicated text.

A window's minimiser is its lowest-hash short phrase, so equal windows have equal minimisers.
Consecutive windows that share a minimiser are shuffled to its bucket as one string, a super-k-mer
(Li et al., 2013), which shuffles about three words per input word instead of thirteen. Each bucket
then sorts its windows by their actual text, so hash collisions cannot cause false removals.

Two measures limit bucket skew. Phrases that are common in the corpus rank last, so they rarely
become minimisers. Identical super-k-mers are also deduplicated within each chunk, so only those of
the earliest document are shuffled. A bucket that is still oversized is not held in memory: its
windows are repartitioned individually in a second pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, desc, lit, struct

from mailscope.arguments import validate_int_at_least
from mailscope.llm.batches import (
    CHUNK_BYTES,
    map_texts,
    slice_by_size,
    make_text_udf,
    slice_texts_by_bytes,
    to_utf8_bytes,
)
from mailscope.llm.segments import (
    concat_ranges,
    merge_ranges,
    sizes_to_segment_ids,
    find_run_offsets,
)
from mailscope.llm.tables import select_id_and_text, to_keyed_rows, row_key, store
from mailscope.llm.words import (
    CASE_SENSITIVE_TABLE,
    remove_word_ranges,
    build_bloom_filter,
    may_contain,
    mix_hash64,
    split_words,
    window_hashes,
)
from mailscope.session import PlanThreshold

WINDOW_WORDS = 13
# Target bytes of input text per bucket. Processing a bucket needs about 25 times this in memory.
BUCKET_BYTES = PlanThreshold("spark.mailscope.bucketBytes", 6 << 20)

_MINIMISER_WORDS = 3
# Super-k-mers are about 3x the size of their text. A bucket is skewed above this multiple of
# BUCKET_BYTES.
_SKEW_FACTOR = 5
# Bytes of text per chunk when counting phrases, or when combining and compressing super-k-mers.
_PACKING_CHUNK_BYTES = 8 << 20
# A phrase is counted only in chunks where it occurs at least this often. The most frequent
# phrases rank last as minimisers.
_COMMON_PHRASE_MIN_COUNT = 16
_MAX_COMMON_PHRASES = 1 << 16

# Location of a word range: its row key, start offset and length in words.
_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("content", "<i8"), ("start", "<i4"), ("words", "<i4")]
)
# Duplicate locations (null ``text``), and locations that a skewed bucket defers with their text.
_LOCATIONS_SCHEMA = "doc_id bigint, content bigint, start int, words int, text string"
# A record with null ``super_kmers`` holds locations that are already known to be duplicates.
_PACKED_BUCKETS_SCHEMA = "bucket bigint, places binary, super_kmers binary"
_DEDUP_RESULT_SCHEMA = "struct<n_words: bigint, n_removed: bigint, ranges: array<array<int>>, text: string>"


def find_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Report the duplicate passages to remove from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed_ranges`` (pairs of zero-based word
    offsets, end exclusive) and ``kept_text``, which preserves the whitespace around removed ranges.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    have no ordering, so they are left unchanged and cause no removals from other rows.

    Null text is treated as empty. The output has one row per input row, including duplicates, so
    empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    return _with_dedup_result(select_id_and_text(documents), window_words).select(
        "row.doc_id",
        "outcome.n_words",
        "outcome.n_removed",
        col("outcome.ranges").alias("removed_ranges"),
        coalesce("outcome.text", "row.text").alias("kept_text"),
    )


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return all documents, with the words reported by ``find_repeats`` removed from their text."""
    row = col("row").withField("text", coalesce("outcome.text", "row.text"))
    return (
        _with_dedup_result(documents, window_words)
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_dedup_result(documents: DataFrame, window_words: int) -> DataFrame:
    validate_int_at_least("window_words", window_words, minimum=1)
    docs_with_id = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    texts = docs_with_id.select(row_key(), "text").select(
        "key.*", lit(0).alias("start"), "text"
    )
    locations = _find_duplicate_locations(
        texts, window_words, min(window_words, _MINIMISER_WORDS)
    )
    by_key = locations.groupBy(struct("doc_id", "content").alias("key"))
    bounds = array("start", col("start") + col("words"))
    ranges = store(by_key.agg(collect_set(bounds).alias("ranges")), "ranges")
    dedup_result = make_text_udf(_compute_dedup_results, _DEDUP_RESULT_SCHEMA)(
        "row.text", "ranges"
    )
    return (
        to_keyed_rows(documents)
        .join(ranges, "key", "left")
        .select("row", dedup_result.alias("outcome"))
    )


def _find_duplicate_locations(
    texts: DataFrame, window_words: int, phrase_words: int
) -> DataFrame:
    """Locate duplicate windows. Each text begins at word offset ``start`` of its source row."""
    partitioner = _SuperKmerPartitioner(
        window_words, phrase_words, *_census(texts, phrase_words)
    )
    can_split = phrase_words < window_words
    max_bytes = (
        _SKEW_FACTOR * BUCKET_BYTES.get(texts.sparkSession) if can_split else math.inf
    )

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(window_words, max_bytes, batches)

    packed = map_texts(
        texts, partitioner.parcels, _PACKED_BUCKETS_SCHEMA, _PACKING_CHUNK_BYTES
    )
    locations = store(
        packed.groupBy("bucket").applyInArrow(process_bucket, _LOCATIONS_SCHEMA),
        "places",
    )
    deferred = locations.filter(col("text").isNotNull())
    if deferred.count() == 0:
        return locations
    deferred_duplicates = _find_duplicate_locations(
        deferred, window_words, window_words
    )
    return locations.filter(col("text").isNull()).union(deferred_duplicates)


def _census(texts: DataFrame, phrase_words: int) -> tuple[int, np.ndarray]:
    """Return the bucket count for the corpus and a Bloom filter of its most frequent phrases."""
    count_fn = partial(_count_phrases, phrase_words)
    counts = map_texts(
        texts.select("text"), count_fn, "phrase long, count long", _PACKING_CHUNK_BYTES
    )
    totals = counts.groupBy("phrase").agg(F.sum("count").alias("count"))
    top_phrases = totals.orderBy(col("phrase").isNotNull(), desc("count"), "phrase")
    top_phrases = top_phrases.limit(1 + _MAX_COMMON_PHRASES).toArrow()
    corpus_bytes = top_phrases["count"][0].as_py() if len(top_phrases) else 0
    num_buckets = math.ceil(corpus_bytes / max(BUCKET_BYTES.get(texts.sparkSession), 1))
    common_filter = build_bloom_filter(
        top_phrases["phrase"][1:].to_numpy().astype(np.uint64)
    )
    return (
        max(num_buckets, texts.sparkSession.sparkContext.defaultParallelism),
        common_filter,
    )


def _count_phrases(phrase_words: int, chunk: pa.RecordBatch) -> tuple:
    """Count the chunk's common phrases. The first row has a null phrase and the size in bytes."""
    texts = chunk["text"]
    word_batches = (
        split_words(to_utf8_bytes(texts[rows]), CASE_SENSITIVE_TABLE)
        for rows in slice_texts_by_bytes(texts)
    )
    phrases = np.concatenate(
        [window_hashes(words.hashes(), phrase_words) for words in word_batches]
    )
    phrases.sort()
    lag = _COMMON_PHRASE_MIN_COUNT - 1
    common_phrases = np.unique(phrases[lag:][phrases[lag:] == phrases[:-lag]])
    counts = np.searchsorted(phrases, common_phrases, side="right") - np.searchsorted(
        phrases, common_phrases
    )
    return [None, *common_phrases.view(np.int64).tolist()], [
        texts.nbytes,
        *counts.tolist(),
    ]


@dataclass(frozen=True)
class _SuperKmerPartitioner:
    """Splits texts into super-k-mers and packs them into one compressed record per bucket."""

    window_words: int
    phrase_words: int
    buckets: int
    common: np.ndarray

    def parcels(self, chunk: pa.RecordBatch) -> tuple:
        super_kmers, locations, bucket_ids = self._cut_chunk(chunk)
        # Rows are sorted by id, so setdefault records the earliest document for each super-k-mer.
        min_doc_ids = map({}.setdefault, super_kmers, locations["doc_id"].tolist())
        is_duplicate = (
            np.fromiter(min_doc_ids, np.int64, len(locations)) < locations["doc_id"]
        )

        compress = zstandard.ZstdCompressor(level=1).compress
        shuffle_indices = np.flatnonzero(~is_duplicate)
        shuffle_indices = shuffle_indices[
            np.argsort(bucket_ids[shuffle_indices], kind="stable")
        ]
        records = [
            (
                int(bucket_ids[indices[0]]),
                compress(locations[indices].tobytes()),
                compress(
                    b"\n".join([super_kmers[index] for index in indices.tolist()])
                ),
            )
            for indices in np.split(
                shuffle_indices, find_run_offsets(bucket_ids[shuffle_indices])
            )[1:-1]
        ]
        if is_duplicate.any():
            duplicates = _merge_overlapping_locations(locations[is_duplicate])
            arbitrary_bucket = int(duplicates["content"][0]) % self.buckets
            records.append((arbitrary_bucket, compress(duplicates.tobytes()), None))
        return tuple(zip(*records)) or ([], [], [])

    def _cut_chunk(
        self, chunk: pa.RecordBatch
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return the super-k-mers of the chunk's distinct rows, their locations and bucket ids."""
        key_columns = "doc_id", "content", "start"
        chunk = chunk.sort_by([(name, "ascending") for name in key_columns])
        chunk = chunk.take(
            find_run_offsets(*(chunk[name].to_numpy() for name in key_columns))[:-1]
        )
        batch_results = (
            self._cut(chunk[rows]) for rows in slice_texts_by_bytes(chunk["text"])
        )
        super_kmer_batches, locations, bucket_ids = zip(*batch_results)
        super_kmers = [
            super_kmer for batch in super_kmer_batches for super_kmer in batch
        ]
        return super_kmers, np.concatenate(locations), np.concatenate(bucket_ids)

    def _cut(self, chunk: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        words = split_words(to_utf8_bytes(chunk["text"]), CASE_SENSITIVE_TABLE)
        window_starts = words.window_starts(self.window_words)
        minimisers = self._minimisers(words.hashes())[window_starts]
        rows = sizes_to_segment_ids(np.maximum(words.counts - self.window_words + 1, 0))
        # Repetitive text keeps the same minimiser, so split long runs into short, equal-length ones.
        run_positions = concat_ranges(0, np.diff(find_run_offsets(minimisers, rows)))
        first_windows = np.flatnonzero(run_positions % self.window_words == 0)
        starts = window_starts[first_windows]
        rows = rows[first_windows]

        locations = np.empty(len(first_windows), _LOCATION_DTYPE)
        locations["doc_id"] = chunk["doc_id"].to_numpy()[rows]
        locations["content"] = chunk["content"].to_numpy()[rows]
        locations["start"] = (
            chunk["start"].to_numpy()[rows] + starts - words.offsets[rows]
        )
        locations["words"] = (
            np.diff(first_windows, append=len(window_starts)) + self.window_words - 1
        )
        bucket_ids = mix_hash64(minimisers[first_windows]) % np.uint64(self.buckets)
        return words.phrases(starts, starts + locations["words"]), locations, bucket_ids

    def _minimisers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the minimum phrase rank in the window starting at each word."""
        phrase_hashes = window_hashes(word_hashes, self.phrase_words)
        ranks = phrase_hashes >> np.uint64(1)
        ranks[may_contain(self.common, phrase_hashes)] |= np.uint64(1 << 63)
        min_ranks = ranks[: max(len(word_hashes) - self.window_words + 1, 0)].copy()
        for offset in range(1, self.window_words - self.phrase_words + 1):
            np.minimum(
                min_ranks, ranks[offset : offset + len(min_ranks)], out=min_ranks
            )
        return min_ranks


def _find_bucket_duplicates(
    window_words: int, max_bytes: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the locations of a bucket's windows that also occur in an earlier document.

    If the bucket's super-k-mers exceed ``max_bytes``, yield them all for repartitioning instead.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    buffered, total_bytes = [], 0
    for record in chain.from_iterable(batch.to_struct_array() for batch in batches):
        _, packed_locations, packed_super_kmers = record.as_py().values()
        locations = np.frombuffer(decompress(packed_locations), _LOCATION_DTYPE)
        if packed_super_kmers is None:
            yield _locations_to_batch(locations)
            continue
        super_kmers = decompress(packed_super_kmers)
        buffered.append((locations, super_kmers))
        total_bytes += len(super_kmers)
        while buffered and total_bytes > max_bytes:
            yield _locations_to_batch(*buffered.pop())
    if buffered:
        yield _locations_to_batch(
            _find_duplicate_windows(window_words, *zip(*buffered))
        )


def _locations_to_batch(
    locations: np.ndarray, super_kmers: bytes | None = None
) -> pa.RecordBatch:
    columns = {
        name: np.ascontiguousarray(locations[name]) for name in _LOCATION_DTYPE.names
    }
    texts = (
        pa.nulls(len(locations))
        if super_kmers is None
        else pa.array(super_kmers.split(b"\n"))
    )
    return pa.record_batch({**columns, "text": texts.cast(pa.string(), safe=False)})


def _find_duplicate_windows(
    size: int, locations: Sequence[np.ndarray], super_kmers: Sequence[bytes]
) -> np.ndarray:
    """Find candidate duplicate windows by sorting their hashes, then verify them by exact text."""
    batches = []
    for batch_slice in slice_by_size(
        np.array([len(payload) for payload in super_kmers]), CHUNK_BYTES
    ):
        words = split_words(super_kmers[batch_slice], CASE_SENSITIVE_TABLE)
        batch_locations = np.concatenate(locations[batch_slice])
        word_offsets = np.cumsum(batch_locations["words"]) - batch_locations["words"]
        starts = concat_ranges(word_offsets, batch_locations["words"] - size + 1)
        byte_ranges = np.column_stack(
            [words.bounds[starts], words.bounds[starts + size]]
        )
        hashes = window_hashes(words.hashes(), size)[starts]
        batches.append(
            (hashes, byte_ranges.astype(np.uint32), words.data, batch_locations)
        )

    sorted_hashes = np.concatenate([hashes for hashes, *_ in batches])
    sorted_hashes.sort()
    duplicate_filter = build_bloom_filter(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )

    windows, candidates = [], []
    for hashes, byte_ranges, data, batch_locations in batches:
        candidate_indices = np.flatnonzero(may_contain(duplicate_filter, hashes))
        window_texts = [
            data[start:end] for start, end in byte_ranges[candidate_indices].tolist()
        ]
        windows.append(pa.array(window_texts, pa.large_binary()))
        candidates.append(
            _get_window_locations(size, batch_locations, candidate_indices)
        )
    candidates = np.concatenate(candidates)
    min_doc_ids = _min_doc_id_per_window(
        pa.concat_arrays(windows), candidates["doc_id"]
    )
    return _merge_overlapping_locations(candidates[min_doc_ids < candidates["doc_id"]])


def _get_window_locations(
    size: int, super_kmer_locations: np.ndarray, window_indices: np.ndarray
) -> np.ndarray:
    """Map window indices, numbered consecutively across the super-k-mers, to their locations."""
    window_counts = super_kmer_locations["words"] - size + 1
    window_offsets = np.cumsum(window_counts) - window_counts
    super_kmer_indices = (
        np.searchsorted(window_offsets, window_indices, side="right") - 1
    )
    locations = super_kmer_locations[super_kmer_indices]
    locations["start"] += window_indices - window_offsets[super_kmer_indices]
    locations["words"] = size
    return locations


def _min_doc_id_per_window(windows: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """For each window, return the lowest document id among the windows with identical text."""
    ranks = pc.rank(windows, tiebreaker="dense").to_numpy().astype(np.int64)
    min_doc_ids = np.full(len(ranks) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    return min_doc_ids[ranks]


def _merge_overlapping_locations(locations: np.ndarray) -> np.ndarray:
    """Merge each location into the previous one of the same row if it starts within or at its end."""
    starts = locations["start"]
    ends = locations["start"] + locations["words"]
    is_new_group = np.zeros(len(locations), bool)
    is_new_group[1:] = (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    group_starts = find_run_offsets(
        locations["doc_id"], locations["content"], np.cumsum(is_new_group)
    )[:-1]
    merged = locations[group_starts]
    merged["words"] = np.maximum.reduceat(ends, group_starts) - merged["start"]
    return merged


def _compute_dedup_results(texts: list[bytes], ranges: pa.Array) -> list[tuple]:
    """Return each text's word count, removed word count, removed ranges and remaining text.

    The remaining text is None if nothing was removed, to avoid sending it back to the JVM.
    """
    results = []
    word_counts = split_words(texts, CASE_SENSITIVE_TABLE).counts.tolist()
    for text, n_words, duplicate_ranges in zip(texts, word_counts, ranges.to_pylist()):
        removed_ranges = merge_ranges(duplicate_ranges or [])
        kept_text = (
            remove_word_ranges(text, removed_ranges, CASE_SENSITIVE_TABLE)
            if removed_ranges
            else None
        )
        results.append(
            (
                n_words,
                sum(end - start for start, end in removed_ranges),
                removed_ranges,
                kept_text,
            )
        )
    return results
