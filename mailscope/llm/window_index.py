"""A compact index of the word windows (n-grams) in a set of items, for broadcast to executors.

Windows are stored as sorted hashes with offsets into the tokenized items, which takes about five
times the size of the items. A Bloom filter rejects most non-matches before the binary search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from mailscope.llm.segments import concat_ranges
from mailscope.llm.words import (
    TokenizedTexts,
    build_bloom_filter,
    may_contain,
    window_hashes,
)


@dataclass(frozen=True)
class _WindowHashTable:
    """Bloom filter (``table``), sorted ``hashes`` and byte offsets for windows of one size."""

    table: np.ndarray
    hashes: np.ndarray
    first_bytes: np.ndarray


@dataclass(frozen=True)
class WindowIndex:
    """Tokenized item ``data``, each item's byte offset in it, and a hash table per window size."""

    data: bytes
    item_starts: np.ndarray
    item_ids: Sequence[str | None]
    by_size: dict[int, _WindowHashTable]

    @classmethod
    def build(
        cls, items: TokenizedTexts, item_ids: Sequence[str | None], window_words: int
    ) -> WindowIndex:
        """Index all windows of ``window_words`` words. A shorter, non-empty item is one window."""
        word_hashes = items.hashes()
        sizes = np.minimum(items.counts, window_words)
        bounds = items.bounds.astype(np.uint32)
        by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            size_mask = sizes == size
            starts = concat_ranges(
                items.offsets[:-1][size_mask], items.counts[size_mask] - size + 1
            )
            hashes = window_hashes(word_hashes, size)[starts]
            order = np.argsort(hashes)
            by_size[size] = _WindowHashTable(
                build_bloom_filter(hashes), hashes[order], bounds[starts[order]]
            )
        return cls(items.data, bounds[items.offsets], item_ids, by_size)

    def occurrences(
        self, texts: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset[str | None]]]:
        """Yield the text index, start word, end word and item IDs of each matching window.

        Every hash match is verified against the item's words, so collisions cause no false positives.
        """
        word_hashes, ids_by_window = texts.hashes(), {}
        for size, hash_table in self.by_size.items():
            hashes = window_hashes(word_hashes, size)
            starts = np.flatnonzero(may_contain(hash_table.table, hashes))
            rows = texts.text_of(starts)
            low = np.searchsorted(hash_table.hashes, hashes[starts])
            high = np.searchsorted(hash_table.hashes, hashes[starts], side="right")
            is_hit = (low < high) & (starts + size <= texts.offsets[rows + 1])
            hits = np.column_stack([rows, starts - texts.offsets[rows], low, high])[
                is_hit
            ].tolist()
            windows = texts.phrases(starts[is_hit], starts[is_hit] + size)
            for window, (row, start, hash_start, hash_end) in zip(windows, hits):
                if window not in ids_by_window:
                    ids_by_window[window] = self._holders(
                        window, hash_table.first_bytes[hash_start:hash_end]
                    )
                if ids_by_window[window]:
                    yield row, start, start + size, ids_by_window[window]

    def _holders(
        self, window: bytes, byte_offsets: np.ndarray
    ) -> frozenset[str | None]:
        is_match = [
            self.data.startswith(window + b" ", offset)
            for offset in byte_offsets.tolist()
        ]
        item_indices = (
            self.item_starts.searchsorted(byte_offsets[is_match], side="right") - 1
        )
        return frozenset(self.item_ids[index] for index in item_indices.tolist())
