"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from mailscope.llm.segments import concat_ranges, sizes_to_offsets

WHITESPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def build_translation_table(separators: Iterable[int], lower: bool) -> bytes:
    """Build a ``split_words`` table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256)).lower() if lower else bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


CASE_SENSITIVE_TABLE = build_translation_table(WHITESPACE, lower=False)
LOWERCASE_TABLE = build_translation_table(WHITESPACE, lower=True)
ALPHANUMERIC_TABLE = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        data: all words concatenated, each followed by one space.
        bounds: byte offset of each word in ``data``, followed by the length of ``data``.
        offsets: index of each text's first word, followed by the total word count.
        origins: byte offset of each word in the input texts, as if joined by a one-byte separator.
    """

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.diff(self.bounds) - 1

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` words that fits within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each ``[start, end)`` range."""
        data = self.data
        byte_starts = self.bounds[starts]
        byte_ends = self.bounds[ends] - 1
        return [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        starts = self.bounds[:-1]
        lengths = self.lengths.clip(max=prefix_bytes)
        # Overlapping strided view: element i is the eight bytes starting at offset i.
        lanes = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix_hash64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        lane_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, lane_counts)
        lane_offsets = 8 * concat_ranges(1, lane_counts)
        tail_lanes = (
            lanes[starts[word_indices] + lane_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - lane_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix_hash64(tail_lanes + lane_offsets.astype(np.uint64) * _GOLDEN),
        )
        return hashes


def split_words(texts: Sequence[bytes], table: bytes) -> TokenizedTexts:
    """Split UTF-8 texts into words using a table from ``build_translation_table``."""
    joined = np.frombuffer(b" ".join([b"", *texts, b""]).translate(table), np.uint8)
    is_word_byte = joined != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    return TokenizedTexts(
        data=joined[1:][is_word_byte[1:] | is_word_byte[:-1]].tobytes(),
        bounds=sizes_to_offsets(ends - starts + 1),
        offsets=np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        ),
        origins=starts,
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``size`` word hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, size):
        combined *= _GOLDEN
        combined += hashes[offset : offset + num_windows]
    return combined


def remove_word_ranges(
    text: bytes, ranges: Sequence[tuple[int, int]], table: bytes
) -> bytes:
    """Remove sorted, non-overlapping word ranges from a text, preserving all other bytes."""
    if not ranges:
        return text
    words = split_words([text], table)
    first_words, last_words = (np.array(ranges) - [0, 1]).T
    keep_starts = [0, *(words.origins[last_words] + words.lengths[last_words]).tolist()]
    keep_ends = [*words.origins[first_words].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))


def build_bloom_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a Bloom filter for ``may_contain`` with a false positive rate of about 1%."""
    bloom_filter = np.zeros(8 << len(hashes).bit_length(), np.uint8)
    byte_indices, bit_masks = _bloom_bit_positions(bloom_filter, hashes)
    np.bitwise_or.at(bloom_filter, byte_indices, bit_masks)
    return bloom_filter


def may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash against the Bloom filter. False positives can occur; false negatives cannot."""
    byte_indices, bit_masks = _bloom_bit_positions(bloom_filter, hashes)
    return (bloom_filter[byte_indices] & bit_masks).astype(bool)


def _bloom_bit_positions(
    bloom_filter: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bit_indices = (hashes >> np.uint64(62 - len(bloom_filter).bit_length())).view(
        np.int64
    )
    return bit_indices >> 3, np.uint8(1) << (bit_indices.astype(np.uint8) & 7)
