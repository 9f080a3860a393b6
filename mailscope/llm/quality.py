"""Score text quality with an ``AttentionNetwork``, treating each text as a bag of passages.

Passage features cover character classes, hashed words, word lengths and repetition. The attention
weights over passages are learned from document-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from mailscope.llm.attention import AttentionNetwork
from mailscope.llm.batches import make_text_udf
from mailscope.llm.folds import sample_labelled_documents
from mailscope.llm.segments import (
    concat_ranges,
    sizes_to_offsets,
    sizes_to_segment_ids,
    reduce_segments,
)
from mailscope.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    mix_hash64,
    split_words,
    window_hashes,
)

PASSAGE_WORDS = 48
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 32 << 20

# Bytes are counted by class. Unlisted bytes, mostly non-ASCII, fall into a final catch-all class.
_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, *punctuation, " ")
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
# Minimum word length, in bytes, of each length class after the first.
_LENGTH_CLASSES = (2, 3, 4, 6, 9, 14, 25)
# Word n-gram sizes checked for repetition.
_NGRAM_SIZES = (1, 2, 5)
_WORD_BUCKETS = 64
_NUM_FEATURES = (
    len(_BYTE_CLASSES) + len(_LENGTH_CLASSES) + _WORD_BUCKETS + len(_NGRAM_SIZES) + 3
)
_PACKED_PASSAGE_DTYPE = np.dtype(("<f2", _NUM_FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier backed by a ``network`` trained on passage features."""

    network: AttentionNetwork

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.network.predict(*extract_passage_features(texts))[0].astype(float)

    def attention(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the passage attention weights for each text."""
        features, offsets = extract_passage_features(texts)
        return np.split(self.network.predict(features, offsets)[1], offsets[1:-1])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel | None:
    """Train on a bounded sample from ``sample_labelled_documents``; return None if it is empty."""
    sample_df = sample_labelled_documents(documents, labels, label, max_rows, max_bytes)
    rows = sorted(
        sample_df.select(
            "rank", "label", make_text_udf(_encode_passage_bags, "binary")("text")
        ).collect()
    )
    if not rows:
        return None
    _, targets, packed_bags = zip(*rows)
    features = np.frombuffer(b"".join(packed_bags), _PACKED_PASSAGE_DTYPE)
    offsets = sizes_to_offsets(
        [len(bag) // _PACKED_PASSAGE_DTYPE.itemsize for bag in packed_bags]
    )
    return QualityModel(AttentionNetwork.fit(features, offsets, np.array(targets)))


def quality(model: QualityModel | None, text: Column | str) -> Column:
    """Return the probability that a text is high quality, or 1 if ``model`` is None.

    The score depends only on the full text, so identical texts get identical scores. A null text
    is scored as an empty string, which is a bag of one empty passage.
    """
    return lit(1.0) if model is None else make_text_udf(model.chances, "double")(text)


def compute_passage_attention(model: QualityModel, text: Column | str) -> Column:
    """Return the attention weight of each passage in a text. The weights sum to 1."""
    return make_text_udf(model.attention, "array<double>")(text)


def extract_passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets.

    Each text is split evenly into as few passages as possible, of at most ``PASSAGE_WORDS`` words
    each. A text with no words yields one empty passage.
    """
    words = split_words(texts, CASE_SENSITIVE_TABLE)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = sizes_to_segment_ids(passage_counts)
    relative_starts = (
        concat_ranges(0, passage_counts)
        * words.counts[text_ids]
        // passage_counts[text_ids]
    )
    bounds = np.append(words.offsets[text_ids] + relative_starts, words.offsets[-1])
    sizes, hashes = np.diff(bounds), words.hashes()

    byte_classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    length_classes = np.searchsorted(_LENGTH_CLASSES, words.lengths, side="right")
    repeat_counts = [
        reduce_segments(np.add, flags, bounds)
        for flags in _flag_repetitions(words, hashes, sizes)
    ]
    proportions = np.column_stack(
        [
            _compute_class_proportions(
                byte_classes, np.diff(words.bounds[bounds]), len(_BYTE_CLASSES) + 1
            ),
            _compute_class_proportions(length_classes, sizes, len(_LENGTH_CLASSES) + 1),
            np.transpose(repeat_counts / np.maximum(sizes, 1)),
            sizes / PASSAGE_WORDS,
        ]
    )
    hashed_tf = _compute_class_proportions(
        hashes.view(np.int64) & (_WORD_BUCKETS - 1), sizes, _WORD_BUCKETS
    )
    return np.hstack([np.sqrt(proportions), hashed_tf]), sizes_to_offsets(
        passage_counts
    )


def _encode_passage_bags(texts: list[bytes]) -> list[bytes]:
    features, offsets = extract_passage_features(texts)
    return [
        bag.tobytes()
        for bag in np.split(features.astype(_PACKED_PASSAGE_DTYPE.base), offsets[1:-1])
    ]


def _compute_class_proportions(
    classes: np.ndarray, sizes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return a normalised class histogram for each passage, given its element count in ``sizes``."""
    flat_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes) + classes
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _flag_repetitions(
    words: TokenizedTexts, hashes: np.ndarray, passage_sizes: np.ndarray
) -> list[np.ndarray]:
    """Flag the start of each repeated n-gram: unigrams per passage, longer n-grams per text."""
    flags = []
    for ngram_size in _NGRAM_SIZES:
        scope_sizes = passage_sizes if ngram_size == 1 else words.counts
        starts = words.window_starts(ngram_size)
        salts = np.repeat(
            mix_hash64(np.arange(len(scope_sizes), dtype=np.uint64)), scope_sizes
        )
        keys = window_hashes(hashes, ngram_size)[starts] + salts[starts]
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        is_repeated = np.zeros(len(hashes), np.int32)
        is_repeated[starts[order[duplicates]]] = is_repeated[
            starts[order[duplicates + 1]]
        ] = 1
        flags.append(is_repeated)
    return flags
