"""Dense features for toxicity classification, and the lexicons used to compute some of them."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from mailscope.llm.segments import reduce_segments, find_run_offsets
from mailscope.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    build_bloom_filter,
    may_contain,
    split_words,
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur
    du dich dir dein deine deinen deiner euch euer
    tu toi te ton ta tes vous votre vos
    tú tus usted ustedes vosotros contigo
"""
# One lexicon holds whole words. The other holds byte prefixes, to match unseen word forms.
TERM_BYTES = (None, 6)

_PROXIMITY_WORDS = 5
# Digits and symbols substituted for letters within a word, as in "1d1ot". An asterisk masks a letter.
_LEETSPEAK_PATTERN = re.compile(rb"[013457@$!*][013457@$!*]?(?=[a-z])")
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_CHARACTER_SETS = tuple(
    characters.encode()
    for characters in (string.ascii_uppercase, string.punctuation, "!?")
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes (``terms``) and their log odds ratios of toxicity (``weights``)."""

    terms: np.ndarray
    weights: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the lexicon, and their term indices."""
        positions = np.flatnonzero(may_contain(build_bloom_filter(self.terms), hashes))
        term_indices = np.searchsorted(self.terms, hashes[positions]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[term_indices] == hashes[positions]
        return positions[is_match], term_indices[is_match]


def extract_normalised_words(texts: list[bytes]) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased, leetspeak-decoded words and the substitution count for each text."""
    decoded = [
        _LEETSPEAK_PATTERN.subn(
            _decode_leetspeak, text.decode(errors="replace").lower().encode()
        )
        for text in texts
    ]
    words = split_words([text for text, _ in decoded], ALPHANUMERIC_TABLE)
    return words, np.array([count for _, count in decoded])


def _decode_leetspeak(match: re.Match[bytes]) -> bytes:
    return match[0].translate(_LEETSPEAK_TABLE, b"*")


def unique_row_value_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, value) pairs, sorted by value. ``rows`` must be ascending."""
    order = np.argsort(values, kind="stable")
    unique_indices = order[find_run_offsets(rows[order], values[order])[:-1]]
    return rows[unique_indices], values[unique_indices]


def extract_toxicity_features(
    lexicons: Sequence[Lexicon], texts: list[bytes]
) -> np.ndarray:
    """Return a feature matrix with one row per text.

    Features are the word count; the rates of second-person pronouns, obfuscation, uppercase letters
    and punctuation; and, per lexicon, the count, density, weight and pronoun proximity of its hits.
    """
    words, leetspeak_counts = extract_normalised_words(texts)
    n_words = np.maximum(words.counts, 1)
    hashes = [words.hashes(prefix_bytes) for prefix_bytes in TERM_BYTES]
    pronoun_hashes = np.sort(
        extract_normalised_words([SECOND_PERSON_PRONOUNS.encode()])[0].hashes()
    )
    pronoun_positions, _ = Lexicon(pronoun_hashes, np.ones(len(pronoun_hashes))).find(
        hashes[0]
    )

    columns = [
        words.counts,
        np.diff(np.searchsorted(pronoun_positions, words.offsets)) / n_words,
        leetspeak_counts / n_words,
        _count_repeated_letters(words) / n_words,
        *_character_rates(texts),
    ]
    for lexicon, term_hashes in zip(lexicons, hashes, strict=True):
        hits, term_indices = lexicon.find(term_hashes)
        rows = words.text_of(hits)
        hit_offsets = np.searchsorted(hits, words.offsets)
        distinct_rows, distinct_term_indices = unique_row_value_pairs(
            rows, term_indices
        )
        total_weight = np.bincount(
            distinct_rows, lexicon.weights[distinct_term_indices], len(texts)
        )
        proximity = _pronoun_proximity(
            hits, words.offsets[rows], words.offsets[rows + 1], pronoun_positions
        )
        columns += [
            np.bincount(distinct_rows, minlength=len(texts)),
            np.diff(hit_offsets) / n_words,
            total_weight,
            total_weight / n_words,
            reduce_segments(np.maximum, lexicon.weights[term_indices], hit_offsets),
            reduce_segments(np.add, proximity, hit_offsets),
        ]
    return np.column_stack(columns)


def _pronoun_proximity(
    hits: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    pronoun_positions: np.ndarray,
) -> np.ndarray:
    """Return each hit's inverse distance to the nearest pronoun in the same text.

    The value is 0 if there is no pronoun within ``_PROXIMITY_WORDS`` words.
    """
    padded_positions = np.concatenate([[-np.inf], pronoun_positions, [np.inf]])
    prev_pronoun = padded_positions[np.searchsorted(padded_positions, hits) - 1]
    next_pronoun = padded_positions[
        np.searchsorted(padded_positions, hits, side="right")
    ]
    distances = np.minimum(
        np.where(prev_pronoun >= text_starts, hits - prev_pronoun, np.inf),
        np.where(next_pronoun < text_ends, next_pronoun - hits, np.inf),
    )
    return (distances <= _PROXIMITY_WORDS) / distances


def _count_repeated_letters(words: TokenizedTexts) -> np.ndarray:
    """Count occurrences of three consecutive identical letters per text, as in "stuuupid"."""
    data = np.frombuffer(words.data, np.uint8)
    is_triple = (
        (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] >= ord("a"))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(is_triple), words.bounds[words.offsets])
    )


def _character_rates(texts: list[bytes]) -> list[np.ndarray]:
    sizes = np.array([len(text) for text in texts])
    stripped_sizes = (
        [len(text.translate(None, charset)) for text in texts]
        for charset in _CHARACTER_SETS
    )
    return [(sizes - remaining) / np.maximum(sizes, 1) for remaining in stripped_sizes]
