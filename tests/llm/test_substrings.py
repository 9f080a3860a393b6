import random

import numpy as np
import pytest

from mailscope.llm import substrings
from mailscope.llm.substrings import BUCKET_BYTES, find_repeats, remove_repeats
from mailscope.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_rows, collect_rows


def brute_force(rows, size):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(size))))

    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, window in enumerate_windows(split_on_whitespace(text)):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_on_whitespace(text), set()
        for position, window in enumerate_windows(words):
            if doc_id is not None and min_doc_id_by_window[window] < doc_id:
                removed_positions.update(range(position, position + size))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_matches_brute_force(spark, rows, size):
    actual = collect_rows(
        find_repeats(make_documents_df(spark, rows), size).drop("removed_ranges")
    )
    assert_rows(
        [(*row[:3], split_on_whitespace(row[3])) for row in actual],
        brute_force(rows, size),
    )


def make_corpus(rng):
    passages = [prose(rng, size) for size in (5, 12, 13, 14, 60)] + [
        "la " * 50,
        "a b " * 30,
    ]
    texts = [
        "\n".join(
            rng.choice([prose(rng, 20), *passages]) for _ in range(rng.randint(1, 5))
        )
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[2]),
        (None, passages[4]),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("size", "bucket_bytes"), [(13, 1 << 20), (13, 500), (2, 5000), (1, 5000)]
)
def test_removed_words_match_brute_force(spark, size, bucket_bytes):
    with temporary_settings(spark, {BUCKET_BYTES.key: str(bucket_bytes)}):
        assert_matches_brute_force(
            spark, make_corpus(random.Random(bucket_bytes)), size
        )


def test_skewed_bucket_is_repartitioned(spark, monkeypatch):
    rng = random.Random(6)
    phrase_lengths = []
    original_census = substrings._census
    rows = [
        (n, f"{prose(rng, 12)} {'the same old line ' * 3}{prose(rng, 12)}")
        for n in range(300)
    ]
    rows += [(1000 + n, f"new {text}") for n, text in rows[::7]]

    def census_without_common_phrases(texts, phrase_words):
        phrase_lengths.append(phrase_words)
        buckets, common_phrases = original_census(texts, phrase_words)
        return buckets, 0 * common_phrases

    monkeypatch.setattr(substrings, "_census", census_without_common_phrases)
    with temporary_settings(spark, {BUCKET_BYTES.key: "2000"}):
        assert_matches_brute_force(spark, rows, 13)
    assert phrase_lengths == [3, 13]


def test_very_long_texts(spark):
    rng = random.Random(4)
    text = prose(rng, 100_000)
    rows = [(2, text), (1, text[-300:]), (3, f"{prose(rng, 30)} {text}")]
    assert_matches_brute_force(spark, rows, 13)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    def constant_window_hashes(hashes, size):
        return np.zeros(max(len(hashes) - size + 1, 0), np.uint64)

    monkeypatch.setattr(substrings, "window_hashes", constant_window_hashes)
    assert_matches_brute_force(spark, make_corpus(random.Random(5)), 13)


def test_preserves_whitespace_around_removed_spans(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, "x\n\na  b c\ty a b"), (3, None)]
    )
    deduplicated_df = remove_repeats(docs_df, window_words=3)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a b c"), (2, "x\n\n\ty a b"), (3, None)],
    )


def test_empty_table(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
