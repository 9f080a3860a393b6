import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from mailscope.llm.context_mixing import (
    TABLE_SLOTS,
    ContextMixingModel,
    _compute_ngram_bits,
)
from mailscope.llm.folds import Holdout
from mailscope.llm.language_model import score_texts
from mailscope.llm.mixer import Mixer
from mailscope.llm.unigrams import COMMON_TOKENS, LARGE_CHUNK_BYTES
from mailscope.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    prose,
    split_on_whitespace,
)
from tests.support.compare import assert_rows
from tests.support.frames import make_df

HOLDOUT = Holdout(5, 1)


def brute_force(rows):
    def tokenise(text):
        return [*split_on_whitespace(lower_ascii(text)), None]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in tokenise(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenise(text)]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def code_lengths(spark, model, texts):
    df = make_df(spark, "position int, text string", enumerate(texts))
    return sorted(
        model.code_lengths(df.select("position", model.look_up("text"))).collect()
    )


def brute_force_bits(training_texts, texts, mixer):
    def extract_ngrams(text):
        words = [word.encode() for word in split_on_whitespace(lower_ascii(text))]
        padded = b"\xfe" * 5 + b" ".join([*words, b"\xff"])
        return [padded[start : start + 6] for start in range(len(padded) - 5)]

    def iter_context_bits(text):
        for order, ngram, bit_index in product(
            range(6), extract_ngrams(text), range(8)
        ):
            bits = f"{ngram[5]:08b}"
            yield (ngram[5 - order : 5], bits[:bit_index]), bits[bit_index]

    def encode_state(context):
        zeros = bit_counts[context, "0"]
        ones = bit_counts[context, "1"]
        scale = 255 / max(zeros, ones, 255)
        return round(zeros * scale) + 256 * round(ones * scale)

    bit_counts = Counter(
        pair for text in training_texts for pair in iter_context_bits(text)
    )
    for text in texts:
        states = np.reshape(
            [encode_state(context) for context, _ in iter_context_bits(text)],
            (6, -1, 8),
        )
        packed_ngrams = np.array(
            [int.from_bytes(ngram, "little") for ngram in extract_ngrams(text)]
        )
        yield _compute_ngram_bits(states, mixer, packed_ngrams).sum()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    training_df = make_df(
        spark, "text string", [(prose(rng, 200),) for _ in range(150)]
    )
    return ContextMixingModel.fit(training_df, table_slots=100_003)


@pytest.mark.parametrize("common_tokens", [0, 50])
def test_unigram_scores_match_brute_force(spark, common_tokens):
    rng = random.Random(9)
    rows = [*((n, prose(rng, 40)) for n in range(60)), *EDGE_CASE_ROWS]
    with temporary_settings(spark, {COMMON_TOKENS.key: str(common_tokens)}):
        scored_rows = score_texts(
            make_documents_df(spark, rows), HOLDOUT, table_slots=10_007
        ).collect()
    assert_rows([row[:6] for row in scored_rows], brute_force(rows))
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in scored_rows)


def test_code_lengths_match_brute_force_for_any_broadcast_size(spark, monkeypatch):
    monkeypatch.setattr("mailscope.llm.context_mixing._ROWS_PER_BUCKET", 500)
    rng = random.Random(11)
    training_texts = [prose(rng, 40) for _ in range(20)]
    texts = [
        *training_texts[:3],
        prose(rng, 40),
        "zz " * 9,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    training_df = make_df(spark, "text string", [(text,) for text in training_texts])
    models = [
        ContextMixingModel.fit(training_df, slots) for slots in (TABLE_SLOTS, 500, 1)
    ]
    expected = list(brute_force_bits(training_texts, texts, models[0].mixer))
    for fitted_model in models:
        assert [
            row.bits for row in code_lengths(spark, fitted_model, texts)
        ] == pytest.approx(expected)


def test_scores_are_independent_of_broadcast_size(spark):
    rng = random.Random(12)
    documents_df = make_documents_df(spark, [(n, prose(rng, 40)) for n in range(20)])
    assert_rows(
        score_texts(documents_df, HOLDOUT, table_slots=7),
        score_texts(documents_df, HOLDOUT).collect(),
    )


def test_unseen_text_has_fewer_bits_per_byte_than_shuffled_text(spark, model):
    rng = random.Random(10)
    text = prose(rng, 300)
    texts = [text, "".join(rng.sample(text, len(text)))]
    results = code_lengths(spark, model, texts)
    natural_bpb, shuffled_bpb = (row["bits"] / row["n_bytes"] for row in results)
    assert natural_bpb < 1.9 and shuffled_bpb > 5


def test_next_byte_probabilities_sum_to_one(spark, model):
    for context in b"kalom", b"zzzzz":
        ngrams = [
            (int.from_bytes(context + bytes([byte]), "little"),) for byte in range(256)
        ]
        costs_df = model.contexts.costs(
            make_df(spark, "gram bigint", ngrams), model.mixer
        )
        probabilities = 2 ** -costs_df.toArrow()["bits"].to_numpy()
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_text_longer_than_chunk_size_is_not_truncated(spark, model):
    repeats = LARGE_CHUNK_BYTES // 3
    texts = ["kalo " * count for count in (10, 11, repeats)]
    short_bits, longer_bits, longest_bits = (
        row["bits"] for row in code_lengths(spark, model, texts)
    )
    assert longest_bits == pytest.approx(
        short_bits + (repeats - 10) * (longer_bits - short_bits)
    )


def test_mixer_learns_separate_predictor_weights_per_gate():
    rng = np.random.default_rng(0)
    mixer = Mixer.untrained(predictors=2, gates=2, contexts=1)
    for _ in range(200):
        inputs = 2 * rng.standard_normal((200, 2))
        gates = rng.integers(2, size=200)
        bits = rng.logistic(size=200) < inputs[np.arange(200), gates]
        mixer.learn(inputs, gates, 0 * gates, bits, np.ones(200))
    merged = mixer.with_evidence(2 * mixer.evidence())
    assert merged.weights == pytest.approx(np.eye(2), abs=0.1)


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    scored_df = score_texts(
        make_documents_df(spark, [(1, "ab")]), Holdout(1, 0), table_slots=7
    )
    assert_rows(
        scored_df, [(1, True, 2, 0, 0, 0.0, -32 * math.log10(2), 8.0)], tolerance=1e-6
    )
    assert (
        score_texts(make_documents_df(spark, []), HOLDOUT, table_slots=7).collect()
        == []
    )
