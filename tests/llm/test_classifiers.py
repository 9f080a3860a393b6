import random

import numpy as np
import pytest

from mailscope.llm.attention import AttentionNetwork
from mailscope.llm.boosting import BoostedTrees
from mailscope.llm.convolution import CharacterCNN, encode_windows
from mailscope.llm.folds import sample_labelled_documents
from mailscope.llm.learning import IsotonicCalibration, PlattCalibration, sigmoid
from mailscope.llm.quality import (
    PASSAGE_WORDS,
    fit_quality,
    compute_passage_attention,
    quality,
)
from mailscope.llm.toxic_features import (
    Lexicon,
    extract_normalised_words,
    extract_toxicity_features,
)
from mailscope.llm.toxicity import fit_toxicity, toxicity
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import evaluate_column_function, make_df

# Synthetic insults, made up for these tests.
INSULTS = ["grixnot", "swolbag", "fezzwit", "quorgle"]


def insulting(rng, size):
    words = prose(rng, size).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(size), insult)
    return " ".join(words)


def make_spam_text(rng, size):
    return " ".join(f"{word.upper()}!!" for word in prose(rng, size).split())


def fit_classifier(spark, fit_fn, label_col, examples):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels_df = make_df(spark, f"doc_id bigint, {label_col} int", labels)
    return fit_fn(make_documents_df(spark, rows + EDGE_CASE_ROWS), labels_df)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(11)
    labels = [int(n % 6 == 0) for n in range(500)]
    examples = [
        ((insulting if is_toxic else prose)(rng, rng.randint(5, 200)), is_toxic)
        for is_toxic in labels
    ]
    return fit_classifier(spark, fit_toxicity, "toxic", [*examples, (None, 0)])


@pytest.fixture(scope="module")
def quality_model(spark):
    rng, examples = random.Random(12), []
    for n in range(300):
        passages = [prose(rng, PASSAGE_WORDS) for _ in range(rng.randint(1, 8))]
        if n % 3 == 0:
            passages[rng.randrange(len(passages))] = make_spam_text(rng, PASSAGE_WORDS)
        examples.append((" ".join(passages), int(n % 3 > 0)))
    return fit_classifier(spark, fit_quality, "quality", [*examples, (None, 0)])


def test_toxicity_model_classifies_unseen_texts(spark, toxicity_model):
    rng = random.Random(13)
    toxic = [insulting(rng, size) for size in (5, 50, 150)]
    toxic += ["you GR1XN0T, you $wolb@g", f"{prose(rng, 100_000)} swolbag quorgle"]
    clean = [prose(rng, size) for size in (1, 50, 150, 400)] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    scores = evaluate_column_function(
        spark, lambda text: toxicity(toxicity_model, text), toxic + clean
    )
    assert [score >= 0.7 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= score <= 1 for score in scores)


def test_pronoun_feature_requires_nearby_lexicon_match_in_same_text():
    lexicon = Lexicon(extract_normalised_words([b"swolbag"])[0].hashes(), np.ones(1))
    texts = [
        b"a swolbag",
        b"you old swolbag",
        b"swolbag a b c d e f you",
        b"swolbag you",
    ]
    features = extract_toxicity_features(
        [lexicon, Lexicon(lexicon.terms[:0], np.ones(0))], texts
    )
    assert features[:, -7].tolist() == [0, 0.5, 0, 1]


def test_quality_model_classifies_unseen_texts(spark, quality_model):
    rng = random.Random(14)
    good = [prose(rng, size) for size in (48, 300, 100_000)]
    bad = [
        make_spam_text(rng, 90),
        f"{prose(rng, 3 * PASSAGE_WORDS)} {make_spam_text(rng, PASSAGE_WORDS)}",
    ]
    edge_cases = [text for _, text in EDGE_CASE_ROWS]
    scores = evaluate_column_function(
        spark, lambda text: quality(quality_model, text), good + bad + edge_cases
    )
    assert [score >= 0.7 for score in scores[:5]] == [True, True, True, False, False]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[5] == scores[6]

    [attention] = evaluate_column_function(
        spark, lambda text: compute_passage_attention(quality_model, text), bad[1:]
    )
    assert sum(attention) == pytest.approx(1) and attention[3] > 0.5


def test_quality_model_learns_from_vocabulary_alone(spark):
    rng = random.Random(18)

    def make_text(is_good):
        return " ".join(
            rng.choices(["kalo", "mira", "suvo", "dort" if is_good else "trod"], k=150)
        )

    model = fit_classifier(
        spark, fit_quality, "quality", [(make_text(n % 2), n % 2) for n in range(60)]
    )
    assert (
        model.chances([make_text(is_good).encode() for is_good in (0, 1)]) > 0.7
    ).tolist() == [False, True]


@pytest.mark.parametrize(
    ("fit", "score", "default"),
    [(fit_toxicity, toxicity, 0), (fit_quality, quality, 1)],
)
def test_fit_handles_no_labels_and_single_label(spark, fit, score, default):
    def fit_and_score(rows, labels):
        labels_df = make_df(spark, "doc_id bigint, y int", labels)
        model = fit(make_documents_df(spark, rows), labels_df, "y")
        return [
            value
            for (value,) in collect_rows(
                make_documents_df(spark, rows).select(score(model, "text"))
            )
        ]

    assert fit_and_score([], [(1, 1)]) == []
    assert fit_and_score([(1, "a")], [(1, None)]) == [default]
    assert fit_and_score([(1, None)], [(1, 1 - default)]) == [
        pytest.approx(1 - default, abs=0.1)
    ]


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    documents_df = make_documents_df(
        spark, [(n, "0123456789") for n in range(50)] + EDGE_CASE_ROWS
    )
    edge_case_labels = [
        (1, 1),
        (1, 0),
        (2, None),
        (3, 1),
        (3, 1),
        (4, 7),
        (None, 1),
        (777, 1),
        (9005, 0),
    ]
    sample_df = sample_labelled_documents(
        documents_df,
        make_df(spark, "doc_id bigint, y int", edge_case_labels),
        "y",
        99,
        999,
    )
    assert_rows(
        sample_df.drop("rank"), [(1, "0123456789"), (0, "another text under that id")]
    )
    labels_df = make_df(spark, "doc_id bigint, y int", [(n, n % 2) for n in range(50)])
    assert sample_labelled_documents(documents_df, labels_df, "y", 7, 999).count() == 7
    assert sample_labelled_documents(documents_df, labels_df, "y", 99, 35).count() == 4


def test_boosted_trees_learn_feature_interaction():
    inputs = np.random.default_rng(1).random((3000, 4))
    labels = ((inputs[:, 0] > 0.3) ^ (inputs[:, 2] > 0.6)).astype(int)
    trees = BoostedTrees.fit(inputs[:2000], labels[:2000])
    assert np.mean((trees.margins(inputs[2000:]) > 0) == labels[2000:]) > 0.95
    averaged = BoostedTrees.mean_of([trees, trees])
    assert averaged.margins(inputs) == pytest.approx(trees.margins(inputs))


def test_isotonic_and_platt_calibration():
    isotonic = IsotonicCalibration.fit(
        np.array([1.0, 2, 3, 3, 4]), np.array([0, 1, 0, 0, 1])
    )
    assert isotonic(np.array([0, 2, 3, 3.5, 9])) == pytest.approx(
        [0, 1 / 3, 1 / 3, 2 / 3, 1]
    )
    rng = np.random.default_rng(2)
    scores = rng.normal(size=20_000)
    platt = PlattCalibration.fit(
        scores, (rng.logistic(size=20_000) < 3 * scores - 1).astype(int)
    )
    assert (platt.slope, platt.intercept) == pytest.approx((3, -1), abs=0.15)


def assert_gradients(net, inputs, predict_proba, labels):
    def log_loss():
        return -np.mean(np.log(np.where(labels, predict_proba(), 1 - predict_proba())))

    rng = np.random.default_rng(3)
    weights = net.weights
    weights.update({name: values.astype(float) for name, values in weights.items()})
    for name, gradient in net.gradients(*inputs, labels).items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        loss_before = log_loss()
        weights[name] += step
        assert log_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        ), name


def test_attention_gradients_match_finite_differences():
    bags = np.random.default_rng(4).random((9, 5)), np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    net = AttentionNetwork.fit(*bags, labels, steps=1)
    assert_gradients(net, bags, lambda: net.predict(*bags)[0], labels)


def test_convolution_gradients_match_finite_differences():
    strings = [("key = ", "a1B2c3D4", ";"), ("the ", "word", " é")]
    labels = np.array([1, 0])
    net = CharacterCNN.fit(strings, labels, steps=1)
    windows, _ = encode_windows(strings)
    assert_gradients(net, [windows], lambda: sigmoid(net.logits(strings)), labels)
