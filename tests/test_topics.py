import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql.functions import col, collect_set, count, posexplode_outer

from mailscope.operators.clustering import cluster_messages
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.operators.topics import (
    TopicModel,
    compare_topic_counts,
    fit_topics,
    explode_topic_terms,
)
from mailscope.operators.vocabulary import build_corpus
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df
from tests.support.themes import THEMES, make_themed_texts
from tests.support.work import measure_shuffle


def messages(spark, texts):
    return make_df(spark, "msg_id bigint, message string", enumerate(texts))


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.build(spark)


@pytest.fixture(scope="module")
def corpus(spark, lexicon):
    return build_corpus(
        messages(spark, [*make_themed_texts(60), "everywhere", None]), lexicon
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_topics(corpus, 3)


def test_fit_recovers_ground_truth_topics(corpus, model):
    assert (
        sorted((set(row[2]) for row in collect_rows(model.describe())), key=min)
        == THEMES
    )
    rows = sorted(collect_rows(explode_topic_terms(model.describe())))
    assert all(
        corpus.vocabulary.terms[term_id] == term for _, _, term_id, term, _ in rows
    )
    weights = [row[4] for row in rows[:10]]
    assert (
        weights == sorted(weights, reverse=True)
        and weights[-1] > 0
        and sum(weights) <= 1
    )


@pytest.mark.parametrize("features", ["weights", "counts"])
def test_em_topics_and_distributions_match_spark_ml(spark, lexicon, features):
    corpus = build_corpus(
        messages(spark, [*make_themed_texts(1500), "everywhere", "the"]), lexicon
    )
    fitted_model = fit_topics(corpus, 4, features)
    vectors_df = corpus.messages.repartition(2, "msg_id").sortWithinPartitions("msg_id")
    lda = LDA(featuresCol=features, k=4, optimizer="em", maxIter=20, seed=123)
    reference_lda = (
        lda.fit(vectors_df.select(features))
        .toLocal()
        .setFeaturesCol(features)
        .setSeed(123)
    )
    expected_counts = reference_lda.topicsMatrix().toArray()
    assert fitted_model.lda.topicsMatrix().toArray() == pytest.approx(
        expected_counts, rel=1e-9
    )
    actual_df, expected_df = (
        model.with_shares(corpus.messages).select(
            "msg_id", posexplode_outer("topic_shares")
        )
        for model in (fitted_model, TopicModel(corpus.vocabulary, reference_lda))
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_compare_topic_counts_shuffles_messages_once(spark, lexicon):
    corpus = build_corpus(messages(spark, make_themed_texts(1000)), lexicon)
    assert (
        measure_shuffle(spark, lambda: compare_topic_counts(corpus, (2, 3))).rows
        < 2 * 1000
    )


def test_fit_on_weights_shuffles_no_more_than_fit_on_counts(corpus):
    spark = corpus.messages.sparkSession
    weights_shuffle = measure_shuffle(spark, lambda: fit_topics(corpus, 2, "weights"))
    counts_shuffle = measure_shuffle(spark, lambda: fit_topics(corpus, 2, "counts"))
    assert 0 < weights_shuffle.size <= counts_shuffle.size


def test_online_optimizer_recovers_topics_from_counts(spark, lexicon):
    corpus = build_corpus(messages(spark, make_themed_texts(3000)), lexicon)
    topics_df = fit_topics(corpus, 3, features="counts", optimizer="online").describe()
    assert sorted((set(row[2]) for row in collect_rows(topics_df)), key=min) == THEMES


def test_saved_model_assigns_topics_to_held_out_messages(
    spark, lexicon, model, tmp_path
):
    model.save(spark, str(tmp_path))
    loaded_model = TopicModel.load(spark, str(tmp_path))
    assert loaded_model.vocabulary == model.vocabulary
    held_out_df = messages(
        spark, [*make_themed_texts(30, seed=1), "everywhere unknown"]
    )
    shares_df = loaded_model.with_shares(
        loaded_model.vocabulary.weigh(prepare_tokens(held_out_df, lexicon))
    )
    scored_df = loaded_model.with_top_topic(shares_df).select(
        "msg_id", "topic_shares", "top_terms"
    )
    *themed_rows, zero_weight_row = sorted(collect_rows(scored_df))
    assert zero_weight_row == (30, None, None)
    for msg_id, topic_shares, top_terms in themed_rows:
        assert set(top_terms) == THEMES[msg_id % 3]
        assert sum(topic_shares) == pytest.approx(1)


def test_top_topic_of_mean_shares_breaks_ties_by_lowest_id(spark, model):
    rows = [("a", [0.2, 0.3, 0.5]), ("a", [0.0, 0.7, 0.3]), ("b", [0.2, 0.4, 0.4])]
    means_df = model.mean_shares(
        make_df(spark, "who string, topic_shares array<double>", rows), "who"
    )
    top_topic_df = model.with_top_topic(means_df).select(
        "who", "messages", "top_topic", "top_share"
    )
    assert_rows(top_topic_df, [("a", 2, 1, 0.5), ("b", 1, 1, 0.4)])


def test_compare_topic_counts_selects_ground_truth_count(corpus):
    rows = collect_rows(compare_topic_counts(corpus, (3, 2)))
    assert (
        sorted((row[0], row[4]) for row in rows) == [(2, False)] * 2 + [(3, True)] * 3
    )
    documents = [set(text.split()) for text in make_themed_texts(60)]
    for _, _, terms, coherence, _ in rows:
        jaccard_scores = [
            sum(a in doc and b in doc for doc in documents)
            / sum(a in doc or b in doc for doc in documents)
            for a in terms
            for b in terms
            if a < b
        ]
        assert coherence == pytest.approx(sum(jaccard_scores) / len(jaccard_scores))


def test_clusters_match_ground_truth_topics(corpus):
    clusters_df = cluster_messages(corpus, 3)
    summary_df = clusters_df.groupBy("cluster_id").agg(
        collect_set(col("msg_id") % 3), count("*")
    )
    assert_rows(summary_df.drop("cluster_id"), [([0], 20), ([1], 20), ([2], 20)])


def test_clustering_handles_fewer_messages_than_clusters(spark, lexicon):
    corpus = build_corpus(
        messages(spark, ["alpha", "alpha", "beta gamma", " "]), lexicon
    )
    first_row, duplicate_row, other_row = sorted(collect_rows(cluster_messages(corpus)))
    assert first_row[1] == duplicate_row[1] != other_row[1]
    assert [first_row[2], other_row[2]] == pytest.approx([1, 1])
    assert (
        cluster_messages(build_corpus(messages(spark, ["alpha"]), lexicon)).count() == 0
    )


@pytest.mark.parametrize(
    ("texts", "topic_count", "error"),
    [
        (["the and", None], 2, "vocabulary is empty"),
        (["word"], 2, "no term has a weight"),
        (["word"], 1, "at least 2"),
    ],
)
def test_fit_raises_descriptive_error_for_invalid_input(
    spark, lexicon, texts, topic_count, error
):
    with pytest.raises(ValueError, match=error):
        fit_topics(build_corpus(messages(spark, texts), lexicon), topic_count)
