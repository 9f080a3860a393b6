import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from mailscope.functions.words import tokenize
from mailscope.operators import terms
from mailscope.operators.search import SearchIndex
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.operators.vocabulary import (
    build_corpus,
    build_vocabulary,
    compare_stop_word_vocabularies,
    term_statistics,
)
from mailscope.session import temporary_settings
from mailscope.sources.words import read_lexicon
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df, get_executed_plan, write_files

NOUNS = (
    "ax axe axis box budget font glass glasses goose leaf leave man party woman".split()
)
LEMMAS = {
    "The Budgets, 2016! regards": ["budget"],
    "font fonts": ["font"],
    "parties boxes geese glasses women men": [
        "party",
        "box",
        "goose",
        "glass",
        "woman",
        "man",
    ],
    "leaves axes mice": ["leaf", "axe", "mice"],
    "running running": ["running", "running"],
    "a.b@example.org one\ttwo": ["abexampleorg", "onetwo"],
    "don't don t .com alt": ["don", "com", "alt"],
    " ": [],
}


def make_messages_df(spark, texts):
    return make_df(spark, "msg_id bigint, message string", enumerate(texts))


@pytest.fixture
def wordnet_dir(tmp_path):
    # Minimal synthetic data in the WordNet file format.
    noun_index = "  1 licence text\n" + "".join(
        f"{noun} n 1 0 1 0 00000001\n" for noun in NOUNS
    )
    noun_exceptions = "axes axis axe\ngeese goose\nmice mouse\n"
    files = {
        "index.noun": noun_index,
        "noun.exc": noun_exceptions,
        "stop_words.txt": "Regards\n",
    }
    return write_files(tmp_path, files)


def test_prepare_tokens_tokenizes_and_lemmatizes(spark, wordnet_dir, either_plan):
    tokens_df = prepare_tokens(
        make_messages_df(spark, [*LEMMAS, "", None]), read_lexicon(spark, wordnet_dir)
    )
    assert_rows(tokens_df, enumerate(LEMMAS.values()))


def test_lexicon_lookup_tokenizes_consistently_without_regexp_replace(
    spark, wordnet_dir
):
    # Synthetic input built from random fragments, some of which are deliberately invalid UTF-8.
    fragments = [
        fragment.encode()
        for fragment in [*"  aZ@[`{7\t\n\0\xa0éİ\u212a😀", " The ", " Boxes "]
    ]
    fragments += [b"\xff", b"\xc3", b"\xe2\x82"]
    rng = random.Random(0)
    raw_texts = [b"".join(rng.choices(fragments, k=size % 60)) for size in range(600)]
    messages_df = make_df(
        spark, "msg_id bigint, raw binary", enumerate([*raw_texts, None])
    )
    text_col = col("raw").cast("string")
    lexicon = read_lexicon(spark, wordnet_dir)
    token_rows = collect_rows(
        messages_df.filter(text_col != "").select("msg_id", tokenize(text_col))
    )
    expected = [
        (
            msg_id,
            ["box" if word == "boxes" else word for word in words if word != "the"],
        )
        for msg_id, words in token_rows
    ]
    prepared_df = prepare_tokens(messages_df.withColumn("message", text_col), lexicon)
    assert_rows(prepared_df, expected)
    repartitioned_df = messages_df.repartition(2).withColumn("message", text_col)
    assert "regexp_replace" not in get_executed_plan(
        prepare_tokens(repartitioned_df, lexicon)
    )


def test_lexicon_drops_null_tokens(spark, wordnet_dir):
    rows = enumerate([None, [], ["geese", None, "the", "geese"], [None]])
    tokens_df = make_df(spark, "msg_id bigint, words array<string>", rows)
    lemmatized_df = read_lexicon(spark, wordnet_dir).apply(tokens_df)
    assert_rows(lemmatized_df, enumerate([[], [], ["goose", "goose"], []]))


def test_tokenization_and_term_weighting_do_not_shuffle(spark, wordnet_dir):
    lexicon = read_lexicon(spark, wordnet_dir)
    messages_df = make_messages_df(spark, LEMMAS)
    assert "Exchange" not in get_executed_plan(prepare_tokens(messages_df, lexicon))
    assert "Exchange" not in get_executed_plan(
        terms.message_keywords(build_corpus(messages_df, lexicon))
    )


@pytest.mark.parametrize(("own_size", "tasks"), [(None, 2), ("4m", 3)])
def test_large_file_is_tokenized_in_small_partitions(spark, tmp_path, own_size, tasks):
    input_dir = write_files(tmp_path, {"mail.txt": ("word" * 250 + "\n") * 10_000})
    messages_df = spark.read.text(input_dir).selectExpr(
        "0 AS msg_id", "value AS message"
    )
    overrides = {"spark.sql.files.maxPartitionBytes": own_size} if own_size else {}
    with temporary_settings(
        spark, {"spark.sql.files.minPartitionNum": "1", **overrides}
    ):
        corpus = build_corpus(messages_df, Lexicon.build(spark))
        assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) == own_size
    assert (len(corpus.messages.inputFiles()), corpus.entries) == (tasks, 10_000)


def test_tf_idf_weights_match_hand_computed_values(spark):
    messages_df = make_messages_df(
        spark, ["budget budget vote", "budget travel", "vote budget", " "]
    )
    corpus = build_corpus(messages_df, Lexicon.build(spark))
    assert corpus.vocabulary.terms == ("budget", "vote", "travel")
    assert corpus.vocabulary.idf == pytest.approx(
        (0.223144, 0.510826, 0.916291), abs=1e-6
    )
    first_message_df = corpus.messages.filter("msg_id = 0").selectExpr("inline(terms)")
    assert_rows(
        first_message_df,
        [(0, "budget", 2, 2 * math.log(5 / 4)), (1, "vote", 1, math.log(5 / 3))],
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_vocabulary_cutoff_breaks_ties_alphabetically(spark, partitions):
    tokens_df = make_df(spark, "words array<string>", [([word],) for word in "edcbae"])
    vocabulary_df = build_vocabulary(
        term_statistics(tokens_df.repartition(partitions)), size=3
    )
    assert_rows(vocabulary_df.select("term_id", "term"), enumerate("eab"))


def test_term_in_every_message_has_zero_weight(spark):
    corpus = build_corpus(
        make_messages_df(spark, ["always", "always rare"]), Lexicon.build(spark)
    )
    assert_rows(terms.message_keywords(corpus).drop("weight"), [(1, 1, "rare")])
    assert_rows(terms.term_top_messages(corpus), [("rare", 1, 1, 1.0)])


def test_corpus_without_tokens_has_no_terms_or_cooccurrences(spark):
    corpus = build_corpus(make_messages_df(spark, ["the", "12"]), Lexicon.build(spark))
    assert_rows(corpus.messages.select("msg_id", "terms"), [(0, []), (1, [])])
    assert terms.term_cooccurrence(corpus).count() == 0


def test_term_overlaps_aggregate_across_matrix_bands_batches_and_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(terms, "_MATRIX_CELLS", 40)
    rng = random.Random(17)
    documents = [
        rng.choices([letter * 3 for letter in "abcdefghij"], k=3) for _ in range(60)
    ]
    corpus = build_corpus(
        make_messages_df(spark, map(" ".join, documents)), Lexicon.build(spark)
    )
    postings = [
        {msg_id for msg_id, doc in enumerate(documents) if term in doc}
        for term in corpus.vocabulary.terms
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.permutations(enumerate(postings), 2)
        if a & b
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        assert_rows(terms.term_overlaps(corpus), expected)


def test_frequent_tokens_meet_error_bounds_when_cardinality_exceeds_counters(spark):
    counts = Counter({f"rare{n}": 1 for n in range(300_000)})
    counts.update({f"common{n}": 10 * n for n in range(1, 100)})
    words = list(counts.elements())
    random.Random(19).shuffle(words)
    rows = [(words[start : start + 100],) for start in range(0, len(words), 100)]
    tokens_df = make_df(spark, "words array<string>", rows)
    estimates = dict(collect_rows(terms.frequent_tokens(tokens_df)))
    total = len(words)
    assert {
        word for word, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    assert all(
        counts[word] >= 0.0005 * total >= abs(n - counts[word])
        for word, n in estimates.items()
    )
    assert terms.frequent_tokens(tokens_df.filter("size(words) = 0")).count() == 0


def test_extra_stop_words_are_replaced_by_next_most_frequent_terms(spark):
    messages_df = make_df(
        spark, "message string", [("the ant ant ant bee bee cat dog",), (None,)]
    )
    extra_stop_words_df = make_df(
        spark, "word string", [("ANT",), ("ant",), (" bee",), (None,)]
    )
    assert_rows(
        compare_stop_word_vocabularies(
            messages_df, Lexicon.build(spark), extra_stop_words_df, size=2
        ),
        [
            ("ant", 3, 0, None, "stopped"),
            ("bee", 2, 1, 0, "kept"),
            ("cat", 1, None, 1, "entered"),
        ],
    )


def test_search_pushes_term_filter_down_to_postings(spark, tmp_path, either_plan):
    index = SearchIndex(str(tmp_path), Lexicon.build(spark))
    texts = ["ant bee", "bee cat", "the", "bee cat", None]
    index.write(make_df(spark, "msg_id bigint, message string", enumerate(texts)))
    results_df = index.search(
        make_df(spark, "search_text string", zip(["Ant-bee", "the", None] * 2)), n=2
    )
    assert_rows(results_df.drop("score"), [("Ant-bee", 1, 0, 2), ("Ant-bee", 2, 1, 1)])
    assert "PushedFilters: [In(term" in get_executed_plan(results_df)
