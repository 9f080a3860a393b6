"""Vocabulary selection and vectorisation of messages into term counts and TF-IDF weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    exists,
    explode,
    first,
    inline_outer,
    isnull,
    lit,
    log,
    lower,
    posexplode,
    row_number,
    struct,
    unwrap_udt,
    when,
    zip_with,
)

from mailscope.arguments import validate_int_at_least
from mailscope.functions.arrays import prevent_inlining, constant_array
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.scratch import stage_as_parquet
from mailscope.session import short_splits

VOCABULARY_SIZE = 1_000
# The vocabulary is sent to every task, so its size is capped. This is Spark ML's default size.
MAX_VOCABULARY_SIZE = 1 << 18


def term_statistics(tokens: DataFrame) -> DataFrame:
    """Compute the ``term_count`` and document frequency (``doc_freq``) of each ``term`` in ``words``.

    An extra row with a null term holds the total message count in ``doc_freq``. The statistics
    are additive: summing those of two corpora gives those of their union.
    """
    distinct_terms = concat(array(lit(None).cast("string")), array_distinct("words"))
    return (
        tokens.select(posexplode(array("words", distinct_terms)).alias("list", "terms"))
        .select("list", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            count_if(col("list") == 0).alias("term_count"),
            count_if(col("list") == 1).alias("doc_freq"),
        )
    )


def build_vocabulary(statistics: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Select the ``size`` most frequent terms from :func:`term_statistics` and index them from 0.

    Ties are broken lexicographically, so the result does not depend on partitioning. Returns
    ``term_id``, ``term``, ``term_count``, ``doc_freq`` and ``idf``, which is
    ``ln((N + 1) / (doc_freq + 1))`` for ``N`` messages.
    """
    validate_int_at_least("size", size, minimum=1)
    if size > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"a vocabulary holds at most {MAX_VOCABULARY_SIZE} terms, not {size}"
        )
    sort_keys = [col("term").isNotNull(), desc("term_count"), "term"]
    rank_window = Window.orderBy(*sort_keys)
    message_count = first("doc_freq").over(rank_window)
    return (
        statistics.orderBy(*sort_keys)
        .limit(size + 1)
        .select(
            (row_number().over(rank_window) - 2).alias("term_id"),
            "term",
            "term_count",
            "doc_freq",
            log((message_count + 1) / (col("doc_freq") + 1)).alias("idf"),
        )
        .filter(col("term").isNotNull())
    )


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms and their inverse document frequencies, both indexed by term id."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> Vocabulary:
        """Create a vocabulary from the collected rows of :func:`build_vocabulary`."""
        rows = sorted(rows, key=lambda row: row["term_id"])
        return cls(
            tuple(row["term"] for row in rows), tuple(row["idf"] for row in rows)
        )

    def term(self, term_id: Column) -> Column:
        """Look up a term by its id."""
        return constant_array(self.terms, "string")[term_id]

    def weigh(self, tokens: DataFrame) -> DataFrame:
        """Replace the ``words`` of each row with term counts and TF-IDF weights, without a shuffle.

        Adds the sparse vectors ``counts`` and ``weights`` for Spark ML, and the same values as
        ``terms``: an array of ``term_id, term, tf, weight`` structs sorted by term id. A weight
        is the count times the IDF, not normalised, and ``has_weight`` is true if any weight is
        positive. Spark prunes the columns that are not used.
        """
        # Spark ML rejects an empty vocabulary; "" is a safe placeholder, as no token is empty.
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.terms) or [""], "words", "counts"
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [0.0]),
            inputCol="counts",
            outputCol="weights",
        )
        vectorized = vectorizer.transform(tokens).drop("words")
        vectorized = vectorized.withColumn("counts", prevent_inlining(col("counts")))

        idf = constant_array(self.idf, "double")
        sparse_counts = unwrap_udt("counts")
        terms = zip_with(
            sparse_counts["indices"],
            sparse_counts["values"],
            lambda term_id, count: struct(
                term_id.alias("term_id"),
                self.term(term_id).alias("term"),
                count.cast("bigint").alias("tf"),
                (count * idf[term_id]).alias("weight"),
            ),
        )
        has_weight = exists(sparse_counts["indices"], lambda term_id: idf[term_id] > 0)
        return idf_scaler.transform(vectorized).withColumns(
            {"terms": terms, "has_weight": has_weight}
        )


def explode_term_weights(vectorized: DataFrame, *columns: str) -> DataFrame:
    """Return one row per message and term, with ``columns`` and ``term_id, term, tf, weight``."""
    # With plain ``inline``, Spark adds a non-empty filter that evaluates each array two more times.
    return vectorized.select(*columns, inline_outer("terms")).filter(
        col("term_id").isNotNull()
    )


@dataclass(frozen=True)
class Corpus:
    """Vectorised messages and their vocabulary.

    Attributes:
        vocabulary: the terms selected from the messages.
        messages: the output of :meth:`Vocabulary.weigh`.
        key: the column that identifies a message.
        entries: the number of distinct (message, vocabulary term) pairs.
    """

    vocabulary: Vocabulary
    messages: DataFrame
    key: str
    entries: int


def build_corpus(
    messages: DataFrame,
    lexicon: Lexicon,
    key: str = "msg_id",
    keep: Sequence[str] = (),
    size: int = VOCABULARY_SIZE,
) -> Corpus:
    """Tokenise the messages once, build their vocabulary and compute TF-IDF weights.

    The key and the columns in ``keep`` are passed through to avoid a later join.
    """
    with short_splits(messages.sparkSession):
        tokens = stage_as_parquet(
            prepare_tokens(messages, lexicon, [key, *keep]), "tokens"
        )
    return build_corpus_from_tokens(tokens, key, size)


def build_corpus_from_tokens(
    tokens: DataFrame, key: str, size: int = VOCABULARY_SIZE
) -> Corpus:
    """Build a corpus from messages whose ``words`` are already materialised."""
    term_rows = build_vocabulary(term_statistics(tokens), size).collect()
    vocabulary = Vocabulary.from_rows(term_rows)
    return Corpus(
        vocabulary,
        vocabulary.weigh(tokens),
        key,
        sum(row["doc_freq"] for row in term_rows),
    )


def compare_stop_word_vocabularies(
    messages: DataFrame,
    lexicon: Lexicon,
    extra_stop_words: DataFrame,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Compare the vocabulary before and after adding stop words to a lexicon without lemmas.

    Returns each ``term`` in either vocabulary with its ``term_count``, its ``default_id`` and
    ``extended_id``, and the ``effect``: ``stopped``, ``entered`` or ``kept``. Removing a ``word``
    in ``extra_stop_words`` changes no other count, so the messages are read only once.
    """
    counts = stage_as_parquet(
        term_statistics(prepare_tokens(messages, lexicon, keep=())), "counts"
    )
    filtered_counts = counts.join(
        extra_stop_words.select(lower("word").alias("term")), "term", "left_anti"
    )
    default_vocab, extended_vocab = (
        build_vocabulary(statistics, size).select(
            "term", "term_count", col("term_id").alias(id_col)
        )
        for statistics, id_col in (
            (counts, "default_id"),
            (filtered_counts, "extended_id"),
        )
    )
    effect = when(isnull("extended_id"), "stopped").when(
        isnull("default_id"), "entered"
    )
    joined = default_vocab.join(extended_vocab, ["term", "term_count"], "full")
    return joined.withColumn("effect", effect.otherwise("kept"))
