"""Reports on the tokens and terms in the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, unwrap_udt

from mailscope.functions.addresses import sender
from mailscope.operators import terms, vocabulary
from mailscope.operators.graph.ranking import top_ranks
from mailscope.operators.messages import with_sent_time
from mailscope.operators.search import SearchIndex
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.plans.ranks import correspondent_ranks
from mailscope.scratch import new_scratch_path
from mailscope.sources.tables import read_table_balanced, read_table
from mailscope.sources.words import read_lexicon


def read_corpus(spark: SparkSession, tables_dir: str, *keep: str) -> vocabulary.Corpus:
    """Build a TF-IDF weighted corpus from the message table.

    ``keep`` lists extra columns to retain: ``sent_month``, ``sender`` or any message column.
    """
    messages = with_sent_time(read_table_balanced(spark, tables_dir, "mail_messages"))
    messages = messages.withColumn("sender", sender(col("from_addrs")))
    return vocabulary.build_corpus(messages, read_lexicon(spark, tables_dir), keep=keep)


def _load_lemmatized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table_balanced(spark, tables_dir, "mail_messages")
    return prepare_tokens(messages, read_lexicon(spark, tables_dir))


def _load_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary.build_vocabulary(
        vocabulary.term_statistics(_load_lemmatized_tokens(spark, tables_dir))
    )


def message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize each non-empty message into lowercase ``words``, removing stop words."""
    lexicon = Lexicon.build(spark, read_table(spark, tables_dir, "stop_words"))
    return prepare_tokens(
        read_table_balanced(spark, tables_dir, "mail_messages"), lexicon
    )


def lemmatized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the tokens of :func:`message_tokens`, each reduced to its noun lemma."""
    return _load_lemmatized_tokens(spark, tables_dir).withColumnRenamed(
        "words", "lemmas"
    )


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 1,000 most frequent lemmas, with term IDs in descending order of frequency."""
    return _load_vocabulary(spark, tables_dir).select("term_id", "term", "term_count")


def term_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the document frequency and inverse document frequency of each vocabulary term."""
    return _load_vocabulary(spark, tables_dir).select(
        "term_id", "term", "doc_freq", "idf"
    )


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each non-empty message as a sparse vector of ascending ``term_ids`` and ``counts``."""
    sparse_vector = unwrap_udt("counts")
    return read_corpus(spark, tables_dir).messages.select(
        "msg_id",
        sparse_vector["indices"].alias("term_ids"),
        sparse_vector["values"].cast("array<bigint>").alias("counts"),
    )


def tf_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the term frequency and TF-IDF weight of each vocabulary term in each message."""
    return vocabulary.explode_term_weights(
        read_corpus(spark, tables_dir).messages, "msg_id"
    )


def message_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five terms of each message by TF-IDF weight."""
    return terms.message_keywords(read_corpus(spark, tables_dir))


def term_top_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten messages for each vocabulary term by L2-normalized TF-IDF weight."""
    return terms.term_top_messages(read_corpus(spark, tables_dir))


def term_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten co-occurring terms for each vocabulary term by Jaccard similarity."""
    return terms.term_cooccurrence(read_corpus(spark, tables_dir))


def monthly_distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most overrepresented terms of each month relative to the whole corpus."""
    return terms.distinctive_terms(
        read_corpus(spark, tables_dir, "sent_month"), by="sent_month"
    )


def central_sender_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF sent by each of the top 100 addresses by PageRank."""
    top_addresses = top_ranks(correspondent_ranks(spark, tables_dir)).drop("place")
    tfidf_df = read_corpus(spark, tables_dir, "sender").messages.withColumnRenamed(
        "sender", "email"
    )
    return terms.top_terms_by_weight(
        tfidf_df.join(broadcast(top_addresses), "email"), by=top_addresses.columns
    )


def approx_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stop word candidates: words that account for roughly 0.1% or more of all tokens."""
    return terms.frequent_tokens(message_tokens(spark, tables_dir))


def search_archive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all messages and return the top ten matches for each compound noun in the lexicon.

    By default, the index is written to the shared scratch directory.
    """
    index = SearchIndex(
        output_dir or new_scratch_path(spark, "index"), read_lexicon(spark, tables_dir)
    )
    index.write(read_table_balanced(spark, tables_dir, "mail_messages"))
    compound_nouns = read_table(spark, tables_dir, "noun_lemmas").filter(
        col("lemma").rlike("[_-]")
    )
    return index.search(compound_nouns.toDF("search_text"))
