"""Fit topic models to content files or raw messages and write each topic's top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailscope.arguments import validate_int_at_least
from mailscope.functions.arrays import prevent_inlining
from mailscope.functions.words import tokenize
from mailscope.jobs.imports import import_files
from mailscope.operators.messages import has_text, parse_messages
from mailscope.operators.tokens import Lexicon
from mailscope.operators.topics import (
    TOPIC_COUNT,
    TopicModel,
    fit_topics,
    explode_topic_terms,
)
from mailscope.operators.vocabulary import build_corpus, build_corpus_from_tokens
from mailscope.session import short_splits
from mailscope.sources import delimited
from mailscope.sources.eml import read_eml


def discover_topics(
    spark: SparkSession,
    content_path: str,
    output_dir: str,
    topic_count: int = TOPIC_COUNT,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Fit a topic model to ``|Message`` files and write the topics to ``topics``.

    Without a lexicon, the default stop words apply and words are not lemmatized. Returns each
    topic's top ten terms by weight: ``topic``, ``place``, ``term_id``, ``term`` and ``weight``.
    """
    validate_int_at_least("topic_count", topic_count, minimum=2)
    lexicon = lexicon or Lexicon.build(spark)

    def tokenize_records(records_df: DataFrame) -> DataFrame:
        filtered_df = records_df.filter(has_text() | col("problem").isNotNull())
        return lexicon.apply(
            filtered_df.withColumn("words", tokenize(col("message"))).drop("message")
        )

    with short_splits(spark):
        tokens_df = import_files(
            spark,
            content_path,
            delimited.CONTENT_FORMAT,
            output_dir,
            prepare=tokenize_records,
        )
    model = fit_topics(build_corpus_from_tokens(tokens_df, "row_index"), topic_count)
    return write_topics(model, f"{output_dir}/topics")


def archive_to_topics(
    spark: SparkSession,
    eml_path: str,
    output_dir: str,
    topic_count: int = TOPIC_COUNT,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Fit a topic model to a directory of message files without writing the message table first."""
    validate_int_at_least("topic_count", topic_count, minimum=2)
    parsed_df = parse_messages(read_eml(spark, eml_path))
    messages_df = parsed_df.select(
        "path", prevent_inlining(parsed_df["message"]).alias("message")
    )
    model = fit_message_topics(messages_df, "path", topic_count, lexicon)
    return write_topics(model, f"{output_dir}/topics")


def fit_message_topics(
    messages_df: DataFrame,
    key_col: str,
    topic_count: int = TOPIC_COUNT,
    lexicon: Lexicon | None = None,
) -> TopicModel:
    """Tokenize and vectorize each ``message``, keyed by ``key_col``, and fit a topic model."""
    lexicon = lexicon or Lexicon.build(messages_df.sparkSession)
    return fit_topics(build_corpus(messages_df, lexicon, key_col), topic_count)


def write_topics(model: TopicModel, output_path: str) -> DataFrame:
    """Write each topic's terms and weights as a JSON record and return one row per ranked term."""
    topics_df = model.describe()
    topics_df.coalesce(1).write.json(output_path)
    return explode_topic_terms(topics_df)
