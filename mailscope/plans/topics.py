"""Topic modeling and clustering reports on the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from mailscope.operators import clustering
from mailscope.operators.topics import (
    TopicModel,
    compare_topic_counts,
    fit_topics,
    explode_topic_terms,
)
from mailscope.plans.ranks import correspondent_ranks
from mailscope.plans.terms import read_corpus
from mailscope.scratch import new_scratch_path
from mailscope.sources.tables import write_table


def _fit_and_score_topics(
    spark: SparkSession, tables_dir: str, *keep: str
) -> tuple[TopicModel, DataFrame]:
    corpus = read_corpus(spark, tables_dir, *keep)
    model = fit_topics(corpus)
    topic_shares = model.with_shares(corpus.messages.filter("has_weight"))
    return model, topic_shares.select("msg_id", *keep, "topic_shares")


def topic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit 20 topics and return one row each with the IDs, words and weights of its top 10 terms."""
    return fit_topics(read_corpus(spark, tables_dir)).describe()


def topics_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit 20 topics on raw term counts, for comparison with those fitted on TF-IDF weights."""
    return explode_topic_terms(
        fit_topics(read_corpus(spark, tables_dir), features="counts").describe()
    )


def choose_topic_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare models with 5, 10, 20 and 40 topics by topic coherence."""
    return compare_topic_counts(read_corpus(spark, tables_dir))


def message_topic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the topic distribution and dominant topic of each message with nonzero TF-IDF."""
    model, topic_shares = _fit_and_score_topics(spark, tables_dir)
    return model.with_top_topic(topic_shares).drop("top_share")


def topic_trends(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean share of each topic per month.

    Per-message topic distributions are written to ``message_shares``, by default in the shared
    scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "topic-trends")
    model, topic_shares = _fit_and_score_topics(spark, tables_dir, "sent_month")
    monthly_shares = model.mean_shares(
        write_table(topic_shares, f"{output_dir}/message_shares"), by="sent_month"
    )
    exploded_shares = posexplode("topic_shares").alias("topic", "mean_share")
    trends = monthly_shares.select("sent_month", "messages", exploded_shares)
    top_terms = model.top_terms(col("topic")).alias("top_terms")
    return trends.select("sent_month", "topic", "messages", "mean_share", top_terms)


def sender_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each sender's dominant topic and PageRank, to identify the top senders per topic."""
    model, topic_shares = _fit_and_score_topics(spark, tables_dir, "sender")
    sender_shares = model.mean_shares(
        topic_shares.filter(col("sender").isNotNull()), by="sender"
    )
    ranks = correspondent_ranks(spark, tables_dir)
    return (
        model.with_top_topic(sender_shares.withColumnRenamed("sender", "email"))
        .join(ranks, "email", "left")
        .select("email", "messages", "pagerank", "top_topic", "top_share", "top_terms")
    )


def cluster_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group messages into 20 clusters by content similarity."""
    return clustering.cluster_messages(read_corpus(spark, tables_dir))
