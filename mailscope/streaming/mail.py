"""Streaming jobs that parse and score raw message files with the schema ``EML_FILE_SCHEMA``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions.arrays import array_sum
from mailscope.operators.messages import parse_messages
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.operators.topics import TopicModel
from mailscope.streaming.batches import append_batches, append_rows

SCORES_SCHEMA = "file_id bigint, known_tokens bigint, top_topic int, top_share double, top_terms array<string>"


def parse_arriving_mail(
    deliveries: DataFrame, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append parsed messages to a Parquet table, deduplicated by ``file_id`` with no time limit."""
    return append_rows(_parse_unique_messages(deliveries), table_dir, interval)


def _parse_unique_messages(deliveries: DataFrame) -> DataFrame:
    files_df = deliveries.select("file_id", "raw_bytes")
    # Parse first to keep attachments out of the shuffle. The state store holds only the IDs.
    # Drop nearby duplicates early, or the stream would shuffle every copy of a file to one task.
    return parse_messages(files_df, thin_by="file_id").dropDuplicates(["file_id"])


def score_mail_stream(
    deliveries: DataFrame,
    model_dir: str,
    lexicon: Lexicon,
    table_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each ``file_id`` with a saved topic model and append the result to a Parquet table.

    The model's vocabulary and IDF weights stay fixed. Each row has ``known_tokens``, the number
    of in-vocabulary tokens, plus ``top_topic``, ``top_share`` and ``top_terms``, which are null
    for messages whose term weights are all zero.
    """
    model = TopicModel.load(deliveries.sparkSession, model_dir)
    known_tokens = (
        array_sum(unwrap_udt("counts")["values"]).cast("bigint").alias("known_tokens")
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        tokens_df = prepare_tokens(batch_df, lexicon, keep=["file_id"])
        scored_df = model.with_top_topic(
            model.with_shares(model.vocabulary.weigh(tokens_df))
        )
        return scored_df.select(
            "file_id", known_tokens, "top_topic", "top_share", "top_terms"
        )

    messages_df = _parse_unique_messages(deliveries).select("file_id", "message")
    return append_batches(messages_df, score_batch, table_dir, interval)


def read_topic_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the output of :func:`score_mail_stream`, with only the ``SCORES_SCHEMA`` columns."""
    return spark.read.schema(SCORES_SCHEMA).parquet(table_dir).drop("batch_no")
