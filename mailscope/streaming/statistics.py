"""Streaming jobs that maintain daily volume and term counts from the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions.addresses import sender
from mailscope.functions.dates import parse_date_header, to_utc_date
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.operators.vocabulary import term_statistics
from mailscope.scratch import checkpoint
from mailscope.sources.stored import VersionedTable
from mailscope.streaming.batches import start_foreach_batch


def _counts_table(
    table_dir: str, key_col: str, key_type: str, *count_cols: str
) -> VersionedTable:
    schema = ", ".join(
        [f"{key_col} {key_type}", *(f"{name} bigint" for name in count_cols)]
    )
    return VersionedTable(
        table_dir,
        schema,
        lambda df: df.groupBy(key_col).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        ),
    )


def daily_volume_table(output_dir: str) -> VersionedTable:
    """Return the table of ``messages`` and distinct ``senders`` counts per UTC ``sent_day``.

    Undated messages are counted under a null ``sent_day``.
    """
    return _counts_table(
        f"{output_dir}/days", "sent_day", "date", "messages", "senders"
    )


def count_days(
    messages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact counts in :func:`daily_volume_table`, updating past days for late data.

    A second table stores one row per (day, sender) pair, so a high-volume day does not accumulate
    large state under a single key.
    """
    volume_table = daily_volume_table(output_dir)
    senders_table = VersionedTable(
        f"{output_dir}/senders",
        "sent_day date, sender string",
        lambda df: df.distinct(),
    )

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = checkpoint(
            batch_df.groupBy("sent_day", "sender").agg(count("*").alias("messages"))
        )
        flagged_df = checkpoint(
            _flag_new_senders(
                counts_df, senders_table.read_uncombined(batch_df.sparkSession)
            )
        )
        # Commit the volume before the senders, or a replayed batch would find no new senders.
        volume_table.merge(
            flagged_df.select(
                "sent_day", "messages", col("is_new").cast("bigint").alias("senders")
            ),
            batch_id,
        )
        senders_table.merge(
            flagged_df.filter("is_new").select("sent_day", "sender"), batch_id
        )

    send_events_df = messages.select(
        to_utc_date(parse_date_header(col("date_header"))).alias("sent_day"),
        sender(col("from_addrs")).alias("sender"),
    )
    return start_foreach_batch(
        send_events_df, update_daily_counts, output_dir, interval
    )


def _flag_new_senders(counts_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag for senders not previously seen on that day.

    The history is filtered to the days in ``counts_df`` before it is shuffled.
    """
    same_day = col("sent_day").eqNullSafe(col("known_day"))
    # Safe to broadcast: the size is bounded by the number of calendar days.
    days_df = broadcast(counts_df.select("sent_day").distinct())
    known_df = history_df.toDF("known_day", "known_sender").join(
        days_df, same_day, "left_semi"
    )
    joined_df = counts_df.join(
        known_df, same_day & (col("sender") == col("known_sender")), "left"
    )
    is_new = col("sender").isNotNull() & col("known_sender").isNull()
    return joined_df.select(*counts_df.columns, is_new.alias("is_new"))


def term_totals_table(table_dir: str) -> VersionedTable:
    """Return the cumulative ``term_statistics`` table. ``build_vocabulary`` picks its top terms."""
    return _counts_table(table_dir, "term", "string", "term_count", "doc_freq")


def count_terms(
    messages: DataFrame, lexicon: Lexicon, table_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`term_totals_table` from a stream of the message table.

    Rare terms are retained, so a term that later becomes frequent still has an exact count.
    """
    table = term_totals_table(table_dir)

    def update_term_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            term_statistics(prepare_tokens(batch_df, lexicon, keep=())), batch_id
        )

    return start_foreach_batch(
        messages.select("message"), update_term_counts, table_dir, interval
    )
