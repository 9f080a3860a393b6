"""Score the likelihood of each document under language models trained on the corpus itself."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailscope.llm.context_mixing import TABLE_SLOTS, ContextMixingModel
from mailscope.llm.folds import Holdout
from mailscope.llm.tables import select_id_and_text
from mailscope.llm.unigrams import UnigramModel
from mailscope.session import temporary_settings

# Workers hold both models in memory alongside the texts, so use smaller Arrow batches than usual.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def score_texts(
    documents: DataFrame, holdout: Holdout, table_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Train on the documents outside the holdout set, then score every document.

    Returns ``doc_id`` and ``held_out``; ``n_tokens``, ``n_known``, ``train_tokens`` and
    ``base_score`` from a ``UnigramModel``; and ``score`` (the text's log10 probability) and
    ``bits_per_byte`` from a ``ContextMixingModel``. An empty text is scored on its end-of-text
    marker alone. Training rows are not deduplicated. ``table_slots`` limits the broadcast size
    and does not affect scores.

    A null text is treated as empty. The output has one row per input row, including duplicates, so
    empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    texts_df = select_id_and_text(documents)
    train_df = texts_df.filter(~holdout.contains()).select("text")
    with temporary_settings(documents.sparkSession, _SMALL_BATCH_CONF):
        model = ContextMixingModel.fit(train_df, table_slots)
        lookups_df = texts_df.select("*", holdout.contains(), model.look_up("text"))
        scored_df = model.code_lengths(UnigramModel.fit(train_df).score(lookups_df))
    bits = col("bits")
    return scored_df.withColumns(
        {"score": -bits * math.log10(2), "bits_per_byte": bits / col("n_bytes")}
    ).drop("bits", "n_bytes")
