"""A smoothed unigram model with exact counts and no limit on vocabulary size.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. The most
frequent tokens are looked up in a broadcast table; only rare tokens need a shuffle join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from mailscope.llm.batches import map_texts, make_text_udf, to_utf8_bytes
from mailscope.llm.segments import reduce_segments
from mailscope.llm.tables import store
from mailscope.llm.words import LOWERCASE_TABLE, TokenizedTexts, split_words
from mailscope.session import PlanThreshold

# Maximum number of frequent tokens to broadcast. Tokens over ``_COMMON_TOKEN_BYTES`` are excluded.
COMMON_TOKENS = PlanThreshold("spark.mailscope.commonTokens", 300_000)
# Larger chunks contain more repeated tokens and n-grams, which are looked up only once per chunk.
LARGE_CHUNK_BYTES = 4 << 20

_COMMON_TOKEN_BYTES = 48
_SMOOTHING = 0.5
# This byte never occurs in valid UTF-8, so it cannot collide with a real token.
_END_TOKEN = b"\xff"
_LOOKUP_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, gain: double, rare: array<binary>>"
)


def tokenize_texts(texts: list[bytes]) -> TokenizedTexts:
    """Tokenize each text and append the end-of-text token."""
    return split_words([text + b" " + _END_TOKEN for text in texts], LOWERCASE_TABLE)


@dataclass(frozen=True)
class UnigramModel:
    """Per-token ``counts``, with the ``total`` and ``distinct`` number of training tokens."""

    counts: DataFrame
    total: int
    distinct: int
    common: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame) -> UnigramModel:
        """Fit the model by counting the tokens in the ``text`` column."""
        spark = texts.sparkSession
        counts = map_texts(
            texts, _count_tokens, "token binary, count bigint", LARGE_CHUNK_BYTES
        )
        counts = store(
            counts.groupBy("token").agg(F.sum("count").alias("count")), "unigrams"
        )

        log2_bucket = length(F.bin("count"))
        histogram = (
            counts.groupBy(log2_bucket).agg(count("*"), F.sum("count")).collect()
        )
        total, distinct, common_buckets = 0, 0, []
        for bucket, num_tokens, occurrences in sorted(histogram, reverse=True):
            total = total + occurrences
            distinct = distinct + num_tokens
            if distinct <= COMMON_TOKENS.get(spark):
                common_buckets.append(bucket)
        is_short = length("token") <= _COMMON_TOKEN_BYTES
        common = (
            counts.filter(log2_bucket.isin(common_buckets) & is_short)
            .toArrow()
            .combine_chunks()
        )
        return cls(counts, total, distinct, spark.sparkContext.broadcast(common))

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

        The score is the sum of log10((count + 0.5) / (N + 0.5 * (V + 1))) over all tokens, where N
        is the number of training tokens and V is the vocabulary size.
        """
        lookup_udf = make_text_udf(
            partial(_look_up_common_tokens, self.common),
            _LOOKUP_SCHEMA,
            LARGE_CHUNK_BYTES,
        )
        passthrough = struct(*(name for name in rows.columns if name != "text")).alias(
            "row"
        )
        common_scores = rows.select(
            passthrough, lookup_udf("text").alias("own")
        ).select("row", "own.*", monotonically_increasing_id().alias("row_no"))
        common_scores = store(common_scores, "scores")
        rare_scores = (
            common_scores.select("row_no", explode("rare").alias("token"))
            .join(self.counts.hint("shuffle_hash"), "token")
            .groupBy("row_no")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_gain"),
            )
        )
        oov_log_prob = math.log10(
            _SMOOTHING / (self.total + _SMOOTHING * (self.distinct + 1))
        )
        gain = col("gain") + zeroifnull("rare_gain")
        return common_scores.join(rare_scores, "row_no", "left").select(
            "row.*",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            lit(self.total).cast("long").alias("train_tokens"),
            (col("n_tokens") * oov_log_prob + gain).alias("base_score"),
        )


def _to_arrow_array(tokens: TokenizedTexts) -> pa.Array:
    """Return a zero-copy Arrow array of the tokens, each including its trailing space."""
    buffers = [None, pa.py_buffer(tokens.bounds), pa.py_buffer(tokens.data)]
    return pa.Array.from_buffers(pa.large_binary(), len(tokens.bounds) - 1, buffers)


def _count_tokens(chunk: pa.RecordBatch) -> tuple:
    counts = pc.value_counts(
        _to_arrow_array(tokenize_texts(to_utf8_bytes(chunk["text"])))
    )
    return counts.field("values").cast(pa.binary()), counts.field("counts")


def _look_up_common_tokens(common: Broadcast, texts: list[bytes]) -> pa.Array:
    """Score each text against the broadcast table and collect the tokens missing from it.

    ``gain`` is the log-probability gain of the common tokens over out-of-vocabulary tokens.
    """
    tokens = tokenize_texts(texts)
    token_array = _to_arrow_array(tokens)
    vocab_indices = pc.index_in(
        token_array, common.value["token"].cast(pa.large_binary())
    )
    counts = common.value["count"].take(vocab_indices).fill_null(0).to_numpy()
    rare_indices = np.flatnonzero(counts == 0)
    rare_offsets = np.searchsorted(rare_indices, tokens.offsets)
    columns = (
        tokens.counts,
        tokens.counts - np.diff(rare_offsets),
        reduce_segments(np.add, np.log10(1 + counts / _SMOOTHING), tokens.offsets),
        pa.ListArray.from_arrays(
            rare_offsets, token_array.take(rare_indices).cast(pa.binary())
        ),
    )
    return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "gain", "rare"])
