"""Term statistics for a corpus: keywords, co-occurrence and frequent tokens."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode_outer,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unwrap_udt,
)

from mailscope.arguments import validate_int_at_least, validate_fraction
from mailscope.functions.arrays import prevent_inlining, l2_norm
from mailscope.operators.tables import TIE_DECIMALS, desc_rounded, top_n_rows
from mailscope.operators.vocabulary import Corpus, explode_term_weights
from mailscope.scratch import stage_as_parquet

# Maximum number of cells in any matrix that a task holds while counting co-occurrences.
_MATRIX_CELLS = 1 << 22
# Per-task sketches are merged in this many groups, so that no single task has to read them all.
_SKETCH_GROUPS = 256


def message_keywords(corpus: Corpus, n: int = 5) -> DataFrame:
    """Return each message's top ``n`` terms by weight, with their ``place``, without a shuffle."""
    validate_int_at_least("n", n, minimum=1)
    sortable_terms = transform(
        F.filter("terms", lambda term: term["weight"] > 0),
        lambda term: struct(
            (-F.round(term["weight"], TIE_DECIMALS)).alias("order"),
            term["term"].alias("term"),
            term["weight"].alias("weight"),
        ),
    )
    top = posexplode(F.slice(sort_array(sortable_terms), 1, n)).alias(
        "position", "keyword"
    )
    return corpus.messages.select(corpus.key, top).select(
        corpus.key,
        (col("position") + 1).alias("place"),
        "keyword.term",
        "keyword.weight",
    )


def term_top_messages(corpus: Corpus, n: int = 10) -> DataFrame:
    """Return the top ``n`` messages for each term, ranked by the term's L2-normalised weight."""
    key = corpus.key
    scored = (
        corpus.messages.select(key, prevent_inlining(col("terms")).alias("terms"))
        .withColumn("length", l2_norm(col("terms.weight")))
        .select(key, "length", inline("terms"))
        .filter(col("weight") > 0)
        .select(key, "term_id", (col("weight") / col("length")).alias("score"))
    )
    top = top_n_rows(scored, n, [desc_rounded("score"), key], within=["term_id"])
    return top.select(
        corpus.vocabulary.term(col("term_id")).alias("term"), "place", key, "score"
    )


def top_terms_by_weight(
    weighted_messages: DataFrame, by: list[str], n: int = 10
) -> DataFrame:
    """Return the top ``n`` terms by total ``weight`` for each group of messages."""
    total_weights = (
        explode_term_weights(weighted_messages, *by)
        .filter(col("weight") > 0)
        .groupBy(*by, "term")
        .agg(F.sum("weight").alias("weight"))
    )
    top = top_n_rows(total_weights, n, [desc_rounded("weight"), "term"], within=by)
    return top.select(*by, "place", "term", "weight")


def distinctive_terms(corpus: Corpus, by: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most over-represented terms in each group, such as a month.

    ``score`` is ``count * log(count / expected)``, where ``count`` is the term's count in the group
    and ``expected`` is its corpus-wide rate times the group's total term count.
    """
    occurrences = explode_term_weights(corpus.messages, by)
    counts = stage_as_parquet(
        occurrences.groupBy(by, "term").agg(F.sum("tf").alias("term_count")), "counts"
    )
    # Both windows, like the broadcast, span at most one row per vocabulary term.
    corpus_totals = (
        counts.groupBy("term")
        .agg(F.sum("term_count").alias("term_total"))
        .withColumn("total", F.sum("term_total").over(Window.partitionBy()))
    )
    group_total = F.sum("term_count").over(Window.partitionBy(by))
    # Compare products of counts as decimals; they can overflow longs and lose precision as doubles.
    observed = col("term_count").cast("decimal(19)") * col("total")
    expected = col("term_total").cast("decimal(19)") * col("group_total")
    score = col("term_count") * log(observed.cast("double") / expected.cast("double"))
    scored = (
        counts.withColumn("group_total", group_total)
        .join(broadcast(corpus_totals), "term")
        .filter(observed > expected)
        .withColumn("score", score)
    )
    top = top_n_rows(scored, n, [desc_rounded("score"), "term"], within=[by])
    return top.select(by, "place", "term", "term_count", "score")


def term_overlaps(corpus: Corpus) -> DataFrame:
    """Compute the Jaccard similarity of each ordered pair of distinct co-occurring terms.

    Returns ``term_id``, ``other_id``, the number of ``shared_messages``, and their ``overlap``:
    that number divided by the number of messages with either term.

    Pairs are never enumerated per message. Each task multiplies its binary document-term matrix
    by its transpose, so the shuffle size depends on the vocabulary, not on the message count.
    """
    vocab_size = max(len(corpus.vocabulary.terms), 1)
    term_ids = corpus.messages.select(unwrap_udt("counts")["indices"].alias("term_ids"))
    block_size = max(_MATRIX_CELLS // vocab_size, 1)
    block_products = [
        term_ids.mapInArrow(
            partial(
                _count_cooccurrences,
                size=vocab_size,
                rows=range(start, min(start + block_size, vocab_size)),
            ),
            "term_id int, shared array<bigint>",
        )
        for start in range(0, vocab_size, block_size)
    ]
    partial_counts = reduce(DataFrame.union, block_products)
    by_term = partial_counts.repartition("term_id").sortWithinPartitions("term_id")
    matrix = stage_as_parquet(
        by_term.mapInArrow(_sum_matrix_rows, by_term.schema), "cooccurrence"
    )

    matrix = matrix.withColumn("own", col("shared")[col("term_id")])
    doc_freqs = matrix.select(
        col("term_id").alias("other_id"), col("own").alias("other")
    )
    shared_count = col("shared_messages")
    return (
        matrix.select(
            "term_id", "own", posexplode("shared").alias("other_id", "shared_messages")
        )
        .filter((shared_count > 0) & (col("term_id") != col("other_id")))
        .join(broadcast(doc_freqs), "other_id")
        .withColumn(
            "overlap", shared_count / (col("own") + col("other") - shared_count)
        )
        .select("term_id", "other_id", "shared_messages", "overlap")
    )


def _matrix_to_record_batch(term_ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    rows = pa.ListArray.from_arrays(offsets, matrix.ravel())
    return pa.record_batch({"term_id": pa.array(term_ids, pa.int32()), "shared": rows})


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], size: int, rows: range
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences of the terms in ``rows`` with every term, within one partition."""
    counts = np.zeros((len(rows), size), np.int64)
    chunk_size = max(_MATRIX_CELLS // size, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            term_lists = batch["term_ids"].slice(start, chunk_size)
            doc_term_matrix = np.zeros((len(term_lists), size), np.float32)
            doc_term_matrix[
                pc.list_parent_indices(term_lists).to_numpy(),
                term_lists.flatten().to_numpy(),
            ] = 1
            counts += (
                doc_term_matrix[:, rows.start : rows.stop].T @ doc_term_matrix
            ).astype(np.int64)
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield _matrix_to_record_batch(nonzero_rows + rows.start, counts[nonzero_rows])


def _sum_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the matrix rows of each term. The input must be sorted by term."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches(
            [*(prev.cast(batch.schema) for prev in carryover), batch]
        )
        term_ids, starts = np.unique(rows["term_id"].to_numpy(), return_index=True)
        matrix = rows["shared"].flatten().to_numpy().reshape(rows.num_rows, -1)
        sums = _matrix_to_record_batch(term_ids, np.add.reduceat(matrix, starts))
        yield sums[:-1]
        carryover = [sums[-1:]]
    yield from carryover


def term_cooccurrence(corpus: Corpus, n: int = 10) -> DataFrame:
    """Return each term's top ``n`` co-occurring terms by overlap; see :func:`term_overlaps`."""
    lookup_term = corpus.vocabulary.term
    overlaps = term_overlaps(corpus).withColumn(
        "other_term", lookup_term(col("other_id"))
    )
    top = top_n_rows(overlaps, n, [desc("overlap"), "other_term"], within=["term_id"])
    term = lookup_term(col("term_id")).alias("term")
    return top.select(term, "place", "other_term", "shared_messages", "overlap")


def frequent_tokens(tokens: DataFrame, support: float = 0.001) -> DataFrame:
    """Find tokens that make up at least the fraction ``support`` of all ``words``, using a sketch.

    Every such token is reported and none below half that support, and ``estimated_count`` is off
    by less than half the support. Each task keeps a fixed number of counters (Misra and Gries
    1982), regardless of the number of distinct words.
    """
    validate_fraction("support", support)
    # The sketch's error is at most 3.5 / num_counters of the total: here a quarter of the support.
    num_counters = math.ceil(14 / support)
    if num_counters > 1_000_000:
        raise ValueError(
            f"a support of {support} needs more counters than a sketch can hold"
        )
    group = (spark_partition_id() % _SKETCH_GROUPS).alias("group")
    accumulate = call_function(
        "approx_top_k_accumulate", col("token"), lit(num_counters)
    )
    combine = call_function("approx_top_k_combine", col("sketch"), lit(num_counters))
    estimate = call_function(
        "approx_top_k_estimate", col("sketch"), lit(num_counters // 7)
    )
    return (
        tokens.select(group, explode_outer("words").alias("token"))
        .filter(col("token").isNotNull())
        .groupBy("group")
        .agg(accumulate.alias("sketch"), count("*").alias("total"))
        .groupBy(lit("all").alias("corpus"))
        .agg(combine.alias("sketch"), F.sum("total").alias("total"))
        .select("total", inline(estimate))
        .filter(col("count") >= 0.75 * support * col("total"))
        .select(col("item").alias("token"), col("count").alias("estimated_count"))
    )
