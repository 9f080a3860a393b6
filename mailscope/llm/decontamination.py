"""Detect and remove benchmark contamination in a corpus using a broadcast n-gram index.

Texts are tokenised into words: runs of digits, letters and non-ASCII characters, with A-Z
lower-cased. A window is an n-gram of ``window_words`` consecutive words from a benchmark item. A
shorter item forms a single window, and an item without words forms none. A word in a document is
contaminated if it falls inside a matching window.

Each task hashes the windows of its documents, looks them up in a ``WindowIndex``, and verifies the
matches word by word. This takes one pass and no shuffle. A benchmark too large for one broadcast
is split into parts, with one pass per part; only the matches are materialised between passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from mailscope.arguments import validate_choice, validate_int_at_least
from mailscope.llm.batches import make_text_udf, to_utf8_bytes
from mailscope.llm.segments import merge_ranges
from mailscope.llm.tables import (
    broadcast_if_small,
    select_id_and_text,
    with_range_blocks,
    to_keyed_rows,
    store,
    text_or_empty,
    with_running_total,
)
from mailscope.llm.window_index import WindowIndex
from mailscope.llm.words import ALPHANUMERIC_TABLE, remove_word_ranges, split_words
from mailscope.session import PlanThreshold

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per broadcast. The resulting index is about five times as large.
BENCHMARK_BYTES = PlanThreshold("spark.mailscope.benchmarkBytes", 16 << 20)

_FINDINGS_SCHEMA = (
    "struct<n_words: bigint, ranges: array<array<int>>, items: array<string>>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report which words of each document match ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_ranges`` (pairs of 0-based word positions, end
    exclusive) and ``items``, the distinct ids of the matched items, sorted as strings. An item
    with a null id is still matched but is not listed.

    A null text has no words. The output has one row per input row, including duplicates, so empty
    input gives empty output. Other columns are ignored, regardless of their names.
    """
    findings_df = _with_findings(select_id_and_text(documents), benchmark, window_words)
    n_hit = aggregate(
        "found.ranges", lit(0).cast("long"), lambda acc, hit: acc + hit[1] - hit[0]
    )
    return findings_df.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        col("found.ranges").alias("hit_ranges"),
        "found.items",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop contaminated ``documents`` or remove only the matching ``spans``, per ``remove``.

    Texts without a match, including null texts, are left unchanged.
    """
    validate_choice("remove", remove, ("documents", "spans"))
    findings_df = _with_findings(documents, benchmark, window_words)
    is_clean = size("found.ranges") == 0
    if remove == "documents":
        return findings_df.filter(is_clean).select("row.*")
    cleaned_text = make_text_udf(_cut, "string")(
        when(~is_clean, col("row.text")), "found.ranges"
    )
    text = when(is_clean, col("row.text")).otherwise(cleaned_text)
    return findings_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_findings(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each ``row`` with its matches across all benchmark parts as ``found``."""
    validate_int_at_least("window_words", window_words, minimum=1)
    *earlier_parts, last_part = _split_benchmark(benchmark)
    rows = to_keyed_rows(documents).withColumn(
        "earlier", lit(None).cast(_FINDINGS_SCHEMA)
    )
    if earlier_parts:
        rows = rows.drop("earlier").join(
            _find_partial_hits(rows, earlier_parts, window_words), "key", "left"
        )
    return rows.select(
        "row", _findings_column(_broadcast_index(last_part, window_words))
    )


def _find_partial_hits(
    rows: DataFrame, parts: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Return the merged matches from ``parts`` as ``earlier``, for each ``key`` with a match."""
    hit_dfs = []
    for part in parts:
        index = _broadcast_index(part, window_words)
        hits_df = rows.select("key", _findings_column(index)).filter(
            size("found.ranges") > 0
        )
        hit_dfs.append(store(hits_df.distinct(), "hits"))
        index.destroy()
    list_aggs = (
        flatten(collect_list(f"found.{name}")).alias(name)
        for name in ("ranges", "items")
    )
    earlier = struct(F.max("found.n_words").alias("n_words"), *list_aggs).alias(
        "earlier"
    )
    merged_df = store(
        reduce(DataFrame.union, hit_dfs).groupBy("key").agg(earlier), "hits"
    )
    return broadcast_if_small(merged_df, 8 * octet_length(to_json("earlier")))


def _split_benchmark(benchmark: DataFrame) -> Iterator[DataFrame]:
    """Split the benchmark into one or more parts, each at most one item over the size limit."""
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty()
    )
    max_bytes = max(BENCHMARK_BYTES.get(benchmark.sparkSession), 1)
    item_bytes = octet_length(concat_ws(" ", *items_df.columns)) + 1
    total_bytes = items_df.agg(zeroifnull(F.sum(item_bytes))).first()[0]
    if total_bytes <= max_bytes:
        yield items_df
        return
    blocks_df = with_range_blocks(items_df.distinct(), items_df.columns)
    offsets_df = store(
        with_running_total(blocks_df, item_bytes, items_df.columns, "end"), "benchmark"
    )
    for part_no in range(1, math.ceil(total_bytes / max_bytes) + 1):
        part = offsets_df.filter(ceil(col("end") / max_bytes) == part_no).select(
            *items_df.columns
        )
        if not part.isEmpty():
            yield part


def _broadcast_index(part: DataFrame, window_words: int) -> Broadcast:
    items = part.toArrow()
    words = split_words(
        to_utf8_bytes(items["text"].combine_chunks()), ALPHANUMERIC_TABLE
    )
    index = WindowIndex.build(words, items["item_id"].to_pylist(), window_words)
    return part.sparkSession.sparkContext.broadcast(index)


def _findings_column(index: Broadcast) -> Column:
    return make_text_udf(partial(_scan, index), _FINDINGS_SCHEMA)(
        "row.text", "earlier"
    ).alias("found")


def _scan(index: Broadcast, texts: list[bytes], earlier: pa.Array) -> list[tuple]:
    words = split_words(texts, ALPHANUMERIC_TABLE)
    ranges_by_row = defaultdict(list)
    item_ids_by_row = defaultdict(set)
    for row, start, end, item_ids in index.value.occurrences(words):
        ranges_by_row[row].append((start, end))
        item_ids_by_row[row].add(item_ids)

    findings = []
    for row, (n_words, previous) in enumerate(
        zip(words.counts.tolist(), earlier.to_pylist())
    ):
        previous = previous or {"ranges": [], "items": []}
        item_ids = set(previous["items"]).union(*item_ids_by_row[row]) - {None}
        findings.append(
            (
                n_words,
                merge_ranges(previous["ranges"] + ranges_by_row[row]),
                sorted(item_ids),
            )
        )
    return findings


def _cut(texts: list[bytes], ranges: pa.Array) -> list[bytes]:
    return [
        remove_word_ranges(text, hits, ALPHANUMERIC_TABLE)
        for text, hits in zip(texts, ranges.to_pylist())
    ]
