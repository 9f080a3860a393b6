"""Mix the sources of a corpus to target weights using systematic sampling.

Each source gets a target word count, and all of its documents get the same expected number of
copies. A running total of expected copies is computed per source and shifted by one random offset.
A document is emitted once for each integer that its interval of the total crosses, so its copy
count is always its expected count rounded up or down.

Documents are sorted by size, which keeps the words sampled from a source within one document of
its target. Only native Spark expressions are used, and no step sends a whole source to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from mailscope.llm.tables import (
    broadcast_if_small,
    with_range_blocks,
    to_keyed_rows,
    row_key,
    store,
    text_or_empty,
    with_running_total,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so the result does not depend on block boundaries.
_COPIES_TYPE = "decimal(24, 15)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: a mapping from source name to weight, where unlisted sources get weight 0.
            Alternatively, a sequence assigned round-robin to the sources in code-point order, with
            the null source last.
        total_share: the number of words to sample, as a multiple of the corpus word count.
        max_repeats: the cap on each source, as a multiple of its own word count. Any shortfall is
            redistributed by weight among the sources that are still below their cap.
        seed: determines the sampling offsets and the order of equal-sized documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``text``, ``source``) to sample.

    Returns ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, ``taken``
    (words sampled across all copies), ``source`` and ``copies``. Null is treated as a regular
    source. A source without words has target 0 and contributes nothing. Rows with the same id,
    source and text are sampled as one unit, and each gets the same number of copies.

    A null text has size 0. The output has one row per input row, including duplicates, so empty
    input gives empty output. Other columns are ignored, regardless of their names.
    """
    sizes_df = _compute_document_sizes(documents)
    copy_counts_df = store(
        _sample_copy_counts(sizes_df, config).select(
            "key", "source_size", "target", "copies"
        ),
        "mix",
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sizes_df.join(copy_counts_df, "key").select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row by its copy count from ``plan_mix``, adding a 1-based ``copy_no``.

    An existing ``copy_no`` column is overwritten.
    """
    copy_counts_df = (
        _sample_copy_counts(_compute_document_sizes(documents), config)
        .filter(col("copies") > 0)
        .select("key", "copies")
    )
    sampled_df = to_keyed_rows(documents, "source").join(
        broadcast_if_small(store(copy_counts_df, "mix")), "key"
    )
    exploded_df = sampled_df.select(
        "row", explode(sequence(lit(1), "copies")).alias("copy_no")
    )
    row = col("row").withField("copy_no", col("copy_no"))
    return exploded_df.select(row.alias("row")).select("row.*")


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    word_count = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    return store(documents.select(row_key("source"), "source", word_count), "sizes")


def _sample_copy_counts(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of ``copies`` for each distinct row."""
    # Unlike the source itself, this key is never null, and it sorts the null source last.
    stratum = coalesce(concat(lit("0"), "source"), lit("1"))
    distinct_df = sizes_df.groupBy(*sizes_df.columns).agg(count("*").alias("rows"))
    units_df = store(distinct_df.withColumn("stratum", stratum), "units")

    word_count = col("size") * col("rows")
    sort_keys = [word_count, xxhash64(lit(config.seed), "key"), "key"]
    blocks_df = with_range_blocks(units_df, ["stratum", *sort_keys])
    sources_df = units_df.groupBy("stratum", "source").agg(
        F.sum(word_count).alias("source_size")
    )
    offsets_df = _compute_block_offsets(
        blocks_df, _with_targets(sources_df, config), config.seed
    )

    block_window = Window.partitionBy("stratum", "block").orderBy(*sort_keys)
    running_total = F.sum("expected").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = blocks_df.join(offsets_df, ["stratum", "block"]).withColumn(
        "end", col("start") + running_total
    )
    copy_count = floor("end") - floor(col("end") - col("expected"))
    return cumulative_df.withColumn("copies", copy_count.cast("long"))


def _compute_block_offsets(
    blocks_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute ``start`` per source and block: the offset plus earlier blocks' expected copies."""
    expected_copies = zeroifnull(try_divide("target", "source_size")).cast(_COPIES_TYPE)
    offset = (pmod(xxhash64(lit(seed), "stratum"), lit(10**15)) / 10**15).cast(
        _COPIES_TYPE
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("block")
    ) - col("count")
    start = offset + (preceding_count.cast("decimal(13, 0)") * expected_copies).cast(
        "decimal(34, 15)"
    )
    block_counts_df = (
        blocks_df.groupBy("stratum", "block").count().join(targets_df, "stratum")
    )
    return block_counts_df.withColumns(
        {"expected": expected_copies, "start": start}
    ).select("stratum", "block", "source_size", "target", "expected", "start")


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, limited to its cap.

    Uses water-filling: the scale factor is raised until no further source reaches its cap.
    """
    sources_df = store(_with_weights(sources_df, config.weights), "sources")
    weight = col("weight")
    cap = col("source_size") * float(config.max_repeats)
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_words, capped_count, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight).cast(_COPIES_TYPE)).cast("double"),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources_df.withColumn("target", least(cap, weight * scale))
        scale = max(
            scale, (config.total_share * total_words - capped_words) / uncapped_weight
        )
        prev_capped_count = capped_count


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources_df.withColumn("weight", _get_weight_by_source(weights))
    blocks_df = with_range_blocks(sources_df, ["stratum"])
    ranked_df = with_running_total(blocks_df, lit(1), ["stratum"], "rank")
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    weighted_df = ranked_df.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )
    return weighted_df.drop("block", "rank")


def _get_weight_by_source(weights: Mapping[str | None, float]) -> Column:
    source = col("source")
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))
