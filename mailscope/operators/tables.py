"""Generic DataFrame operators: row indexing, top-N, previews and column profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    struct,
)

from mailscope.arguments import validate_int_at_least
from mailscope.functions.text import is_filled
from mailscope.scratch import stage_as_parquet

# ``monotonically_increasing_id`` keeps a row's position within its partition in the low 33 bits.
_POSITION_BITS = 33
# Scores equal to this many decimals tie, so floating-point summation order cannot affect ranking.
TIE_DECIMALS = 6


def with_row_index(
    rows: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index as the first column.

    The rows are range-partitioned, sorted and written once, which keeps the index stable even if
    executors are lost. With an empty ``order_by`` they are indexed in their existing order.
    """
    sorted_df = rows.orderBy(*order_by) if order_by else rows
    with_ids = sorted_df.select(monotonically_increasing_id().alias(index_col), "*")
    return make_ids_consecutive(stage_as_parquet(with_ids, "numbered"), index_col)


def with_nested_row_index(
    sorted_df: DataFrame, index_col: str, entries_col: str, child_index_col: str
) -> tuple[DataFrame, DataFrame]:
    """Index sorted rows, and their children consecutively across all rows, without a shuffle.

    The array ``entries_col`` holds one struct for the parent row, then one for each child. Returns
    the parents with ``index_col``, and the children with both that and ``child_index_col``.
    """
    row_id = monotonically_increasing_id()
    other_cols = sorted_df.drop(entries_col).columns
    exploded = sorted_df.withColumn(index_col, row_id).select(
        index_col, *other_cols, posexplode(entries_col).alias("_entry_no", "_entry")
    )
    partition_start = shiftleft(shiftright(index_col, _POSITION_BITS), _POSITION_BITS)
    child_id = (row_id - col(index_col) - 1 + partition_start).alias(child_index_col)
    staged = stage_as_parquet(
        exploded.select(child_id, index_col, *other_cols, "_entry_no", "_entry.*"),
        "numbered",
    )

    is_child = col("_entry_no") > 0
    rows = make_ids_consecutive(staged, index_col, numbered=~is_child)
    children = make_ids_consecutive(rows.filter(is_child), child_index_col)
    return rows.filter(~is_child).drop("_entry_no", child_index_col), children.drop(
        "_entry_no"
    )


def make_ids_consecutive(
    staged: DataFrame, id_col: str, numbered: Column | None = None
) -> DataFrame:
    """Convert a materialised ``monotonically_increasing_id`` column to consecutive ids from 0.

    A row's id is its position in its partition plus the size of all earlier partitions. Only those
    sizes, one row per partition, are collected and broadcast. If ``numbered`` is given, only rows
    matching it count towards the sizes, but the offsets are applied to all rows.
    """
    rows = staged.withColumn("_partition", shiftright(id_col, _POSITION_BITS))
    row_count = count("*") if numbered is None else count_if(numbered)
    partition_sizes = (
        rows.groupBy("_partition").agg(row_count).toArrow().sort_by("_partition")
    )
    partition_ids, counts = (values.to_numpy() for values in partition_sizes.columns)
    offsets = counts.cumsum() - counts - (partition_ids << _POSITION_BITS)
    offsets_df = staged.sparkSession.createDataFrame(
        pa.table({"_partition": partition_ids, "_shift": offsets})
    )
    with_offsets = rows.join(broadcast(offsets_df), "_partition")
    return with_offsets.withColumn(id_col, col(id_col) + col("_shift")).select(
        *staged.columns
    )


def desc_rounded(score: str) -> Column:
    """Return a descending sort expression on the rounded score, so near-equal scores tie."""
    return F.round(score, TIE_DECIMALS).desc()


def top_n_rows(
    rows: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with their one-based rank as ``place``.

    For ``n`` up to 1,000, Spark limits every group to ``n`` rows in each task before the shuffle,
    so a large group costs no more than a small one.
    """
    validate_int_at_least("n", n, minimum=1)
    candidates = rows if within else preview(rows, n, order_by)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(col("place") <= n)


def preview(rows: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, so the result is the same on every run."""
    return rows.orderBy(*order_by).limit(n)


def profile_columns(
    rows: DataFrame, subsets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Report the type and filled count of every column, for each named subset, in one scan.

    A value is filled unless it is null or the empty string. The default is a single subset named
    ``all``. Returns ``subset_name, column_name, data_type, filled_count, row_count``.
    """
    column_stats = []
    for subset_name, in_subset in (subsets or {"all": lit(True)}).items():
        for column_name, data_type in rows.dtypes:
            value = rows[column_name]
            filled = is_filled(value) if data_type == "string" else value.isNotNull()
            column_stats.append(
                struct(
                    lit(subset_name).alias("subset_name"),
                    lit(column_name).alias("column_name"),
                    lit(data_type).alias("data_type"),
                    count_if(in_subset & filled).alias("filled_count"),
                    count_if(in_subset).alias("row_count"),
                )
            )
    return rows.agg(array(*column_stats).alias("cells")).select(inline("cells"))
