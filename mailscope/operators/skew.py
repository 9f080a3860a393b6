"""Salted joins for skewed data, where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from mailscope.scratch import checkpoint, stage_as_parquet
from mailscope.session import MAX_ROWS_PER_KEY

# Caps the broadcast size. A key outside the top 10,000 has under 1/10,000 of the rows, so it
# is joined without salting.
MAX_HOT_KEYS = 10_000
# Salt buckets are kept well under the row limit, because several may hash to the same task.
_SALT_BUCKETS_PER_LIMIT = 10

_SALT_COLUMN = "_slice"
_SALT_COUNT_COLUMN = "_slice_count"


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, each with the number of salt buckets it needs.

    Rows of a hot key are salted across its buckets, and the matching row on the other side of the
    join is replicated to each bucket. Without hot keys, both sides are left unchanged.
    """

    keys: tuple[str, ...]
    slice_counts: DataFrame | None = None

    @classmethod
    def find(cls, per_key: DataFrame, keys: Sequence[str], load: str) -> HotKeys:
        """Detect hot keys from a table with one row per key and its row count in column ``load``."""
        limit = MAX_ROWS_PER_KEY.get(per_key.sparkSession)
        skewed_keys = per_key.filter(col(load) > limit)
        if skewed_keys.count() == 0:
            return cls(tuple(keys))
        bucket_size = max(limit // _SALT_BUCKETS_PER_LIMIT, 1)
        bucket_counts = skewed_keys.select(
            *keys, ceil(col(load) / bucket_size).alias(_SALT_COUNT_COLUMN)
        )
        top_keys = bucket_counts.orderBy(desc(_SALT_COUNT_COLUMN)).limit(MAX_HOT_KEYS)
        return cls(tuple(keys), broadcast(checkpoint(top_keys)))

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the salted and replicated sides."""
        return [*self.keys] if self.slice_counts is None else [*self.keys, _SALT_COLUMN]

    def salt(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row to a salt bucket by hash, so that task retries are deterministic."""
        return self._with_slice(
            rows, pmod(xxhash64(spread_by), col(_SALT_COUNT_COLUMN))
        )

    def replicate(self, per_key: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._with_slice(
            per_key, explode(sequence(lit(0), col(_SALT_COUNT_COLUMN) - 1))
        )

    def _with_slice(self, rows: DataFrame, salt_expr: Column) -> DataFrame:
        if self.slice_counts is None:
            return rows
        with_counts = rows.join(self.slice_counts, list(self.keys), "left").fillna(
            {_SALT_COUNT_COLUMN: 1}
        )
        return with_counts.withColumn(_SALT_COLUMN, salt_expr).drop(_SALT_COUNT_COLUMN)


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    *,
    load: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, salting hot keys across many tasks.

    Args:
        rows: the large side.
        per_key: the side with one row per key. It is read twice, so it should be materialised.
        keys: the join columns.
        load: the column of ``per_key`` that holds the key's row count in ``rows``.
        spread_by: the column of ``rows`` to hash for the salt. It should vary within a key.
        how: ``inner`` or ``left``.
    """
    hot_keys = HotKeys.find(per_key, keys, load)
    joined = hot_keys.salt(rows, spread_by).join(
        hot_keys.replicate(per_key), hot_keys.join_columns, how
    )
    return joined.drop(_SALT_COLUMN)


def with_group_summary(members: DataFrame, group: str, member: str) -> DataFrame:
    """Add each group's ``first_member`` and ``group_size`` to the materialised ``members``.

    A window function would give the same result, but would put the largest group into one task.
    """
    summary = members.groupBy(group).agg(
        F.min(member).alias("first_member"), count("*").alias("group_size")
    )
    return salted_join(
        members,
        stage_as_parquet(summary, "groups"),
        [group],
        load="group_size",
        spread_by=member,
    )
