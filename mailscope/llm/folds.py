"""Split documents into training and holdout sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    octet_length,
    row_number,
    xxhash64,
)

from mailscope.arguments import validate_int_at_least
from mailscope.llm.tables import select_id_and_text, store


@dataclass(frozen=True)
class Holdout:
    """Holdout set of the documents where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Return the boolean ``held_out`` column. Rows with a null ``doc_id`` are never held out."""
        fold = crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.remainder).alias("held_out")


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Return a materialised sample of full texts with a binary ``label`` and a 1-based ``rank``.

    Documents are sampled in order of their id hash until ``max_rows`` is reached or the total text
    size exceeds ``max_bytes``. Null and conflicting labels are excluded. If an id has several
    texts, the first in code-point order is used.
    """
    validate_int_at_least("max_rows", max_rows, minimum=1)
    validate_int_at_least("max_bytes", max_bytes, minimum=1)
    texts_df = select_id_and_text(documents)
    label = col(label_column).cast("int")
    valid_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .join(texts_df.select("doc_id").distinct(), "doc_id")
    )
    sort_keys = xxhash64("doc_id"), "doc_id"
    sampled_labels_df = (
        valid_labels_df.select("doc_id", "label").orderBy(*sort_keys).limit(max_rows)
    )
    joined_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    sample_df = store(
        joined_df.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "drawn"
    )

    window = Window.orderBy(*sort_keys)
    ranks_df = sample_df.select("doc_id", octet_length("text").alias("size")).select(
        "doc_id",
        row_number().over(window).alias("rank"),
        (F.sum("size").over(window) - col("size")).alias("before"),
    )
    ranks_df = store(ranks_df.filter(col("before") < max_bytes), "ranks")
    return sample_df.join(broadcast(ranks_df), "doc_id").select("rank", "label", "text")
