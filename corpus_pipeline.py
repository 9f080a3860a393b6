"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes the session, the previous stage's output and the table directory. All but the last
preserve their input columns, whatever their names. Null text is treated as empty but stays null,
duplicate rows pass through until the second stage deduplicates them, and empty input gives empty
output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mailscope.llm.decontamination import decontaminate
from mailscope.llm.mixing import mix_sources
from mailscope.llm.personal_data import sanitise
from mailscope.llm.quality import quality
from mailscope.llm.queries import MIN_SCORE, MIX_CONFIG, train_quality_model, read
from mailscope.llm.simhash import drop_near_duplicates
from mailscope.llm.tables import store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as empty text.

    The classifier trains on the labelled documents in ``sf_dir``. Without labels it drops nothing.
    """
    return docs.filter(quality(train_quality_model(spark, sf_dir), "text") >= MIN_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, with the lowest id. Texts with no words share a cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram, or a whole short item, from the benchmark."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"), remove="documents")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that disclose them. Keep all rows and update ``n_chars``."""
    return sanitise(docs, length_column="n_chars")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents according to ``MIX_CONFIG``, numbering their copies with ``copy_no``."""
    return mix_sources(docs, MIX_CONFIG)


PIPELINE_STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, storing each result in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
