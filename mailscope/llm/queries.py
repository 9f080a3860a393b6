"""Run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from mailscope.llm.decontamination import find_contamination
from mailscope.llm.folds import Holdout
from mailscope.llm.identifiers import IDENTIFIER_TYPES
from mailscope.llm.language_model import score_texts
from mailscope.llm.mixing import MixConfig, plan_mix
from mailscope.llm.personal_data import find_personal_data
from mailscope.llm.quality import QualityModel, fit_quality, quality
from mailscope.llm.search import quantise, top_inner_products
from mailscope.llm.secret_findings import bootstrap_findings
from mailscope.llm.secret_rules import RULE_KINDS
from mailscope.llm.secrets import find_secrets, fit_scanner
from mailscope.llm.simhash import cluster_near_duplicates
from mailscope.llm.substrings import find_repeats
from mailscope.llm.toxicity import fit_toxicity, toxicity
from mailscope.sources.filesystem import size_in_bytes
from mailscope.sources.tables import table_path

MIX_CONFIG = MixConfig(weights=(3, 1, 2), total_share=1.5, max_repeats=2)
TOXICITY_HOLDOUT = Holdout(folds=3, remainder=1)
LANGUAGE_HOLDOUT = Holdout(folds=5, remainder=1)
QUALITY_HOLDOUT = Holdout(folds=4, remainder=2)
# Decision threshold: scores at or above this value are predicted as label 1.
MIN_SCORE = 0.7

# A single file in this size range benefits from parallelism but is too small for Spark to split.
_UNSPLIT_FILE_BYTES = range(4 << 20, 32 << 20)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, repartitioning it if it is a single mid-sized file."""
    path = table_path(tables_dir, name)
    df = spark.read.parquet(path)
    if size_in_bytes(spark, path) in _UNSPLIT_FILE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    documents, benchmark = (
        read(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        _sha256(array_join("items", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the personal identifiers in each document and the terms that would disclose one."""
    spans_df = find_personal_data(read(spark, tables_dir, "documents"))
    return _build_span_report(
        spans_df, [identifier.kind for identifier in IDENTIFIER_TYPES]
    )


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read(spark, tables_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = read(spark, tables_dir, "documents")
    model = fit_toxicity(
        documents, _read_training_labels(spark, tables_dir, TOXICITY_HOLDOUT)
    )
    return _predict_labels(documents, toxicity(model, "text"), TOXICITY_HOLDOUT)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram and a context-mixing model."""
    return score_texts(read(spark, tables_dir, "documents"), LANGUAGE_HOLDOUT)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return plan_mix(read(spark, tables_dir, "documents"), MIX_CONFIG)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    normalised_text = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return find_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the credentials in each document, using a scanner trained on the same corpus."""
    documents = read(spark, tables_dir, "documents")
    scanner = fit_scanner(bootstrap_findings(documents))
    return _build_span_report(find_secrets(documents, scanner), RULE_KINDS)


def train_quality_model(spark: SparkSession, tables_dir: str) -> QualityModel | None:
    """Train the quality classifier on labelled documents outside the holdout set."""
    labels = _read_training_labels(spark, tables_dir, QUALITY_HOLDOUT)
    return fit_quality(read(spark, tables_dir, "documents"), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    score = quality(train_quality_model(spark, tables_dir), "text")
    return _predict_labels(read(spark, tables_dir, "documents"), score, QUALITY_HOLDOUT)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th embedding, quantised in steps of 1/1024."""
    embeddings = read(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 1024).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def _read_training_labels(
    spark: SparkSession, tables_dir: str, holdout: Holdout
) -> DataFrame:
    return read(spark, tables_dir, "labels").filter(~holdout.contains())


def _predict_labels(documents: DataFrame, score: Column, holdout: Holdout) -> DataFrame:
    scored_df = documents.select("doc_id", holdout.contains(), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def _build_span_report(spans_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a hash of the rule-matched spans, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        fields = "kind", "start", "end"
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in fields))
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        _sha256(serialise_spans(filter_spans(*rule_kinds))).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
