"""Cluster messages by topic."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unwrap_udt, zip_with

from mailscope.arguments import validate_int_at_least
from mailscope.functions.arrays import array_sum, constant_array
from mailscope.operators.vocabulary import Corpus
from mailscope.scratch import stage_as_parquet


def cluster_messages(
    corpus: Corpus, cluster_count: int = 20, seed: int = 123
) -> DataFrame:
    """Cluster messages with non-zero TF-IDF vectors using spherical k-means.

    Returns the key, ``cluster_id``, and the cosine ``similarity`` between the message and the
    mean of its cluster's unit vectors. Messages with identical text share a cluster.
    """
    validate_int_at_least("cluster_count", cluster_count, minimum=2)
    key = corpus.key
    weighted_df = corpus.messages.filter("has_weight")
    if not any(corpus.vocabulary.idf):
        return weighted_df.select(
            key, lit(0).alias("cluster_id"), lit(0.0).alias("similarity")
        )

    normalized_df = Normalizer(inputCol="weights", outputCol="unit").transform(
        weighted_df
    )
    normalized_df = stage_as_parquet(normalized_df.select(key, "unit"), "vectors")
    kmeans = KMeans(
        featuresCol="unit",
        predictionCol="cluster_id",
        k=cluster_count,
        distanceMeasure="cosine",
        seed=seed,
    )
    assignments = kmeans.fit(normalized_df).transform(normalized_df)

    # Recompute the centroids, because the model's predate the final assignment step.
    centroids = np.zeros((cluster_count, len(corpus.vocabulary.terms)))
    cluster_sums = assignments.groupBy("cluster_id").agg(Summarizer.sum(col("unit")))
    for cluster_id, vector_sum in cluster_sums.collect():
        centroids[cluster_id] = vector_sum.toArray() / vector_sum.norm(2)
    centroid = constant_array(centroids.tolist(), "array<double>")[col("cluster_id")]
    unit_vector = unwrap_udt("unit")
    products = zip_with(
        unit_vector["indices"],
        unit_vector["values"],
        lambda term_id, value: centroid[term_id] * value,
    )
    return assignments.select(
        key, "cluster_id", array_sum(products).alias("similarity")
    )
