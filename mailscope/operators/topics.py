"""Topic modelling with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    avg,
    col,
    count,
    explode_outer,
    first,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from mailscope.arguments import validate_choice, validate_int_at_least
from mailscope.functions.arrays import constant_array, array_argmax
from mailscope.operators.terms import term_overlaps
from mailscope.operators.topic_em import fit_term_counts, pack_vectors
from mailscope.operators.vocabulary import Corpus, Vocabulary
from mailscope.scratch import checkpoint
from mailscope.session import choose_partition_count

TOPIC_COUNT = 20
TERMS_PER_TOPIC = 10
ITERATIONS = 20
SEED = 123
TOPIC_CONCENTRATION = 1.1
# Shape of the gamma distribution that Spark ML uses to initialise per-message topic inference.
_GAMMA_SHAPE = 100.0


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model with the vocabulary and IDF values needed to score new messages."""

    vocabulary: Vocabulary
    lda: LocalLDAModel

    def describe(self, n: int = TERMS_PER_TOPIC) -> DataFrame:
        """Return each ``topic`` with its top ``n`` ``term_ids``, ``terms`` and ``weights``."""
        topics = self.lda.describeTopics(n).toDF("topic", "term_ids", "weights")
        # A term that occurs in every message has zero weight, so it belongs to no topic.
        nonzero_count = size(F.filter("weights", lambda weight: weight > 0))
        term_ids = F.slice("term_ids", 1, nonzero_count)
        return topics.select(
            "topic",
            term_ids.alias("term_ids"),
            transform(term_ids, lambda term_id: self.vocabulary.term(term_id)).alias(
                "terms"
            ),
            F.slice("weights", 1, nonzero_count).alias("weights"),
        )

    @cached_property
    def _terms_by_topic(self) -> list[list[str]]:
        return [
            terms
            for _, terms in sorted(self.describe().select("topic", "terms").collect())
        ]

    def top_terms(self, topic: Column) -> Column:
        """Return the top terms for a topic index, in descending order of weight."""
        return constant_array(self._terms_by_topic, "array<string>")[topic]

    def with_shares(self, vectorized: DataFrame) -> DataFrame:
        """Add each message's topic distribution as ``topic_shares``; null if it has no weight."""
        inferred = self.lda.transform(vectorized)
        shares = when(col("has_weight"), vector_to_array(col("topicDistribution")))
        return inferred.withColumn("topic_shares", shares).drop("topicDistribution")

    def with_top_topic(self, shares: DataFrame) -> DataFrame:
        """Add ``top_topic`` (the argmax of ``topic_shares``), its ``top_share`` and ``top_terms``."""
        labeled = shares.withColumn("top_topic", array_argmax(col("topic_shares")))
        return labeled.withColumns(
            {
                "top_share": array_max("topic_shares"),
                "top_terms": self.top_terms(col("top_topic")),
            }
        )

    def mean_shares(self, shares: DataFrame, by: str) -> DataFrame:
        """Return the number of ``messages`` and the mean ``topic_shares`` for each group."""
        means = [avg(col("topic_shares")[topic]) for topic in range(self.lda.getK())]
        return shares.groupBy(by).agg(
            count("*").alias("messages"), array(*means).alias("topic_shares")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, its vocabulary and its IDF values to a new directory."""
        terms = self.vocabulary.terms
        idf = self.vocabulary.idf
        table = pa.table({"term_id": range(len(terms)), "term": terms, "idf": idf})
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/vocabulary")
        self.lda.save(f"{path}/lda")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a model written by :meth:`save`."""
        vocabulary = Vocabulary.from_rows(
            spark.read.parquet(f"{path}/vocabulary").collect()
        )
        return cls(vocabulary, LocalLDAModel.load(f"{path}/lda"))


def fit_topics(
    corpus: Corpus,
    topic_count: int = TOPIC_COUNT,
    features: str = "weights",
    optimizer: str = "em",
) -> TopicModel:
    """Fit an LDA topic model to all messages with a fixed seed.

    Args:
        corpus: the vectorised messages.
        topic_count: the number of topics, at least 2.
        features: fit on the TF-IDF ``weights``, or on the raw term ``counts`` for which LDA is
            formally defined.
        optimizer: ``em`` processes every message in each iteration and keeps per-message state.
            ``online`` makes about one pass in random mini-batches without per-message state,
            which suits the largest archives.
    """
    validate_int_at_least("topic_count", topic_count, minimum=2)
    validate_choice("features", features, ("weights", "counts"))
    validate_choice("optimizer", optimizer, ("em", "online"))
    _require_weighted_terms(corpus.vocabulary, features)
    if optimizer == "online":
        return _fit_online(
            _training_vectors(corpus, features), corpus.vocabulary, topic_count
        )
    return _fit_em(corpus, features, [topic_count])[0]


def _require_weighted_terms(vocabulary: Vocabulary, features: str) -> None:
    if not vocabulary.terms:
        raise ValueError(
            "the vocabulary is empty: no message has a word that is not a stop word"
        )
    if features == "weights" and not any(vocabulary.idf):
        raise ValueError(
            "no term has a weight: every term of the vocabulary is in every message"
        )


def _training_vectors(corpus: Corpus, features: str) -> DataFrame:
    """Partition and sort the feature vectors by key, so the fit is independent of input order."""
    partition_count = choose_partition_count(
        corpus.messages.sparkSession, corpus.entries
    )
    vectors = corpus.messages.select(corpus.key, features).repartition(
        partition_count, corpus.key
    )
    return vectors.sortWithinPartitions(corpus.key).select(features)


def _doc_concentration(topic_count: int) -> float:
    return 50 / topic_count + 1


def _fit_online(
    vectors: DataFrame, vocabulary: Vocabulary, topic_count: int
) -> TopicModel:
    (features_col,) = vectors.columns
    lda_model = LDA(
        featuresCol=features_col,
        k=topic_count,
        optimizer="online",
        maxIter=ITERATIONS,
        seed=SEED,
        docConcentration=[_doc_concentration(topic_count)],
        topicConcentration=TOPIC_CONCENTRATION,
    ).fit(checkpoint(vectors))
    return TopicModel(vocabulary, lda_model)


def _fit_em(
    corpus: Corpus, features: str, topic_counts: Sequence[int]
) -> list[TopicModel]:
    """Fit one model per topic count with EM.

    Counts are much cheaper to shuffle and store than weights, so IDF is applied during the fit.
    """
    spark = corpus.messages.sparkSession
    vocabulary = corpus.vocabulary
    idf = np.array(vocabulary.idf)
    term_weights = idf if features == "weights" else np.ones_like(idf)
    count_matrices = fit_term_counts(
        checkpoint(pack_vectors(_training_vectors(corpus, "counts"), term_weights)),
        term_weights,
        topic_counts,
        iterations=ITERATIONS,
        seed=SEED,
        doc_concentrations=[
            _doc_concentration(topic_count) for topic_count in topic_counts
        ],
        topic_concentration=TOPIC_CONCENTRATION,
    )
    return [
        TopicModel(vocabulary, _build_local_lda_model(spark, counts, features))
        for counts in count_matrices
    ]


def _build_local_lda_model(
    spark: SparkSession, counts: np.ndarray, features: str
) -> LocalLDAModel:
    """Build a Spark ML model from topic-term counts via the JVM, as Python has no such constructor."""
    spark_package, (topic_count, term_count) = spark._jvm.org.apache.spark, counts.shape
    mllib_model = callJavaFunc(
        spark.sparkContext,
        spark_package.mllib.clustering.LocalLDAModel,
        DenseMatrix(term_count, topic_count, counts.ravel()),
        DenseVector([_doc_concentration(topic_count)] * topic_count),
        TOPIC_CONCENTRATION,
        _GAMMA_SHAPE,
    )
    model = LocalLDAModel(
        spark_package.ml.clustering.LocalLDAModel(
            LDA().uid, term_count, mllib_model, spark._jsparkSession
        )
    )
    return model.copy(
        {model.featuresCol: features, model.k: topic_count, model.seed: SEED}
    )


def explode_topic_terms(topics: DataFrame) -> DataFrame:
    """Explode :meth:`TopicModel.describe` output to one row per topic and term rank (``place``)."""
    entries = posexplode(arrays_zip("term_ids", "terms", "weights")).alias(
        "position", "entry"
    )
    return topics.select("topic", entries).select(
        "topic",
        (col("position") + 1).alias("place"),
        col("entry.term_ids").alias("term_id"),
        col("entry.terms").alias("term"),
        col("entry.weights").alias("weight"),
    )


def compare_topic_counts(
    corpus: Corpus, topic_counts: Sequence[int] = (5, 10, 20, 40)
) -> DataFrame:
    """Fit one model per topic count, sharing passes over the data, and score every topic.

    A topic's ``coherence`` is the mean pairwise overlap of its ``top_terms``. ``chosen`` flags the
    rows of the ``topic_count`` with the highest mean coherence; ties prefer the smallest count.
    """
    candidates = sorted(set(topic_counts))
    validate_int_at_least("the number of topic counts", len(candidates), minimum=1)
    for topic_count in candidates:
        validate_int_at_least("topic_count", topic_count, minimum=2)
    _require_weighted_terms(corpus.vocabulary, "weights")
    models = _fit_em(corpus, "weights", candidates)
    topics_per_model = (
        model.describe().withColumn("topic_count", lit(topic_count))
        for topic_count, model in zip(candidates, models)
    )
    topics = reduce(DataFrame.union, topics_per_model)

    index_pairs = constant_array(
        list(itertools.combinations(range(TERMS_PER_TOPIC), 2)), "array<int>"
    )
    valid_pairs = F.filter(index_pairs, lambda pair: pair[1] < size("term_ids"))
    term_pairs = topics.withColumn("pair", explode_outer(valid_pairs)).withColumns(
        {
            "term_id": col("term_ids")[col("pair")[0]],
            "other_id": col("term_ids")[col("pair")[1]],
        }
    )
    scored = (
        term_pairs.join(term_overlaps(corpus), ["term_id", "other_id"], "left")
        .groupBy("topic_count", "topic", col("terms").alias("top_terms"))
        .agg(avg(zeroifnull("overlap")).alias("coherence"))
        .withColumn("mean", avg("coherence").over(Window.partitionBy("topic_count")))
    )
    best_count = first("topic_count").over(
        Window.orderBy(F.round("mean", 12).desc(), "topic_count")
    )
    return scored.withColumn("chosen", col("topic_count") == best_count).drop("mean")
