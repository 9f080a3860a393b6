"""A persisted full-text inverted index of all messages, with BM25 search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    log1p,
    size,
    translate,
)

from mailscope.functions.words import tokenize
from mailscope.operators.skew import HotKeys
from mailscope.operators.tables import desc_rounded, top_n_rows
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.scratch import stage_as_parquet
from mailscope.session import MAX_LEXICON_WORDS
from mailscope.sources.tables import write_table

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75
# Up to this many terms are pushed down as a scan filter, which skips other terms' row groups.
_MAX_LITERAL_TERMS = 1_000


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored in ``folder`` as Parquet: ``postings``, ``terms`` and ``totals``.

    Messages and queries must be processed with the same ``lexicon``.
    """

    folder: str
    lexicon: Lexicon

    def write(self, messages: DataFrame) -> None:
        """Index all messages (``msg_id``, ``message``) that have text, into a new folder.

        Postings are sorted by term, and those of a very common term span several files.
        """
        tokens = stage_as_parquet(prepare_tokens(messages, self.lexicon), "tokens")
        length = size("words").alias("length")
        postings = (
            tokens.select(explode("words").alias("term"), "msg_id", length)
            .groupBy("term", "msg_id", "length")
            .agg(count("*").alias("tf"))
        )
        postings = write_table(
            postings.orderBy("term", "msg_id"), f"{self.folder}/postings"
        )
        postings.groupBy("term").agg(count("*").alias("df")).write.parquet(
            f"{self.folder}/terms"
        )
        totals = count("*").alias("messages"), avg(length).alias("mean_length")
        tokens.agg(*totals).write.parquet(f"{self.folder}/totals")

    def search(self, queries: DataFrame, n: int = 10) -> DataFrame:
        """Return the top ``n`` matches for each distinct ``search_text``, using only the index.

        In a query, ``_`` and ``-`` are word separators. Returns ``search_text``, ``place``,
        ``msg_id``, the number of ``matched_terms`` and the BM25 ``score``. Ties go to the lowest id.
        """
        spark = queries.sparkSession
        postings, terms, totals = (
            spark.read.parquet(f"{self.folder}/{name}")
            for name in ("postings", "terms", "totals")
        )
        message_count, mean_length = totals.first()
        words = tokenize(translate("search_text", "_-", "  "))
        distinct_queries = queries.select("search_text").distinct()
        query_tokens = self.lexicon.apply(distinct_queries.withColumn("words", words))
        query_terms = query_tokens.select(
            "search_text", explode(array_distinct("words")).alias("term")
        )
        query_terms = stage_as_parquet(query_terms.join(terms, "term"), "searches")

        filter_terms = (
            query_terms.select("term").distinct().take(_MAX_LITERAL_TERMS + 1)
        )
        if len(filter_terms) <= _MAX_LITERAL_TERMS:
            postings = postings.filter(
                col("term").isin([term for (term,) in filter_terms])
            )
        if query_terms.count() <= MAX_LEXICON_WORDS.get(spark):
            hits = postings.join(broadcast(query_terms), "term")
        else:
            hot_keys = HotKeys.find(terms, ["term"], "df")
            hits = hot_keys.salt(postings, "msg_id").join(
                hot_keys.replicate(query_terms), hot_keys.join_columns
            )

        tf, doc_freq = col("tf"), col("df")
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
        idf = log1p((message_count - doc_freq + 0.5) / (doc_freq + 0.5))
        score = idf * (BM25_K1 + 1) * tf / (tf + length_norm)
        matches = hits.groupBy("search_text", "msg_id").agg(
            count("*").cast("int").alias("matched_terms"), F.sum(score).alias("score")
        )
        top_matches = top_n_rows(
            matches, n, [desc_rounded("score"), "msg_id"], ["search_text"]
        )
        return top_matches.select(
            "search_text", "place", "msg_id", "matched_terms", "score"
        )
