"""Tokenisation, stop word removal and lemmatisation of message text for topic modelling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from mailscope.functions.words import (
    DEFAULT_STOP_WORDS,
    compute_filtered_offsets,
    remove_stop_words,
    tokenize,
    tokenize_batch,
)
from mailscope.operators.messages import has_text
from mailscope.operators.skew import salted_join
from mailscope.scratch import stage_as_parquet
from mailscope.session import MAX_LEXICON_WORDS

# WordNet's rules for English nouns, as (inflected suffix, base form suffix) pairs.
NOUN_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)
# A lexicon with only stop words is inlined in the query as literals, up to this many words.
_MAX_LITERAL_WORDS = 1_000


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return the built-in stop words as a DataFrame (``word``) that a union can extend."""
    return spark.createDataFrame(pa.table({"word": DEFAULT_STOP_WORDS}))


def build_lemma_table(
    nouns: DataFrame, exceptions: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table from each inflected ``form`` to its ``lemma``, where they differ.

    A word's candidate lemmas are the word itself and its entries in ``exceptions`` (``form``,
    ``lemma``) or, if it has none, the results of ``NOUN_SUFFIX_RULES``. The shortest candidate in
    ``nouns`` (``lemma``) is selected; ties prefer the word itself, then lexicographic order.
    Applying the rules in reverse to the nouns generates every form without scanning any text.
    """
    lemma = col("lemma")
    inflections = [
        when(
            lemma.endswith(base_suffix),
            regexp_replace(lemma, rf"{base_suffix}\z", suffix),
        )
        for suffix, base_suffix in NOUN_SUFFIX_RULES
    ]
    candidates = nouns.select(
        explode(array(*inflections)).alias("form"), lemma
    ).dropna()
    if exceptions is not None:
        valid_exceptions = exceptions.select("form", "lemma").join(
            nouns, "lemma", "left_semi"
        )
        candidates = candidates.join(exceptions, "form", "left_anti").unionByName(
            valid_exceptions
        )
    sort_key = struct(length(lemma), lemma != col("form"), lemma)
    return (
        candidates.unionByName(nouns.select(lemma.alias("form"), lemma))
        .groupBy("form")
        .agg(F.min(sort_key)["lemma"].alias("lemma"))
        .filter(col("form") != lemma)
    )


@dataclass(frozen=True)
class Lexicon:
    """Token lookup table for removing stop words and lemmatising the remaining words.

    Attributes:
        rewrites: maps ``form`` to ``lemma``, which is null for a stop word.
        in_memory: the same rows as an Arrow table, or None if too large to broadcast.
    """

    rewrites: DataFrame
    in_memory: pa.Table | None

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        stop_words: DataFrame | None = None,
        nouns: DataFrame | None = None,
        exceptions: DataFrame | None = None,
    ) -> Lexicon:
        """Build a lexicon from stop word, noun and exception tables.

        Args:
            spark: the Spark session.
            stop_words: ``word``, case-insensitive but not trimmed. Replaces the default English list.
            nouns: dictionary with a ``lemma`` column. If omitted, words are not lemmatised.
            exceptions: ``form`` and ``lemma`` of irregular nouns.
        """
        if stop_words is None:
            stop_words = default_stop_words(spark)
        stop_forms = stop_words.select(lower("word").alias("form")).dropna()
        rewrites = stop_forms.distinct().withColumn("lemma", lit(None).cast("string"))
        if nouns is not None:
            lemmas = build_lemma_table(nouns, exceptions).join(
                stop_forms, "form", "left_anti"
            )
            rewrites = rewrites.union(lemmas)
        max_words = MAX_LEXICON_WORDS.get(spark)
        collected = rewrites.limit(max_words + 1).toArrow()
        return cls(rewrites, collected if len(collected) <= max_words else None)

    def apply(self, tokens: DataFrame) -> DataFrame:
        """Apply the lexicon to ``words``, preserving order, duplicates and empty arrays."""
        if self.in_memory is None:
            return _rewrite_with_join(tokens, self.rewrites)
        if self._is_broadcast:
            words = _rewrite_with_udf(col("words"), self._shared)
        else:
            words = remove_stop_words(col("words"), self.in_memory["form"].to_pylist())
        return tokens.withColumn("words", words)

    def words_of(self, rows: DataFrame, text: Column, keep: Sequence[str]) -> DataFrame:
        """Tokenise ``text`` and apply the lexicon, returning the ``keep`` columns and ``words``."""
        if self._is_broadcast:
            return rows.select(
                *keep, _tokenize_and_rewrite(text, self._shared).alias("words")
            )
        return self.apply(rows.select(*keep, tokenize(text).alias("words")))

    @property
    def _is_broadcast(self) -> bool:
        table = self.in_memory
        if table is None:
            return False
        return table["lemma"].null_count < len(table) or len(table) > _MAX_LITERAL_WORDS

    @cached_property
    def _shared(self) -> Broadcast[pa.Table]:
        return self.rewrites.sparkSession.sparkContext.broadcast(self.in_memory)


def _rewrite_with_udf(words: Column, rewrites: Broadcast[pa.Table]) -> Column:
    """Rewrite words with a vectorised lookup. Unlike a join, this needs no explode and regroup."""

    @arrow_udf("array<string>")
    def rewrite_words(word_lists: pa.Array) -> pa.Array:
        return _apply_rewrites(word_lists, rewrites.value)

    return rewrite_words(words)


def _tokenize_and_rewrite(text: Column, rewrites: Broadcast[pa.Table]) -> Column:
    """Tokenise and rewrite in one UDF, as text is much cheaper to send to Python than tokens."""

    @arrow_udf("array<string>")
    def rewrite_texts(texts: pa.Array) -> pa.Array:
        return _apply_rewrites(tokenize_batch(texts), rewrites.value)

    return rewrite_texts(text.cast("string"))


def _apply_rewrites(word_lists: pa.Array, rewrites: pa.Table) -> pa.Array:
    forms, lemmas = (column.combine_chunks() for column in rewrites.columns)
    words = word_lists.flatten().dictionary_encode()
    form_indices = pc.index_in(words.dictionary, forms.cast(words.dictionary.type))
    rewritten = pc.if_else(
        form_indices.is_null(), words.dictionary, lemmas.take(form_indices)
    )
    keep_mask = rewritten.is_valid().take(words.indices)
    offsets = compute_filtered_offsets(word_lists, keep_mask)
    return pa.ListArray.from_arrays(
        offsets, rewritten.take(words.indices.filter(keep_mask))
    )


def _rewrite_with_join(tokens: DataFrame, rewrites: DataFrame) -> DataFrame:
    """Rewrite words with a join, which supports any lexicon size but shuffles every word."""
    rows = stage_as_parquet(
        tokens.withColumn("_row", monotonically_increasing_id()), "tokens"
    )
    words = rows.select("_row", posexplode("words").alias("position", "form"))
    form_counts = words.groupBy("form").count()
    joined_forms = form_counts.join(
        rewrites.withColumn("listed", lit(True)), "form", "left"
    )
    rewritten = when(col("listed"), col("lemma")).otherwise(col("form"))
    lookup = stage_as_parquet(
        joined_forms.select("form", "count", rewritten.alias("word")).dropna(), "forms"
    )
    regrouped = (
        salted_join(words, lookup, ["form"], load="count", spread_by="_row")
        .groupBy("_row")
        .agg(
            sort_array(collect_list(struct("position", "word")))["word"].alias("words")
        )
    )
    all_rows = rows.drop("words").join(regrouped, "_row", "left")
    return all_rows.withColumn("words", coalesce("words", array())).select(
        *tokens.columns
    )


def prepare_tokens(
    messages: DataFrame, lexicon: Lexicon, keep: Sequence[str] = ("msg_id",)
) -> DataFrame:
    """Tokenise each message that has text into ``words``, remove stop words and lemmatise.

    Stop words are removed before lemmatisation, so an inflected stop word is kept as its lemma.
    """
    return lexicon.words_of(messages.filter(has_text()), col("message"), keep)
