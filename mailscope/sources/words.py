"""Read stop words and the noun dictionary from Parquet tables or WordNet database files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size, split, substring_index, trim

from mailscope.operators.tokens import Lexicon, default_stop_words
from mailscope.sources.filesystem import exists
from mailscope.sources.tables import read_table, table_path

WORD_TABLES = ("stop_words", "noun_lemmas", "noun_exceptions")
WORDNET_FILES = ("index.noun", "noun.exc")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word file into a ``word`` column, one row per line."""
    return spark.read.text(path).toDF("word")


def read_lexicon(
    spark: SparkSession,
    lexicon_dir: str | None = None,
    stop_words_path: str | None = None,
) -> Lexicon:
    """Load the lexicon from ``lexicon_dir``, adding any stop words from ``stop_words_path``.

    The directory contains either the three ``WORD_TABLES`` or the WordNet database files. With
    WordNet, the default English stop words are used, extended by an optional ``stop_words.txt``.
    Without a directory, the default stop words are used and words are not lemmatised.
    """
    stop_words_df = default_stop_words(spark)
    dictionary_dfs = ()
    if lexicon_dir and _contains_wordnet(spark, lexicon_dir):
        dictionary_dfs = read_wordnet(spark, lexicon_dir)
        custom_path = f"{lexicon_dir}/stop_words.txt"
        if exists(spark, custom_path):
            stop_words_df = stop_words_df.union(read_stop_words(spark, custom_path))
    elif lexicon_dir:
        stop_words_df, *dictionary_dfs = (
            read_table(spark, lexicon_dir, name) for name in WORD_TABLES
        )
    if stop_words_path:
        stop_words_df = stop_words_df.select("word").union(
            read_stop_words(spark, stop_words_path)
        )
    return Lexicon.build(spark, stop_words_df, *dictionary_dfs)


def list_lexicon_files(spark: SparkSession, lexicon_dir: str) -> list[str]:
    """Return the input paths required by :func:`read_lexicon`."""
    if _contains_wordnet(spark, lexicon_dir):
        return [f"{lexicon_dir}/{name}" for name in WORDNET_FILES]
    return [table_path(lexicon_dir, name) for name in WORD_TABLES]


def _contains_wordnet(spark: SparkSession, lexicon_dir: str) -> bool:
    return exists(spark, f"{lexicon_dir}/{WORDNET_FILES[0]}")


def read_wordnet(spark: SparkSession, wordnet_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read WordNet's nouns (``lemma``) and their irregular forms (``form``, ``lemma``)."""
    index_df, exceptions_df = (
        spark.read.text(f"{wordnet_dir}/{name}") for name in WORDNET_FILES
    )
    # Skip the licence header of the index file, whose lines start with a space.
    nouns_df = index_df.select(substring_index("value", " ", 1).alias("lemma")).filter(
        "lemma <> ''"
    )
    words = split(trim("value"), " ")
    lemmas = explode(F.slice(words, 2, size(words)))
    return nouns_df, exceptions_df.select(words[0].alias("form"), lemmas.alias("lemma"))
