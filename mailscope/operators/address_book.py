"""Resolve display names for addresses from raw headers, since the message table is lossy."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    struct,
    trim,
    when,
)

from mailscope.functions.headers import extract_header_block, get_header_values
from mailscope.functions.mime import decode_encoded_words
from mailscope.functions.text import WHITE_SPACE, trim_white_space
from mailscope.operators.edges import RECIPIENT_HEADERS
from mailscope.operators.skew import salted_join
from mailscope.scratch import stage_as_parquet

# RFC 5322 quoted strings and comments. Comments support one level of nesting.
_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_COMMENT_PATTERN = r"\((?:[^()\\]++|\\.|\((?:[^()\\]++|\\.)*+\))*+\)"
# An entry ends at a comma, or at the colon or semicolon that delimits an address group.
_ENTRY_PATTERN = rf"(?:{_QUOTED_STRING_PATTERN}|<[^<>]*+>|[^,:;])++"
_NAME_AND_ADDRESS_PATTERN = rf"\A((?:{_QUOTED_STRING_PATTERN}|[^<])*+)<([^<>]*+)"


def extract_named_addresses(raw_df: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``email`` and ``name`` for each entry in the From, To, Cc and Bcc headers.

    Addresses are lowercased and stripped of trailing dots; ``+``, apostrophes and accents are
    preserved. Names are unquoted and decoded, and ``Last, First`` becomes ``First Last``. A name is
    null if it is empty or contains ``@``. Entries without an address are dropped.
    """
    header_blocks = raw_df.select(
        key, extract_header_block(col("raw_bytes"), keep_unicode=True).alias("block")
    )
    header_names = "from", *RECIPIENT_HEADERS
    header_values = concat(
        *(get_header_values(col("block"), name) for name in header_names)
    )
    unfolded = replace(col("value"), lit("\n"))
    entries = regexp_extract_all(
        regexp_replace(
            unfolded, f"({_QUOTED_STRING_PATTERN})|{_COMMENT_PATTERN}", "$1"
        ),
        lit(_ENTRY_PATTERN),
        0,
    )
    raw_name, angle_addr = (
        regexp_extract("entry", _NAME_AND_ADDRESS_PATTERN, group) for group in (1, 2)
    )
    address = when(col("entry").rlike(_NAME_AND_ADDRESS_PATTERN), angle_addr).otherwise(
        col("entry")
    )
    email = rtrim(lower(trim_white_space(address)), lit("."))
    return (
        header_blocks.select(key, explode(header_values).alias("value"))
        .select(key, explode(entries).alias("entry"))
        .select(key, email.alias("email"), _parse_display_name(raw_name).alias("name"))
        .filter(col("email").contains("@"))
    )


def _parse_display_name(raw_name: Column) -> Column:
    @arrow_udf("string")
    def decode_words(names: pa.Array) -> pa.Array:
        return pa.array(map(decode_encoded_words, names.to_pylist()), pa.string())

    unquoted = regexp_replace(raw_name, r'\\(.)|"', "$1")
    decoded = coalesce(decode_words(when(raw_name.contains("=?"), unquoted)), unquoted)
    normalized = trim(regexp_replace(decoded, f"[{WHITE_SPACE}]+", " "))
    name = trim(regexp_replace(normalized, r"\A([^,]*+),([^,]*+)\z", "$2 $1"))
    return when(~decoded.contains("@"), nullif(name, lit("")))


def build_address_book(raw_df: DataFrame, key: str) -> DataFrame:
    """Build one row per address in raw mail headers. Rows sharing a ``key`` count as one file.

    Returns ``email``, ``file_count`` (files containing the address), ``display_name`` (its most
    frequent name by file count) and ``main_email`` (the most frequent address with that name, or
    the address itself if it has no name). Ties go to the name or address that sorts first.
    """
    entries = stage_as_parquet(
        extract_named_addresses(raw_df, key).distinct(), "entries"
    )
    file_counts = entries.groupBy("email").agg(count_distinct(key).alias("file_count"))
    name_counts = (
        entries.filter(col("name").isNotNull()).groupBy("email", "name").count()
    )
    display_names = name_counts.groupBy("email").agg(
        _value_with_max("name", by="count").alias("display_name")
    )
    addresses = stage_as_parquet(
        file_counts.join(display_names, "email", "left"), "addresses"
    )

    has_name = col("display_name").isNotNull()
    person_aggs = _value_with_max("email", by="file_count").alias("main_email"), count(
        "*"
    ).alias("size")
    people = stage_as_parquet(
        addresses.filter(has_name).groupBy("display_name").agg(*person_aggs), "people"
    )
    named_df = salted_join(
        addresses.filter(has_name),
        people,
        ["display_name"],
        load="size",
        spread_by="email",
    )
    unnamed_df = addresses.filter(~has_name).withColumn("main_email", col("email"))
    return unnamed_df.unionByName(named_df.drop("size"))


def _value_with_max(value_col: str, by: str) -> Column:
    return F.min(struct(-col(by), value_col))[value_col]
