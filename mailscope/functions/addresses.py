"""Column expressions for email addresses and comma-separated address lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rtrim,
    split,
    substring_index,
    when,
)

from mailscope.functions.text import is_blank

# An address is letters, digits, '_', '.' and '-' on both sides of an '@'.
ADDRESS_PATTERN = r"[\w.-]+@[\w.-]+"


def extract_addresses(header: Column) -> Column:
    """Extract all address matches from a header, preserving order, case and duplicates.

    Matches inside display names are included, and ``a+tag@x.test`` gives ``tag@x.test``. A null
    header gives an empty array.
    """
    # The lookbehind anchors matches to word starts, keeping the search linear on very long words.
    pattern = rf"(?<![\w.-]){ADDRESS_PATTERN}"
    return regexp_extract_all(coalesce(header, lit("")), lit(pattern), 0)


def join_addresses(addresses: Column) -> Column:
    """Join an array of addresses with commas. An empty array gives null."""
    return nullif(array_join(addresses, ","), lit(""))


def split_addresses(address_list: Column) -> Column:
    """Split a comma-separated list without trimming. Null or empty input gives an empty array."""
    empty_array = array().cast("array<string>")
    return when(address_list != "", split(address_list, ",")).otherwise(empty_array)


def sender(from_addrs: Column) -> Column:
    """Return the first entry of a From list in lowercase, or null if that entry is blank."""
    first_address = substring_index(from_addrs, ",", 1)
    return when(~is_blank(first_address), lower(first_address))


def domain(address: Column) -> Column:
    """Return the lowercase text after the last ``@`` minus trailing dots, or ``""`` if no ``@``."""
    host = rtrim(lower(substring_index(address, "@", -1)), lit("."))
    return when(address.contains("@"), host).otherwise("")
