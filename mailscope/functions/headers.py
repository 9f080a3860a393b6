"""Expressions that read the headers of raw mail.

They are all built-in functions, so a job that needs no body never starts a Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
)

from mailscope.functions.text import strip_non_ascii, trim_white_space

# Everything from the first line that is no header, continuation or envelope line.
_BODY_PATTERN = r"(?sdm)^(?![!-9;-~]*+:|[ \t]|From ).*"


def extract_header_block(raw_bytes: Column, keep_unicode: bool = False) -> Column:
    """The header lines of a raw message as text, with LF line ends.

    Bytes above 127 are deleted, or with ``keep_unicode`` read as UTF-8, bad ones as U+FFFD.
    """
    head = raw_bytes.cast("string")
    for empty_line in ("\n\n", "\n\r\n"):
        head = substring_index(head, empty_line, 1)
    head = make_valid_utf8(head) if keep_unicode else strip_non_ascii(head)
    for line_end in ("\r\n", "\r"):
        head = replace(head, lit(line_end), lit("\n"))
    return regexp_replace(head, _BODY_PATTERN, "")


def get_header_values(block: Column, name: str) -> Column:
    """The values of every header called ``name``, in any case, still folded and untrimmed."""
    pattern = rf"(?idm)^{re.escape(name)}:(.*+(?:\n[ \t].*+)*+)"
    return regexp_extract_all(block, lit(pattern), 1)


def get_header_value(block: Column, name: str) -> Column:
    """The unfolded, trimmed value of the first header called ``name``, or null without one."""
    folded = get(get_header_values(block, name), 0)
    return trim_white_space(replace(folded, lit("\n")))


def has_non_ascii(raw_bytes: Column) -> Column:
    """True if any byte is above 127."""
    return ~raw_bytes.cast("string").rlike(r"\A[\x00-\x7F]*+\z")
