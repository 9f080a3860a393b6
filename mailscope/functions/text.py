"""Column expressions that clean message text."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
)

# Unicode has no whitespace above U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Character classes for line terminators (Java's \v covers most of them) and for all whitespace.
_LINE_BREAK_PATTERN = r"[\v\x1c-\x1e]"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Space, tab and ASCII punctuation, except '@' and '.' so that addresses are preserved. Java matches
# a character class faster when it lists its characters than when it is composed of ranges.
_FILLER_CHARS = "".join(
    re.escape(char) for char in f" \t{string.punctuation}" if char not in "@."
)


def is_filled(text: Column) -> Column:
    """Return true if the text is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE_PATTERN}*+\z")


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_non_ascii(text: Column) -> Column:
    """Remove all characters above U+007F, so ``Café`` gives ``Caf``. Null gives ``""``."""
    return regexp_replace(coalesce(text, lit("")), r"[^\x00-\x7F]+", "")


def flatten_whitespace(text: Column) -> Column:
    """Collapse text to a single line.

    The text is split on line breaks and double spaces, and the segments are trimmed and joined
    with one space. A single tab inside a segment is preserved. Null gives ``""``.
    """
    lines = replace(coalesce(text, lit("")), lit("  "), lit("\n"))
    segments = transform(split(lines, _LINE_BREAK_PATTERN), trim_white_space)
    return array_join(array_remove(segments, ""), " ")


def clean_body(flat_text: Column) -> Column:
    """Replace punctuation in flattened text with spaces and remove non-ASCII characters.

    A run of ``n`` spaces, tabs and punctuation marks other than ``@`` and ``.`` becomes
    ``ceil(n / 4)`` spaces. The result is not trimmed.
    """
    return strip_non_ascii(regexp_replace(flat_text, f"[{_FILLER_CHARS}]{{1,4}}", " "))


def compose_message(subject: Column, body: Column) -> Column:
    """Concatenate the ASCII-only subject and the flattened, cleaned body, separated by a space."""
    return concat(
        strip_non_ascii(subject), lit(" "), clean_body(flatten_whitespace(body))
    )
