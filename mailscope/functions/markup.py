"""Convert HTML to plain text. Only character references need Python, for its entity table."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, regexp_replace, when

# Matches the attributes after a tag name. A '>' inside a quoted value does not close the tag.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG_PATTERN = rf"(?>/?[a-z][^\s/>]*+{_ATTRIBUTES_PATTERN}|[/!?][^>]*+)"
# This pattern behaves the same in Java and Python; ``(?!.)`` matches the end of input in both.
# An unterminated tag is also matched, to avoid rescanning it, and restored by the replacement.
_MARKUP_PATTERN = (
    rf"(?is)<(?:(script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}>.*?(?:</\1(?=[\s/>])[^>]*+>?|(?!.))"
    rf"|!--(?:-?>|.*?(?:--!?>|(?!.)))|{_TAG_PATTERN}>)|(<{_TAG_PATTERN}(?!.))"
)
# Replaces markup until character references are decoded, since a reference must not span a tag.
# The placeholder is itself markup, so it cannot collide with the remaining text.
_MARKUP_PLACEHOLDER = "<!>"
_CHAR_REFERENCE_PATTERN = re.compile(
    r"&#(?:[xX]([0-9a-fA-F]+)|0*([0-9]+));?|&[A-Za-z0-9]*;?"
)


def _decode_char_reference(reference: re.Match[str]) -> str:
    hexadecimal, decimal = reference.groups()
    if hexadecimal is None and decimal is None:
        return html.unescape(reference[0])
    # Eight significant digits already exceed the Unicode range; ``int`` rejects thousands of them.
    code_point = int(hexadecimal, 16) if hexadecimal else int(decimal[:8])
    # Python drops references to control characters and noncharacters, which HTML5 keeps.
    return html.unescape(f"&#x{code_point:x};") or chr(code_point)


def _remove_placeholders_and_unescape(text: str | None) -> str | None:
    return text and "".join(
        _CHAR_REFERENCE_PATTERN.sub(_decode_char_reference, segment)
        for segment in text.split(_MARKUP_PLACEHOLDER)
    )


def strip_markup(source: str | None) -> str | None:
    """Extract the text of an HTML string in plain Python; see :func:`html_to_text`."""
    return source and _remove_placeholders_and_unescape(
        re.sub(_MARKUP_PATTERN, rf"{_MARKUP_PLACEHOLDER}\2", source, flags=re.ASCII)
    )


def html_to_text(source: Column) -> Column:
    """Drop scripts, styles, comments and tags, and decode character references once.

    The remaining text is joined with no separator, so ``<p>one</p><p>two</p>`` gives ``onetwo``.
    Anything that looks like a tag is removed, including ``<ann@x.test>``. An unterminated tag is
    kept as text.
    """

    @arrow_udf("string")
    def decode_references(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_placeholders_and_unescape, texts.to_pylist()), pa.string()
        )

    with_placeholders = when(
        source.contains("&"),
        regexp_replace(source, _MARKUP_PATTERN, f"{_MARKUP_PLACEHOLDER}$2"),
    )
    return coalesce(
        decode_references(with_placeholders),
        regexp_replace(source, _MARKUP_PATTERN, "$2"),
    )
