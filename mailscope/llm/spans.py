"""Spark expressions for finding, extracting and replacing text spans.

Offsets are zero-based code point positions, and end offsets are exclusive. Spark resolves an offset
by scanning the string from its start, and appends to an array by copying it. Texts and arrays are
therefore processed in blocks, to avoid quadratic time on long texts with many spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

SubstringFn = Callable[[Column, Column], Column]

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once in ``body``, even inside higher-order functions."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def find_all(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping match."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(text: Column, matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = F.slice(_scan(segment_lengths, operator.add), 2, size(matches))
        return when(size(matches) > 0, zip_with(matches, ends, make_span)).otherwise(
            array()
        )

    def find_spans(text: Column) -> Column:
        return let(
            regexp_extract_all(text, lit(pattern), 0),
            lambda matches: locate_matches(text, matches),
        )

    return let(text, find_spans)


def with_substring_fn(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a ``substring(start, end)`` function that slices ``text``."""

    def with_blocks(blocks: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            first_block = floor(start / _BLOCK_SIZE) + 1
            num_blocks = floor((end - start) / _BLOCK_SIZE) + 2
            covering_text = array_join(
                F.slice(blocks, first_block.cast("int"), num_blocks.cast("int")), ""
            )
            return substr(covering_text, start % _BLOCK_SIZE + 1, end - start)

        return body(substring)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0), with_blocks
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Overlapping spans get only the first one's."""
    return _rewrite_spans(
        text,
        spans,
        lambda span, prev_end: when(span["start"] >= prev_end, span["replacement"]),
    )


def blank_spans(text: Column, spans: Column) -> Column:
    """Overwrite the spans with spaces, preserving all offsets."""
    return _rewrite_spans(
        text,
        spans,
        lambda span, prev_end: repeat(
            lit(" "), span["end"] - _clamp_span_start(span, prev_end)
        ),
    )


def _clamp_span_start(span: Column, prev_end: Column) -> Column:
    return greatest(span["start"], prev_end)


def _rewrite_spans(
    text: Column, spans: Column, replace_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with ``replace_fn(span, prev_end)``.

    ``prev_end`` is the maximum end offset of the preceding spans. ``start`` must be the first
    struct field, because the spans are sorted by it.
    """

    def build_text(substring: SubstringFn, spans: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            return concat_ws(
                "",
                substring(prev_end, _clamp_span_start(span, prev_end)),
                replace_fn(span, prev_end),
            )

        segments = zip_with(spans, _scan(spans["end"], greatest), build_segment)
        return concat(
            array_join(segments, ""), substr(text, array_max(spans["end"]) + 1)
        )

    def rewrite_if_nonempty(spans: Column) -> Column:
        return when(
            size(spans) > 0,
            with_substring_fn(text, lambda substring: build_text(substring, spans)),
        ).otherwise(text)

    return let(sort_array(spans), rewrite_if_nonempty)


def _scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan of ``numbers`` using ``combine``, starting from 0."""

    def append_prefix(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def exclusive_scan(values: Column, initial: Column) -> Column:
        return F.slice(
            aggregate(values, array(initial), append_prefix), 1, size(values)
        )

    def reduce_block(block: Column) -> Column:
        return aggregate(block, lit(0), lambda acc, value: combine(acc, value))

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = let(
            transform(blocks, reduce_block),
            lambda totals: exclusive_scan(totals, lit(0)),
        )
        return flatten(zip_with(blocks, block_prefixes, exclusive_scan))

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    return let(let(numbers, split_into_blocks), scan_blocks)
