"""Regex rules for detecting secrets and extracting candidates for the model to classify."""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

from mailscope.llm.convolution import CONTEXT_CHARS, ValueWithContext
from mailscope.llm.segments import merge_ranges

RULE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 6
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# A candidate is a long token of characters used in keys, or a shorter one in an assignment.
_LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_ASSIGNED_TOKEN_PATTERN = re.compile(
    r"""[:=] *["']?([A-Za-z0-9+/_.=-]{8,15})(?![A-Za-z0-9+/_.=-])"""
)


class Candidate(NamedTuple):
    """The span and context of a potential secret, and whether the rules already ``matched`` it."""

    start: int
    end: int
    matched: bool
    in_context: ValueWithContext


def find_matches_and_candidates(
    text: str,
) -> tuple[list[tuple[int, int, str]], list[Candidate]]:
    """Return the rule matches as ``(start, end, kind)`` tuples, along with all candidates.

    ``assign`` matches a credential keyword and its assigned value of six or more characters,
    ``access`` a cloud access key id, and ``hex`` a run of 24 or more lowercase hex digits.
    """
    token_spans = [token.span() for token in _LONG_TOKEN_PATTERN.finditer(text)]
    matches = [
        (*match.span(), kind)
        for kind, pattern in _KEY_PATTERNS.items()
        for span in token_spans
        for match in pattern.finditer(text, *span)
    ]
    if ":" in text or "=" in text:
        assignments = _ASSIGNMENT_PATTERN.finditer(text)
        matches += [
            (*m.span(), "assign")
            for m in assignments
            if len(m[2]) >= _MIN_ASSIGNED_CHARS
        ]
        token_spans = merge_ranges(
            token_spans
            + [token.span(1) for token in _ASSIGNED_TOKEN_PATTERN.finditer(text)]
        )

    matched_spans = merge_ranges([match[:2] for match in matches])
    candidates = []
    for start, end in token_spans:
        if value := text[start:end].rstrip("."):
            end = start + len(value)
            span_index = bisect_right(matched_spans, (start, len(text))) - 1
            is_matched = span_index >= 0 and matched_spans[span_index][1] >= end
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(Candidate(start, end, is_matched, (before, value, after)))
    return matches, candidates
