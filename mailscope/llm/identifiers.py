"""Spark expressions that detect email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from mailscope.llm.spans import find_all, let


@dataclass(frozen=True)
class IdentifierType:
    """A type of protected entity and the rules for detecting it.

    Attributes:
        kind: the type name. Upper-cased and in brackets, it is also the replacement text.
        pattern: regex for candidates. Invalid ones are dropped without retrying their substrings.
        entity: returns a candidate's canonical form, or null if it fails validation.
        marker: a substring of every match, used as a prefilter to skip the regex on most texts.
    """

    kind: str
    pattern: str
    entity: Callable[[Column], Column] = lower
    marker: str = ""

    def spans(self, text: Column) -> Column:
        """Return spans (``start``, ``end``, ``kind``, ``entity``, ``replacement``) in start order."""

        def to_span(match: Column) -> Column:
            replacement = lit(f"[{self.kind.upper()}]")
            return make_labelled_span(
                match, self.kind, self.entity(match["value"]), replacement
            )

        search_text = when(text.contains(self.marker), text).otherwise("")
        candidates = transform(find_all(search_text, self.pattern), to_span)
        return F.filter(candidates, lambda span: span["entity"].isNotNull())


def make_labelled_span(
    match: Column, kind: str, entity: Column, replacement: Column
) -> Column:
    """Convert a match to the span struct shared by all types of personal data."""
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        entity.alias("entity"),
        replacement.alias("replacement"),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _validate_ip_address(value: Column) -> Column:
    return when(
        forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255), value
    )


def _normalise_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    def validate_digits(digits: Column) -> Column:
        values = transform(split(reverse(digits), ""), luhn_value)
        passes_luhn = aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
        return when(length(digits).between(16, 19) & passes_luhn, digits)

    return let(_extract_digits(value), validate_digits)


def _normalise_phone_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: when(length(digits).between(8, 15), digits),
    )


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    IdentifierType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _validate_ip_address
    ),
    IdentifierType("card", r"[0-9](?:[\x20-]?[0-9])++", _normalise_card_number),
    IdentifierType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _normalise_phone_number, marker="+"
    ),
)
