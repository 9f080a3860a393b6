"""Split email digests into their individual messages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from email.message import Message

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from mailscope.functions.markup import strip_markup
from mailscope.functions.mime import (
    extract_body_text,
    describe_defects,
    iter_leaf_parts,
    parse_mime_message,
    decode_subject,
)
from mailscope.operators.messages import message_fields

_MEMBER_FIELDS = (
    "origin date_header from_header to_header subject body parse_error".split()
)

_HEADER_LINE_PATTERN = r"[A-Za-z][\w-]*+:.*+\n(?:[ \t]++\S.*+\n)*+"
# Matches a standalone header block after a blank line or a separator line of hyphens (RFC 1153).
# The trailing blank line is not consumed, since the next match may start with it.
_HEADER_BLOCK_PATTERN = re.compile(
    rf"(?:^-{{3,}}+ *+\n++|^\n|\A)((?:{_HEADER_LINE_PATTERN})++)(?=\n|\Z)",
    re.ASCII | re.MULTILINE,
)


def _build_member_row(
    origin: str, headers: Message, body: str | None
) -> tuple[str | None, ...]:
    fields = headers["Date"], headers["From"], headers["To"], decode_subject(headers)
    return origin, *fields, strip_markup(body), describe_defects(headers)


def _extract_members(message: Message, origin: str) -> Iterator[tuple[str | None, ...]]:
    body = extract_body_text(message) or ""
    headers, start = message, 0
    for match in _HEADER_BLOCK_PATTERN.finditer(body):
        embedded_headers = parse_mime_message(match[1].encode())
        # Require two known headers so that body text like "From: me" is not parsed as a message.
        if "From" in embedded_headers and (
            "Date" in embedded_headers or "Subject" in embedded_headers
        ):
            yield _build_member_row(origin, headers, body[start : match.start()])
            origin = "digest"
            headers = embedded_headers
            start = match.end()
    yield _build_member_row(origin, headers, body[start:])
    for part in iter_leaf_parts(message):
        if part.get_content_type() == "message/rfc822":
            yield from _extract_members(part.get_payload(0), "attachment")


def _safe_extract_members(raw: bytes) -> list[tuple[str | None, ...]]:
    try:
        return list(_extract_members(parse_mime_message(raw), "mailbox"))
    except Exception as error:
        # Malicious input can raise almost any exception, and one message must not fail the job.
        return [("mailbox", None, None, None, None, None, ascii(error))]


def split_digests(raw: DataFrame) -> DataFrame:
    """Parse raw mail into the message table, adding one row per embedded message.

    ``member_no`` 0 is the outer message, excluding the text of its members. ``origin`` is
    ``mailbox`` for the outer message, ``digest`` for one inlined with its own headers, or
    ``attachment``. A malformed message has a ``parse_error`` and still yields at least one row.
    """

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: string' for name in _MEMBER_FIELDS)}>>"
    )
    def extract_bundled_mail(messages: pa.Array) -> pa.Array:
        members = [_safe_extract_members(message.as_py()) for message in messages]
        member_type = pa.struct([(name, pa.string()) for name in _MEMBER_FIELDS])
        return pa.array(members, pa.list_(member_type))

    passthrough_cols = [name for name in raw.columns if name != "raw_bytes"]
    members = raw.select(
        *passthrough_cols,
        posexplode(extract_bundled_mail("raw_bytes")).alias("member_no", "member"),
    )
    return members.select(*passthrough_cols, "member_no", "member.*").select(
        *passthrough_cols, "member_no", "origin", *message_fields(), "parse_error"
    )
