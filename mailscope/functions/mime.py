"""Decode the subject and body of raw messages with Python's ``email`` package."""

from __future__ import annotations

import email
import email.errors
import email.header
import email.policy
import hashlib
import re
from collections.abc import Iterator
from email.message import Message

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from mailscope.functions.markup import strip_markup

_CONTENT_FIELDS = ("subject", "body", "body_source", "parse_error")
_NON_ASCII_BYTES = bytes(range(128, 256))
_ENCODED_WORD_PATTERN = r"=\?[!->@-~]+\?[bBqQ]\?[\t ->@-~]*\?="
_ENCODED_WORD_RUN_PATTERN = re.compile(
    rf"{_ENCODED_WORD_PATTERN}(?:[ \t]*{_ENCODED_WORD_PATTERN})*"
)


class _PlainHeaderPolicy(email.policy.Compat32):
    """Policy that returns headers as unfolded, trimmed text, decoding raw bytes as UTF-8."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        if not value.isascii():
            value = value.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return value.replace("\r", "").replace("\n", "").strip()


class _OpaqueAttachmentMessage(Message):
    """Message class that makes the parser keep attached messages as their original bytes."""

    def get_content_type(self) -> str:
        content_type = self.declared_type()
        return (
            "application/octet-stream"
            if content_type.startswith("message/")
            else content_type
        )

    def declared_type(self) -> str:
        return super().get_content_type()


_POLICY = _PlainHeaderPolicy()


def parse_mime_message(raw: bytes, keep_unicode: bool = False) -> Message:
    """Parse one message, first removing non-ASCII bytes unless ``keep_unicode`` is set."""
    data = raw if keep_unicode else raw.translate(None, _NON_ASCII_BYTES)
    return email.message_from_bytes(data, policy=_POLICY)


def _decode_bytes(data: bytes, charset: str | None) -> str:
    try:
        text = data.decode(charset or "utf-8", "replace")
        # Codecs such as UTF-7 can yield lone surrogates, which cannot be stored in a table.
        text.encode("utf-8")
    except (LookupError, ValueError):
        return data.decode("utf-8", "replace")
    return text


def _decode_encoded_words(run: re.Match[str]) -> str:
    try:
        words = email.header.decode_header(run[0])
    except email.errors.HeaderParseError:
        return run[0]
    return "".join(
        _decode_bytes(data, charset and charset.split("*")[0])
        for data, charset in words
    )


def decode_encoded_words(text: str | None) -> str | None:
    """Decode the RFC 2047 encoded words in header text."""
    return text and _ENCODED_WORD_RUN_PATTERN.sub(_decode_encoded_words, text)


def decode_subject(message: Message) -> str | None:
    """Return the subject with its encoded words decoded, or ``None`` if it is missing."""
    return decode_encoded_words(message["Subject"])


def iter_leaf_parts(part: Message) -> Iterator[Message]:
    """Yield the leaf MIME parts of a message in order. An attached message counts as one part."""
    if part.is_multipart() and part.get_content_maintype() == "multipart":
        for child in part.get_payload():
            yield from iter_leaf_parts(child)
    else:
        yield part


def _find_body_part(message: Message, content_type: str) -> Message | None:
    inline_parts = (
        part
        for part in iter_leaf_parts(message)
        if part.get_content_disposition() != "attachment"
    )
    return next(
        (part for part in inline_parts if part.get_content_type() == content_type), None
    )


def extract_body_text(message: Message, content_type: str = "text/plain") -> str | None:
    """Return the decoded text of the first non-attachment part of this type, or ``None``."""
    if (part := _find_body_part(message, content_type)) is None:
        return None
    text = _decode_bytes(part.get_payload(decode=True), part.get_content_charset())
    return text.replace("\r\n", "\n")


def describe_defects(message: Message) -> str | None:
    """Return the comma-separated names of the parser defects recorded so far, or ``None``."""
    defects = {
        type(defect).__name__ for part in message.walk() for defect in part.defects
    }
    return ", ".join(sorted(defects)) or None


def _parse_content(
    raw: bytes, full_text: bool, without_markup: bool
) -> dict[str, str | None]:
    content: dict[str, str | None] = {"body_source": "none"}
    try:
        message = parse_mime_message(raw, keep_unicode=full_text)
        content["subject"] = decode_subject(message)
        if (body := extract_body_text(message)) is not None:
            content.update(
                body=strip_markup(body) if without_markup else body, body_source="plain"
            )
        elif (
            full_text and (body := extract_body_text(message, "text/html")) is not None
        ):
            content.update(body=strip_markup(body), body_source="html")
        content["parse_error"] = describe_defects(message)
    except Exception as error:
        # Malformed or malicious mail can raise almost anything; one message must not fail the job.
        content["parse_error"] = ascii(error)
    return content


def extract_mime_content(
    raw_bytes: Column,
    *,
    full_text: bool = False,
    without_markup: bool = False,
    copy_key: Column | None = None,
) -> Column:
    """Decode raw mail into a struct of ``subject``, ``body``, ``body_source``, ``parse_error``.

    The body is the first non-attachment plain-text part, and ``body_source`` indicates whether
    one was found (``plain``) or not (``none``). For a malformed message, ``parse_error`` describes
    the problem and the other fields hold whatever could be parsed.

    Args:
        raw_bytes: one MIME message per row.
        full_text: keep non-ASCII bytes, and fall back to the text of the HTML part (``html``).
        without_markup: also strip HTML markup from a plain-text body.
        copy_key: a deduplication key shared only by copies of the same message. Within an Arrow
            batch, only the first row for each key is decoded; the others give null.
    """

    @arrow_udf(", ".join(f"{name} string" for name in _CONTENT_FIELDS))
    def decode_mime(messages: pa.Array, *key_arrays: pa.Array) -> pa.Array:
        rows, seen_keys = [], set()
        for raw, key in zip(
            messages, key_arrays[0].to_pylist() if key_arrays else range(len(messages))
        ):
            if key in seen_keys:
                rows.append(None)
            else:
                seen_keys.add(key)
                rows.append(
                    _parse_content(raw.as_py() or b"", full_text, without_markup)
                )
        return pa.array(
            rows, pa.struct([(name, pa.string()) for name in _CONTENT_FIELDS])
        )

    key_cols = [] if copy_key is None else [copy_key]
    # Mark the UDF nondeterministic, or Spark pushes text filters below it and decodes rows twice.
    return decode_mime.asNondeterministic()(raw_bytes, *key_cols)


def _has_plain_body(raw: bytes) -> bool:
    try:
        return _find_body_part(parse_mime_message(raw), "text/plain") is not None
    except Exception:
        # Malformed mail can raise almost anything, and then has no body in the message table too.
        return False


def has_plain_body(raw_bytes: Column) -> Column:
    """Check if :func:`extract_mime_content` would find a plain-text body, without decoding it."""

    @arrow_udf("boolean")
    def find_plain_body(messages: pa.Array) -> pa.Array:
        return pa.array(
            [_has_plain_body(raw.as_py() or b"") for raw in messages], pa.bool_()
        )

    return find_plain_body(raw_bytes)


def _list_attachments(raw: bytes) -> list[tuple[str | int | None, ...]]:
    attachments = []
    try:
        for part in iter_leaf_parts(
            email.message_from_bytes(raw, _OpaqueAttachmentMessage, policy=_POLICY)
        ):
            content_type, filename = part.declared_type(), decode_encoded_words(
                part.get_filename()
            )
            is_body = content_type in (
                "text/plain",
                "text/html",
            ) or content_type.startswith("multipart/")
            if is_body and part.get_content_disposition() != "attachment":
                continue
            filename = filename and filename.encode(errors="replace").decode()
            payload = part.get_payload(decode=True)
            attachments.append(
                (
                    filename,
                    content_type,
                    len(payload),
                    hashlib.sha256(payload).hexdigest(),
                    None,
                )
            )
    except Exception as error:
        # Malformed or malicious mail can raise almost anything; one message must not fail the job.
        attachments.append((None, None, None, None, ascii(error)))
    return attachments


def extract_mime_attachments(raw_bytes: Column) -> Column:
    """Extract attachment metadata as an array of ``name, content_type, size_bytes, sha256, error``.

    Size and checksum refer to the decoded file, or to the raw bytes of an attached message. If
    parsing fails partway, the array ends with an entry that has only ``error`` set.
    """
    fields = {"name": "string", "content_type": "string", "size_bytes": "int64"}
    fields |= {"sha256": "string", "error": "string"}
    result_type = pa.list_(pa.struct(fields))

    @arrow_udf(from_arrow_type(result_type))
    def list_attachments(messages: pa.Array) -> pa.Array:
        return pa.array(
            [_list_attachments(raw.as_py() or b"") for raw in messages], result_type
        )

    return list_attachments(raw_bytes)
