"""Standard-library reference parsers for mailboxes, MIME, HTML and delimited files."""

from __future__ import annotations

import csv
import email
import email.header
import email.utils
import gzip
import io
import re
import string
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser

ADDRESS_PATTERN = re.compile(r"[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+")


def make_mail(
    sender="ann@x.test", to="bob@x.test", subject="Hello", body="Some text\n", **headers
):
    """Build a synthetic raw message, omitting headers whose value is ``None``."""
    fields = {
        "Date": "Mon, 3 Jan 2022 10:00:00 +0000",
        "From": sender,
        "To": to,
        "Subject": subject,
    }
    fields.update({name.replace("_", "-"): value for name, value in headers.items()})
    header_block = "".join(
        f"{name}: {value}\n" for name, value in fields.items() if value is not None
    )
    return f"{header_block}\n{body}".encode()


def make_mailbox(messages) -> bytes:
    return b"".join(
        b"From a@x.test Mon Jan  3 10:00:00 2022\n" + raw + b"\n" for raw in messages
    )


def split_mailbox(data: bytes, lenient: bool = False) -> list[bytes]:
    lines = io.BytesIO(data).readlines()
    blank_lines = (b"\n", b"\r\n")
    starts = [
        i
        for i, line in enumerate(lines[:-1])
        if line.startswith(b"From ")
        and (
            i == 0
            or lines[i - 1] in blank_lines
            or lenient
            and re.search(rb" \d\d:\d\d", line)
        )
        and re.match(rb"[A-Za-z0-9-]+:", lines[i + 1])
    ]
    messages = [
        lines[start + 1 : end] for start, end in zip(starts, [*starts[1:], len(lines)])
    ]
    return [b"".join(msg[:-1] if msg[-1] in blank_lines else msg) for msg in messages]


def split_gzip_mailbox(compressed: bytes, lenient: bool = False) -> list[bytes]:
    try:
        return split_mailbox(gzip.decompress(compressed), lenient)
    except (OSError, EOFError, zlib.error):
        return []


class ReferenceMail:
    def __init__(self, raw: bytes, keep_unicode: bool = False):
        self.tree = email.message_from_bytes(
            bytes(b for b in raw if keep_unicode or b < 128)
        )

    def headers(self, name: str) -> list[str]:
        values = [value for key, value in self.tree.raw_items() if key.lower() == name]
        texts = [
            value.encode("ascii", "surrogateescape").decode(errors="replace")
            for value in values
        ]
        return [re.sub("[\r\n]", "", text).strip() for text in texts]

    def header(self, name: str) -> str | None:
        return next(iter(self.headers(name)), None)

    def addresses(self, name: str) -> list[str]:
        return ADDRESS_PATTERN.findall(self.header(name) or "")

    def subject(self) -> str | None:
        return _decode_encoded_words(self.header("subject"))

    def body(self, content_type: str = "text/plain") -> str | None:
        parts = list(self.tree.walk())
        message_parts = [
            part for part in parts if part.get_content_maintype() == "message"
        ]
        nested_ids = {
            id(nested) for parent in message_parts for nested in parent.walk()
        }
        for part in parts:
            is_body_part = (
                id(part) not in nested_ids
                and part.get_content_disposition() != "attachment"
            )
            if is_body_part and part.get_content_type() == content_type:
                text = _decode(
                    part.get_payload(decode=True), part.get_content_charset("utf-8")
                )
                return text.replace("\r\n", "\n")
        return None

    def fields(self) -> tuple:
        """Return the message table row: date, senders, recipients and cleaned text."""
        text = (
            strip_non_ascii(self.subject() or "")
            + " "
            + clean_text(flatten(html_to_text(self.body() or "")))
        )
        senders, recipients = (
            ",".join(self.addresses(name)) or None for name in ("from", "to")
        )
        return self.header("date"), senders, recipients, text


def extract_bundled_mail(raw: bytes) -> list[ReferenceMail]:
    """Return the message and its inline posts (headers only), recursing into attached messages."""
    messages = [ReferenceMail(raw)]
    for paragraph in re.split(r"\n\n+", messages[0].body() or ""):
        post = ReferenceMail(paragraph.encode())
        if post.headers("from") and post.headers("date") + post.headers("subject"):
            messages += [] if post.tree.get_payload() else [post]
    parts = [messages[0].tree]
    for part in parts:
        if part.get_content_type() == "message/rfc822":
            messages += extract_bundled_mail(part.get_payload(0).as_bytes())
        elif part.is_multipart():
            parts += part.get_payload()
    return messages


def address_book(raw_messages) -> list[tuple]:
    file_counts = Counter()
    name_counts = defaultdict(Counter)
    for raw in raw_messages:
        message, entries = ReferenceMail(raw, keep_unicode=True), set()
        values = [
            value
            for name in ("from", "to", "cc", "bcc")
            for value in message.headers(name)
        ]
        for name, address in email.utils.getaddresses(values, strict=False):
            name_parts = _decode_encoded_words(name).split(",")
            reordered = (
                " ".join(name_parts[::-1])
                if len(name_parts) == 2
                else ",".join(name_parts)
            )
            name = " ".join(reordered.split())
            if "@" in address:
                entries.add((address.lower().rstrip("."), "" if "@" in name else name))
        file_counts.update({address for address, _ in entries})
        for address, name in entries:
            name_counts[address].update([name] if name else [])

    def most_frequent(counts):
        return min(counts, key=lambda value: (-counts[value], value), default=None)

    addresses_by_name = defaultdict(dict)
    for address, count in file_counts.items():
        addresses_by_name[most_frequent(name_counts[address])][address] = count
    return [
        (address, count, name, most_frequent(addresses) if name else address)
        for name, addresses in addresses_by_name.items()
        for address, count in addresses.items()
    ]


def _decode_encoded_words(header_value: str | None) -> str | None:
    def decode_word(match):
        ((data, charset),) = email.header.decode_header(match[0])
        return _decode(data, charset)

    joined = header_value and re.sub(r"(?<=\?=)\s+(?==\?)", "", header_value)
    return joined and re.sub(r"=\?[^?]+\?[bBqQ]\?[^?]*\?=", decode_word, joined)


def _decode(data: bytes, charset: str) -> str:
    try:
        return data.decode(charset, "replace")
    except LookupError:
        return data.decode("utf-8", "replace")


class _HtmlTextExtractor(HTMLParser):
    text = ""

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.text += data


def html_to_text(html: str) -> str:
    parser = _HtmlTextExtractor()
    parser.feed(html)
    parser.close()
    return parser.text


def strip_non_ascii(text: str) -> str:
    return text.encode("ascii", "ignore").decode()


def flatten(text: str) -> str:
    return " ".join(filter(None, map(str.strip, text.replace("  ", "\n").splitlines())))


def clean_text(text: str) -> str:
    chars_to_replace = set(string.punctuation + "\t") - set("@.")
    replaced = text.translate({ord(char): " " for char in chars_to_replace})
    return strip_non_ascii(
        re.sub(" +", lambda match: " " * -(-len(match[0]) // 4), replaced)
    )


def parse_delimited_records(
    text: str, separator: str, header: list[str]
) -> list[list[str]]:
    """Parse records, skipping empty lines and headers.

    A record with an unclosed quote is dropped along with the rest of the input.
    """
    csv.field_size_limit(1 << 30)
    *records, _ = csv.reader(
        io.StringIO(text + "\nend", newline="\n"), delimiter=separator
    )
    return [record for record in records if record and record != header]
