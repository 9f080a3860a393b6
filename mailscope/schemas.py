"""Schema definitions for the library's input tables."""

from __future__ import annotations

MAILBOX_SCHEMA = "mailbox_id bigint, file_path string, gzip_bytes binary"
EML_FILE_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp, raw_bytes binary"
# Address fields hold a comma-separated list of the addresses found in a header.
MESSAGE_FIELDS_SCHEMA = (
    "date_header string, from_addrs string, to_addrs string, message string"
)
MESSAGE_COLUMNS = ("date_header", "from_addrs", "to_addrs", "message")
MESSAGE_SCHEMA = f"msg_id bigint, {MESSAGE_FIELDS_SCHEMA}"
EDGE_SCHEMA = "edge_id bigint, src string, dst string"

TABLE_SCHEMAS = {
    "mailboxes": MAILBOX_SCHEMA,
    "list_mailboxes": MAILBOX_SCHEMA,
    "eml_files": EML_FILE_SCHEMA,
    "mail_messages": MESSAGE_SCHEMA,
    "mail_edges": EDGE_SCHEMA,
    "csv_exports": "export_id bigint, layout string, csv_text string",
    "stop_words": "word string, origin string",
    "noun_lemmas": "lemma string",
    "noun_exceptions": "form string, lemma string",
    "pages": "page_id bigint, html string",
    "documents": "doc_id bigint, text string",
}
