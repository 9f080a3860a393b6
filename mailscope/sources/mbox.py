"""Read gzip-compressed or uncompressed mbox files into one row per message."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    zeroifnull,
)

from mailscope.scratch import stage_as_parquet
from mailscope.session import MAX_WHOLE_FILE_BYTES
from mailscope.sources.listing import ArrowStorage, list_files

# One task writes a whole mailbox. Cap rows per file so reads stay parallel at any compression ratio.
RAW_TABLE_OPTIONS = {
    "maxRecordsPerFile": "50000",
    "parquet.enable.dictionary#raw_bytes": "false",
}

_READ_BUFFER_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 64
_CHUNK_BYTES = 8 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_SPLIT_BYTES = 128 << 20
_MAX_BROADCAST_KEYS = 100_000
# Other errors are storage failures, not corrupt files, and must propagate so Spark retries the task.
_DECOMPRESSION_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

# An envelope is a 'From ' line directly before a header line. Strict mode requires a preceding
# empty line; loose mode also accepts an envelope line that has a sender and a time of day.
_AFTER_EMPTY_LINE = rb"(?<=\n\nFrom )|(?<=\n\r\nFrom )"
_SENDER_AND_TIME = rb"(?=\S++ [^\n]*?\d\d:\d\d)"
_ENVELOPE = rb"\nFrom (?:%b)[^\n]*+\n(?=[A-Za-z0-9-]++:)"
_STRICT_ENVELOPE = re.compile(_ENVELOPE % _AFTER_EMPTY_LINE)
_LOOSE_ENVELOPE = re.compile(_ENVELOPE % (_AFTER_EMPTY_LINE + b"|" + _SENDER_AND_TIME))


@dataclass(frozen=True)
class MboxReadResult:
    """The result of reading a set of mailboxes.

    Attributes:
        messages: the mailbox key, zero-based ``msg_no`` and unmodified ``raw_bytes`` per message.
        unreadable: the key and ``error`` of each mailbox that fails to decompress completely.
        size_bytes: the approximate uncompressed size of the mail data.
    """

    messages: DataFrame
    unreadable: DataFrame
    size_bytes: int

    def balanced(self) -> DataFrame:
        """Return the messages, repartitioned if the input is too small to keep all cores busy."""
        num_cores = self.messages.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(num_cores, self.size_bytes // _MIN_BYTES_PER_TASK)
        if num_partitions < 2 or self.size_bytes > num_cores * _SPLIT_BYTES:
            return self.messages
        return self.messages.repartition(
            num_partitions, *self.messages.drop("raw_bytes").columns
        )


def read_mbox(spark: SparkSession, path: str, *, loose: bool = False) -> MboxReadResult:
    """Read the mailboxes at or below ``path``, keyed by their ``path``.

    Files named ``*.mbox`` are read as uncompressed and all others as gzip. Files are streamed with
    Arrow, so a mailbox need not fit in memory, and large uncompressed ones are split across tasks.
    With ``loose``, an envelope line can start a message without a preceding empty line.
    """
    files_df = list_files(spark, path)
    max_bytes = MAX_WHOLE_FILE_BYTES.get(spark)
    small_df = files_df.filter(col("size") <= max_bytes)
    large_df = files_df.filter(col("size") > max_bytes)
    if large_df.isEmpty():
        return _extract_messages(small_df, large_df.limit(0), "path", loose)
    is_uncompressed = col("path").endswith(".mbox")
    splits_df = _plan_splits(
        large_df.filter(is_uncompressed), max(max_bytes, _MIN_SPLIT_BYTES), loose
    )
    small_df = small_df.unionByName(splits_df, allowMissingColumns=True)
    return _extract_messages(small_df, large_df.filter(~is_uncompressed), "path", loose)


def _plan_splits(files_df: DataFrame, piece_bytes: int, loose: bool) -> DataFrame:
    """Split uncompressed mailboxes at envelopes into (``path``, ``start``, ``stop``, ``first_no``)."""

    def repartition_per_row(df: DataFrame) -> DataFrame:
        return df.repartition(max(df.count(), 1))

    starts = explode(sequence(lit(0), col("size") - 1, lit(piece_bytes))).alias("start")
    splits_df = repartition_per_row(files_df.select("path", starts)).mapInArrow(
        partial(_align_and_count_splits, piece_bytes, loose),
        "path string, start long, stop long, messages long",
    )
    file_window = Window.partitionBy("path").orderBy("start")
    message_offset = F.sum("messages").over(file_window) - col("messages")
    non_empty_df = stage_as_parquet(splits_df, "pieces").filter(col("messages") > 0)
    return repartition_per_row(
        non_empty_df.select("path", "start", "stop", message_offset.alias("first_no"))
    )


def _align_and_count_splits(
    piece_bytes: int, loose: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    storage = ArrowStorage()
    for split in (row for batch in batches for row in batch.to_pylist()):
        with storage.open_seekable(split["path"]) as file:
            split["stop"] = _find_next_envelope(
                file, split["start"] + piece_bytes, loose
            )
            split["start"] = split["start"] and _find_next_envelope(
                file, split["start"], loose
            )
        split["messages"] = sum(
            1 for _ in split_messages(_read_chunks(storage, split), loose)
        )
        yield pa.RecordBatch.from_pylist([split])


def _find_next_envelope(file: pa.NativeFile, position: int, loose: bool) -> int:
    """Return the offset of the first envelope at or after ``position``, or the file size if none."""
    envelope_pattern = _LOOSE_ENVELOPE if loose else _STRICT_ENVELOPE
    # Start three bytes early so the pattern can match the preceding line ending and empty line.
    buffer_offset, buffer = position - 3, b""
    while buffer_offset + len(buffer) < file.size():
        buffer += file.read_at(
            max(len(buffer), _READ_BUFFER_BYTES), buffer_offset + len(buffer)
        )
        if match := envelope_pattern.search(buffer, 2):
            return buffer_offset + match.start() + 1
    return file.size()


def read_mbox_column(
    df: DataFrame, key: str, gzip_column: str, *, loose: bool = False
) -> MboxReadResult:
    """Read gzip mailboxes from a binary column. The ``key`` column must be unique per mailbox."""
    mailboxes_df = df.select(key, col(gzip_column).alias("content"))
    is_small = octet_length("content") <= MAX_WHOLE_FILE_BYTES.get(df.sparkSession)
    return _extract_messages(
        mailboxes_df.filter(is_small), mailboxes_df.filter(~is_small), key, loose
    )


def _extract_messages(
    small_df: DataFrame, large_df: DataFrame, key: str, loose: bool
) -> MboxReadResult:
    """Extract messages from the mailboxes that decompress completely and report the others.

    Corruption may only be detected at the end of a mailbox, so none of its messages are accepted
    until it has been fully read. Small mailboxes are validated first, then split lazily by
    downstream tasks. Large ones are read once and staged as Parquet: decompression takes a single
    long task, but the staged table can be read in parallel and survives executor loss.
    """
    key_field = f"{key} {dict(small_df.dtypes)[key]}"

    def split_into_messages(mailboxes_df: DataFrame) -> DataFrame:
        schema = f"{key_field}, msg_no bigint, raw_bytes binary, error string"
        return mailboxes_df.mapInArrow(partial(_split_mailboxes, key, loose), schema)

    status_df = small_df.mapInArrow(
        partial(_validate_mailboxes, key), f"{key_field}, size bigint, error string"
    )
    staged_df = None
    if not large_df.isEmpty():
        large_messages_df = split_into_messages(large_df).withColumn(
            "size", octet_length("raw_bytes")
        )
        staged_df = stage_as_parquet(large_messages_df, "messages", **RAW_TABLE_OPTIONS)
        status_df = status_df.union(
            staged_df.groupBy(key).agg(F.sum("size"), F.max("error"))
        )
    status_df = stage_as_parquet(status_df, "mailboxes")
    size_bytes, num_failures = status_df.agg(
        zeroifnull(F.sum("size")), count("error")
    ).first()
    unreadable_df = status_df.filter(col("error").isNotNull()).select(key, "error")

    def exclude_unreadable(df: DataFrame) -> DataFrame:
        excluded_df = (
            broadcast(unreadable_df)
            if num_failures <= _MAX_BROADCAST_KEYS
            else unreadable_df
        )
        return df.join(excluded_df, key, "left_anti") if num_failures else df

    messages_df = split_into_messages(exclude_unreadable(small_df)).drop("error")
    if staged_df is not None:
        messages_df = messages_df.union(
            exclude_unreadable(staged_df).select(*messages_df.columns)
        )
    return MboxReadResult(messages_df, unreadable_df, size_bytes)


def _read_chunks(storage: ArrowStorage, mailbox: dict) -> Iterator[bytes]:
    """Yield the uncompressed bytes of a mailbox or split in chunks of up to ``_CHUNK_BYTES``."""
    if "content" in mailbox:
        raw_stream = io.BytesIO(mailbox["content"])
        is_uncompressed = False
    elif (stop := mailbox.get("stop")) is not None:
        start = mailbox["start"]
        raw_stream = storage.open_seekable(mailbox["path"]).get_stream(
            start, stop - start
        )
        is_uncompressed = True
    else:
        path = mailbox["path"]
        raw_stream = storage.open(path, _READ_BUFFER_BYTES)
        is_uncompressed = path.endswith(".mbox")
    with raw_stream:
        stream = (
            raw_stream
            if is_uncompressed
            else gzip.GzipFile(fileobj=raw_stream, mode="rb")
        )
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (mailbox.as_py() for mailbox in batch.to_struct_array())


def _validate_mailboxes(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    status_type = pa.struct([("size", pa.int64()), ("error", pa.string())])
    storage = ArrowStorage()
    for batch in batches:
        statuses = []
        for mailbox in _iter_rows(batch):
            try:
                split_size = mailbox.get("stop") and mailbox["stop"] - mailbox["start"]
                statuses.append(
                    {
                        "size": split_size
                        or sum(map(len, _read_chunks(storage, mailbox)))
                    }
                )
            except _DECOMPRESSION_ERRORS as error:
                statuses.append({"error": str(error)})
        columns = [batch[key], *pa.array(statuses, status_type).flatten()]
        yield pa.record_batch(columns, [key, "size", "error"])


def _split_mailboxes(
    key: str, loose: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    storage = ArrowStorage()
    for batch in batches:
        rows, buffered_bytes = [], 0
        for mailbox_index, mailbox in enumerate(_iter_rows(batch)):
            try:
                messages = split_messages(_read_chunks(storage, mailbox), loose)
                for msg_no, message in enumerate(
                    messages, mailbox.get("first_no") or 0
                ):
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield _build_message_batch(key, batch[key], rows)
                        rows, buffered_bytes = [], 0
                    rows.append((mailbox_index, msg_no, message, None))
                    buffered_bytes += len(message)
            except _DECOMPRESSION_ERRORS as error:
                rows.append((mailbox_index, None, None, str(error)))
        if rows:
            yield _build_message_batch(key, batch[key], rows)


def _build_message_batch(key: str, keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.int64(), pa.binary(), pa.string()
    mailbox_indices, *columns = map(pa.array, zip(*rows), types)
    return pa.record_batch(
        [keys.take(mailbox_indices), *columns], [key, "msg_no", "raw_bytes", "error"]
    )


def split_messages(chunks: Iterable[bytes], loose: bool = False) -> Iterator[bytes]:
    """Split a mailbox byte stream into messages, buffering only one chunk and one message.

    A message runs from the end of its envelope line to the next envelope, minus a trailing empty
    line. It is otherwise unmodified, so ``>From`` stays escaped. Bytes before the first envelope
    are ignored.
    """
    envelope_pattern = _LOOSE_ENVELOPE if loose else _STRICT_ENVELOPE
    buffer, search_pos, in_message = bytearray(b"\n\n"), 0, False
    for chunk in chunks:
        buffer += chunk
        start = 0
        for match_start, match_end in [
            match.span() for match in envelope_pattern.finditer(buffer, search_pos)
        ]:
            if in_message:
                yield _strip_trailing_empty_line(buffer[start : match_start + 1])
            start, in_message = match_end, True
        # Rescan the last two lines: the next chunk may complete them as an envelope and a header.
        search_pos = max(start, buffer.rfind(b"\n", 0, max(buffer.rfind(b"\n"), 0)))
        if not in_message:
            start = max(search_pos - 2, 0)
        del buffer[:start]
        search_pos -= start
    if in_message:
        yield _strip_trailing_empty_line(buffer)


def _strip_trailing_empty_line(message: bytearray) -> bytes:
    for empty_line in (b"\n", b"\r\n"):
        if message.endswith(b"\n" + empty_line):
            return bytes(message[: -len(empty_line)])
    return bytes(message)
