"""All mailboxes in this file, including the corrupt ones, are synthetic test data."""

import gzip
import random
from dataclasses import replace
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from mailscope.sources.eml import read_eml
from mailscope.sources.mbox import read_mbox, split_messages, read_mbox_column
from tests.support.compare import collect_rows
from tests.support.frames import make_df, get_executed_plan, write_files
from tests.support.mail import make_mail, make_mailbox, split_mailbox

MBOX_FRAGMENTS = [
    b"From a\n",
    b"From b\r\n",
    b"\n",
    b"\r\n",
    b"To: x\n",
    b"X-1:",
    b">From c\n",
    b"\xff",
    b"\r",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(MBOX_FRAGMENTS), max_size=30).map(b"".join),
    st.integers(1, 40),
)
def test_split_messages_is_independent_of_chunk_size(data, chunk_size):
    chunks = [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]
    assert list(split_messages(chunks)) == split_mailbox(data)


def test_splits_only_on_valid_envelope_lines():
    first = make_mail(body="text\n\nFrom here on\nprose\n\n>From x\nTo: y\n")
    unseparated = first + make_mailbox([make_mail()])
    assert list(split_messages([b"junk\n\n" + make_mailbox([first, first])])) == [
        first,
        first,
    ]
    assert len(list(split_messages([b"From a\n" + unseparated]))) == 1
    assert list(split_messages([b"From a\n" + unseparated], loose=True)) == [
        first,
        make_mail(),
    ]


def test_read_mbox_reads_valid_files_and_reports_corrupt_files(
    spark, tmp_path, either_plan
):
    raw_messages = [make_mail(), make_mail(), b"Subject: \xe9\n\n\xff\n"]
    mbox = make_mailbox(raw_messages)
    compressed = gzip.compress(mbox)
    files = {
        "whole 100%.gz": compressed,
        "deep/members.gz": gzip.compress(mbox[:50]) + gzip.compress(mbox[50:]),
        "plain.mbox": mbox,
        "nothing.gz": gzip.compress(b""),
        "empty.gz": b"",
        "cut.gz": compressed[:-4],
        "checksum.gz": compressed[:-8] + bytes(8),
        "uncompressed.gz": mbox,
    }
    result = read_mbox(spark, write_files(tmp_path, files))
    actual = sorted(
        (Path(path).name, *rest) for path, *rest in collect_rows(result.messages)
    )
    readable = ["members.gz", "plain.mbox", "whole 100%.gz"]
    assert actual == [
        (name, *message) for name in readable for message in enumerate(raw_messages)
    ]
    unreadable = sorted(Path(path).name for path, _ in collect_rows(result.unreadable))
    assert unreadable == ["checksum.gz", "cut.gz", "uncompressed.gz"]


def test_large_uncompressed_mbox_is_split_across_partitions(
    spark, tmp_path, tiny_limits
):
    data = b"".join(
        random.Random(3).choices([*MBOX_FRAGMENTS, b"\nFrom d\nTo: y\n"], k=300)
    )
    messages_df = read_mbox(spark, write_files(tmp_path, {"a.mbox": data})).messages
    assert sorted(collect_rows(messages_df.drop("path"))) == list(
        enumerate(split_mailbox(data))
    )
    assert messages_df.select(spark_partition_id()).distinct().count() > 5


def test_single_large_mbox_is_repartitioned_evenly(spark):
    mbox = gzip.compress(make_mailbox([make_mail(body="x" * 2000 + "\n")] * 10_000), 1)
    result = read_mbox_column(
        make_df(spark, "box int, data binary", [(1, mbox)]), "box", "data"
    )
    partition_sizes = dict(
        collect_rows(result.balanced().groupBy(spark_partition_id()).count())
    )
    assert sum(partition_sizes.values()) == 10_000
    assert (
        max(partition_sizes.values())
        < 2 * 10_000 / spark.sparkContext.defaultParallelism
    )


def test_archive_that_saturates_cluster_is_not_shuffled(spark):
    mboxes = [(n, gzip.compress(make_mailbox([make_mail()] * n))) for n in (1, 2)]
    result = read_mbox_column(
        make_df(spark, "box int, data binary", mboxes), "box", "data"
    )
    messages_df = replace(result, size_bytes=1 << 40).balanced()
    assert sorted(collect_rows(messages_df.drop("raw_bytes"))) == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]
    assert "Exchange" not in get_executed_plan(messages_df)


def test_read_eml_includes_empty_files(spark, tmp_path):
    files = {
        "a b+c%20.eml": make_mail(),
        "in box/empty +%.eml": b"",
        "raw": b"\xff\x00",
    }
    actual = collect_rows(read_eml(spark, write_files(tmp_path, files)))
    assert sorted(actual) == [
        (f"file:{tmp_path}/{name}", raw) for name, raw in files.items()
    ]


def test_skips_only_known_marker_files(spark, tmp_path):
    mail_files = {
        ".Sent/cur/x": make_mail(),
        "_sent_mail/1.": make_mail(),
        "_c.eml": b"",
    }
    marker_files = dict.fromkeys(
        ["_SUCCESS", "_sent_mail/_FOLDER", ".Sent/cur/.x.crc"], b""
    )
    eml_df = read_eml(spark, write_files(tmp_path / "eml", mail_files | marker_files))
    expected = {f"file:{tmp_path}/eml/{name}": raw for name, raw in mail_files.items()}
    assert dict(collect_rows(eml_df)) == expected
    assert "LocalTableScan" not in get_executed_plan(
        eml_df
    ) and "Join" not in get_executed_plan(eml_df)
    assert read_eml(spark, f"{tmp_path}/eml/_[cs]*").count() == 2

    hidden_mbox = {".Sent/_a.mbox": make_mailbox([make_mail()])}
    mbox_dir = write_files(tmp_path / "boxes", hidden_mbox | marker_files)
    assert read_mbox(spark, mbox_dir).messages.count() == 1


def test_empty_directory_returns_no_messages(spark, tmp_path):
    assert read_eml(spark, str(tmp_path)).count() == 0
    assert read_mbox(spark, str(tmp_path)).balanced().count() == 0
