"""Tests for reading, writing and importing delimited files. Malformed inputs are synthetic."""

import gzip
import random
from pathlib import Path

from mailscope.jobs import imports
from mailscope.session import temporary_settings
from mailscope.sources import delimited
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df, read_part_files, write_files
from tests.support.mail import parse_delimited_records
from tests.support.work import measure_shuffle

CONTENT_SCHEMA = "row_index bigint, message string"


def test_fields_are_quoted_only_where_needed(spark, tmp_path):
    texts = [" edge ", "a|b", 'say "hi"', "two\nlines", "back\\slash, comma", None]
    df = make_df(spark, CONTENT_SCHEMA, enumerate(texts)).coalesce(1)
    delimited.write_delimited(df, str(tmp_path / "out"), delimited.CONTENT_FORMAT)
    assert read_part_files(tmp_path / "out") == [
        '|Message\n0| edge \n1|"a|b"\n2|"say ""hi"""\n3|"two\nlines"\n4|back\\slash, comma\n5|\n'
    ]


def test_arbitrary_text_round_trips(spark, tmp_path, either_plan):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices('a |,"\\\n\r\t#\0é', k=rng.randrange(6))) or None

    rows = [
        (random_text(), random_text(), random_text(), random_text())
        for _ in range(2000)
    ] + [(None,) * 4]
    rows.append(("long", None, None, 'x"\n' * 20_000))
    df = make_df(
        spark,
        ", ".join(f"{name} string" for name in delimited.MESSAGES_FORMAT.columns),
        rows,
    )
    delimited.write_delimited(df, str(tmp_path / "out"), delimited.MESSAGES_FORMAT)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert_rows(
            delimited.read_delimited(
                spark, str(tmp_path / "out"), delimited.MESSAGES_FORMAT
            ),
            rows,
        )


def test_scan_matches_csv_module_on_random_files(spark, tmp_path, either_plan):
    rng = random.Random(2)
    tokens = ["a", "b", "|", "|", '"', '""', "\n", "\r\n", "x|y\n"]
    files = {f"{n}.csv": "".join(rng.choices(tokens, k=400)) for n in range(12)}
    file_format = delimited.DelimitedFormat(
        "|", (delimited.Field("x", "x"), delimited.Field("y", "y"))
    )
    expected = [
        (name, *(field or None for field in record))
        for name, text in files.items()
        for record in parse_delimited_records(text, "|", file_format.header)
        if len(record) == 2
    ]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        scanned_df = delimited.scan_delimited(
            spark, write_files(tmp_path, files), file_format
        )
        actual = collect_rows(delimited.select_valid_records(scanned_df))
    assert_rows([(Path(path).name, *fields) for path, *fields in actual], expected)


def test_large_files_shuffle_only_multiline_records(spark, tmp_path, tiny_limits):
    rows = [(n, "one\ntwo\nthree" if n % 250 == 0 else "a|b") for n in range(5000)]
    text = "".join(f'{n}|"{message}"\n' for n, message in rows)
    input_dir = write_files(tmp_path, {"a.csv": text, "b.csv": text})
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }

    def read_and_verify():
        assert_rows(
            delimited.read_delimited(spark, input_dir, delimited.CONTENT_FORMAT),
            rows * 2,
        )

    with temporary_settings(spark, small_partition_settings):
        assert measure_shuffle(spark, read_and_verify).rows < 500


def test_large_files_preserve_invalid_utf8_bytes(spark, tmp_path, tiny_limits):
    input_dir = write_files(tmp_path, {"a.csv": b"caf\xe9\n1|b\n"})
    scanned_df = delimited.scan_delimited(spark, input_dir, delimited.CONTENT_FORMAT)
    assert_rows(
        scanned_df.selectExpr("message", "hex(record)"),
        [(None, "636166E9"), ("b", None)],
    )


def read_quarantine(spark, output_dir):
    return spark.read.json(f"{output_dir}/quarantine").select("problem", "record")


def test_import_message_files_quarantines_malformed_records(
    spark, tmp_path, either_plan
):
    header = "Date|From|To|Message"
    valid_text = f'{header}\r\nNone|a,,A|| \r\n\r\n{header}\nd||b|"x\r\ny"\n'
    text = valid_text + 'few|1\n1|2|3|4|5\nd|a|b|"open\r\nd|a|b|swallowed\n'
    files = {
        "a.csv": text,
        "empty.csv": "",
        "b.csv.gz": gzip.compress(b"\xef\xbb\xbfd|||\n"),
    }
    imported_df = imports.import_message_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path)
    )
    assert_rows(
        imported_df.drop("path"),
        [
            (None, ["a", "", "A"], [], " "),
            ("d", [], ["b"], "x\r\ny"),
            ("d", [], [], None),
        ],
    )
    assert sorted(collect_rows(read_quarantine(spark, tmp_path))) == [
        ("a quote is left open", 'd|a|b|"open'),
        ("a quote is left open", "d|a|b|swallowed"),
        ("too few fields", "few|1"),
        ("too many fields", "1|2|3|4|5"),
    ]


def test_import_content_files_quarantines_invalid_row_indexes(spark, tmp_path):
    text = f'|Message\n007|a\n7|a\n"8"|\n-1|a\n|a\n{"1" * 19}|a\n'
    input_dir = write_files(tmp_path / "in", {"a.csv": text})
    imported_df = imports.import_content_files(spark, input_dir, str(tmp_path))
    assert_rows(imported_df.drop("path"), [(7, "a"), (7, "a"), (8, None)])
    assert [row[0] for row in collect_rows(read_quarantine(spark, tmp_path))] == [
        "invalid row_index"
    ] * 3


def test_import_edge_files_quarantines_incomplete_edges(spark, tmp_path):
    text = (
        ',From,To\r\n0,A, b\r\nx,a,a,more\n1,"c,d",e\n\n,From,To\n2,a\n3,,b\n4,a\rb,c'
    )
    input_dir = write_files(tmp_path / "in", {"a.csv": text})
    imported_df = imports.import_edge_files(spark, input_dir, str(tmp_path))
    assert_rows(
        imported_df.drop("path"), [("A", " b"), ("a", "a"), ('"c', 'd"'), ("a\rb", "c")]
    )
    assert_rows(
        read_quarantine(spark, tmp_path),
        [("too few fields", "2,a"), ("invalid src", "3,,b")],
    )
