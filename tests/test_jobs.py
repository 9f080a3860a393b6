"""End-to-end tests of the file-based jobs on a small synthetic archive."""

import gzip
import hashlib
import json
from datetime import datetime

import pytest

from mailscope import cli
from mailscope.jobs import archive, deliveries, graph_files, ingest, ranks
from mailscope.jobs.topics import archive_to_topics
from mailscope.schemas import EML_FILE_SCHEMA
from mailscope.sources import delimited
from mailscope.sources.words import read_lexicon
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df, read_part_files, write_files
from tests.support.graphs import ReferenceGraph
from tests.support.mail import ReferenceMail, make_mail, make_mailbox
from tests.support.themes import THEMES, make_themed_texts
from tests.support.topic_quality import TopicQualityChecker

PAIRS = [(f"p{n % 7}@x.test", f"p{n * n % 5}@x.test") for n in range(30)]
MAILS = [
    make_mail(f"Someone <{src.upper()}>", dst, '"A" | b', text + "\n")
    for (src, dst), text in zip(PAIRS, make_themed_texts(30))
]
MALFORMED_MAIL = b"Content-Type: multipart/mixed\n\nno boundary"


@pytest.fixture
def mailbox_dir(tmp_path):
    mailboxes = {"a.gz": gzip.compress(make_mailbox(MAILS)), "broken.gz": b"not gzip"}
    return write_files(tmp_path / "mailboxes", mailboxes)


@pytest.fixture
def eml_dir(tmp_path):
    return write_files(
        tmp_path / "eml",
        {f"{n}.eml": raw for n, raw in enumerate([*MAILS, MALFORMED_MAIL, b""])},
    )


def run_command(spark, *argv):
    cli.run(spark, cli.build_parser().parse_args(argv))


def read_json_records(directory):
    return [
        json.loads(line)
        for text in read_part_files(directory)
        for line in text.splitlines()
    ]


def assert_rank_file(directory, iterations):
    (text,) = read_part_files(directory)
    header, *rows = (line.split(",") for line in text.splitlines())
    expected = ReferenceGraph(PAIRS).rank_history(iterations)[-1]
    assert header == ["email", "pagerank"]
    assert [email for email, _ in rows] == sorted(
        expected, key=lambda e: (-round(expected[e], 6), e)
    )
    assert_rows([(email, float(rank)) for email, rank in rows], expected.items())


def test_unpack_mailboxes_stores_messages_unchanged(spark, mailbox_dir, tmp_path):
    inventory_df = ingest.unpack_mailboxes(spark, mailbox_dir, str(tmp_path))
    expected = [
        (n, len(raw), hashlib.sha256(raw).hexdigest()) for n, raw in enumerate(MAILS)
    ]
    assert_rows(inventory_df.drop("path"), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/raw_messages").drop("path"), enumerate(MAILS)
    )
    (error_record,) = read_json_records(tmp_path / "unreadable_mailboxes")
    assert error_record["path"].endswith("broken.gz")


def test_mailbox_jobs_write_messages_and_ranks(spark, mailbox_dir, tmp_path):
    ingest.parse_mailboxes(spark, mailbox_dir, f"{tmp_path}/a")
    messages_df = delimited.read_delimited(
        spark, f"{tmp_path}/a/messages", delimited.MESSAGES_FORMAT
    )
    assert_rows(messages_df, [ReferenceMail(raw).fields() for raw in MAILS])
    ranks.archive_to_ranks(spark, mailbox_dir, f"{tmp_path}/b", iterations=2)
    assert_rank_file(tmp_path / "b/ranks", 2)


def test_cli_runs_pipeline_steps_individually(spark, eml_dir, tmp_path, capsys):
    run_command(spark, "parse-files", eml_dir, f"{tmp_path}/parsed")
    run_command(spark, "graph", f"{tmp_path}/parsed/messages", f"{tmp_path}/graph")
    run_command(
        spark,
        "rank",
        f"{tmp_path}/graph/edges",
        f"{tmp_path}/ranked",
        "--iterations",
        "3",
    )
    run_command(
        spark,
        "topics",
        f"{tmp_path}/graph/content",
        f"{tmp_path}/model",
        "--topics",
        "3",
    )

    (error_record,) = read_json_records(tmp_path / "parsed/damaged_messages")
    assert error_record["path"].endswith("/30.eml")
    assert read_json_records(tmp_path / "graph/summary") == [
        {"messages": 32, "with_text": 32, "addressed": 30}
    ]
    nodes_df = delimited.read_delimited(
        spark, f"{tmp_path}/graph/nodes", delimited.NODES_FORMAT
    )
    assert_rows(nodes_df, enumerate(ReferenceGraph(PAIRS).nodes))
    assert_rank_file(tmp_path / "ranked/ranks", 3)
    topics = [
        set(topic["terms"]) for topic in read_json_records(tmp_path / "model/topics")
    ]
    assert sorted(topics, key=min) == THEMES
    assert "pagerank" in capsys.readouterr().out


def test_digest_posts_are_added_to_graph_only_when_splitting_is_enabled(
    spark, tmp_path
):
    post = "Date: today\nFrom: One@x.test\nTo: two@x.test, TWO@x.test, one@x.test\n\ntext\n"
    digest = make_mail(body=f"Topics\n\n{'-' * 30}\n\n{post}")
    unseparated_mbox = make_mailbox([digest])[:-1] + make_mailbox(
        [make_mail("one@x.test", "two@x.test")]
    )
    input_dir = write_files(
        tmp_path / "in",
        {"list.gz": gzip.compress(unseparated_mbox), "broken.gz": b"no"},
    )

    links_df = graph_files.digests_to_graph(spark, input_dir, f"{tmp_path}/graph")
    pairs = [
        ("ann@x.test", "bob@x.test"),
        *(("one@x.test", f"{n}@x.test") for n in ("one", "two")),
    ]
    assert_rows(links_df, [(*pairs[0], 1, 0), (*pairs[1], 1, 1), (*pairs[2], 2, 1)])
    edges_df = delimited.read_delimited(
        spark, f"{tmp_path}/graph/edges", delimited.EDGES_FORMAT
    )
    assert_rows(edges_df, [(n, *pair) for n, pair in enumerate(pairs + pairs[2:] * 2)])
    content_df = delimited.read_delimited(
        spark, f"{tmp_path}/graph/content", delimited.CONTENT_FORMAT
    )
    assert content_df.count() == 3
    assert len(read_json_records(tmp_path / "graph/unreadable_mailboxes")) == 1

    assert ingest.parse_mailboxes(spark, input_dir, f"{tmp_path}/whole").count() == 1
    run_command(
        spark, "rank-mailboxes", input_dir, f"{tmp_path}/ranked", "--split-digests"
    )
    assert "two@x.test" in read_part_files(tmp_path / "ranked/ranks")[0]


def test_stop_word_file_extends_default_list(spark, tmp_path):
    messages = (
        make_mail(body=text + " the" * n)
        for n, text in enumerate(make_themed_texts(30))
    )
    input_dir = write_files(
        tmp_path / "in", {f"{n}.eml": raw for n, raw in enumerate(messages)}
    )
    stop_words_path = write_files(tmp_path, {"own.txt": "BANKA\n"}) + "/own.txt"
    options = "--topics", "3", "--stop-words", stop_words_path
    run_command(spark, "topics-of-files", input_dir, f"{tmp_path}/model", *options)
    records = read_json_records(tmp_path / "model/topics")
    topics = sorted((set(topic["terms"][:9]) for topic in records), key=min)
    assert (
        topics[0] == THEMES[0] - {"banka"}
        and topics[1] < THEMES[1]
        and topics[2] < THEMES[2]
    )


def test_archive_to_topics_meets_quality_thresholds(spark, themed_dir, tmp_path):
    checker = TopicQualityChecker(themed_dir)
    input_dir = write_files(
        tmp_path / "in", {f"{row[0]}.eml": row[4] for row in checker.files}
    )
    topics_df = archive_to_topics(
        spark, input_dir, str(tmp_path), lexicon=read_lexicon(spark, themed_dir)
    )
    checker.archive_to_topics(collect_rows(topics_df))


def test_cli_runs_report_and_import_commands(spark, tables_dir, tmp_path):
    run_command(
        spark, "report", tables_dir, str(tmp_path), "--name", "profile_messages"
    )
    assert spark.read.parquet(f"{tmp_path}/profile_messages").count() == 15
    input_dir = write_files(tmp_path / "in", {"edges.csv": ",From,To\n0,a,b\n"})
    run_command(spark, "import", input_dir, str(tmp_path), "--layout", "edges")
    assert_rows(spark.read.parquet(f"{tmp_path}/rows").drop("path"), [("a", "b")])


@pytest.mark.parametrize(
    "argv", [[], ["rank", "in"], ["topics", "in", "out", "--topics", "1"]]
)
def test_cli_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        cli.main(argv)


def test_graph_files_are_ordered_by_message_id(spark, tmp_path):
    records = [
        "9||A@x,z@x|c@x,b@x,B@x,b@x, |late",
        "-2|| ,a@x|b@x|early",
        "5||b@x|b@x|",
    ]
    csv_text = "\n".join(["|Date|From|To|Message", *records])
    input_dir = write_files(tmp_path / "in", {"messages.csv": csv_text})
    edges_df = graph_files.build_graph_files(
        spark, input_dir, str(tmp_path), has_ids=True
    )
    expected_edges = [
        (5, "b@x", "b@x"),
        (9, "a@x", "b@x"),
        (9, "a@x", "b@x"),
        (9, "a@x", "c@x"),
    ]
    assert_rows(edges_df, [(index, *edge) for index, edge in enumerate(expected_edges)])
    assert read_part_files(tmp_path / "content") == ["|Message\n0|early\n2|late\n"]
    assert read_part_files(tmp_path / "edges") == [
        ",From,To\n0,b@x,b@x\n1,a@x,b@x\n2,a@x,b@x\n3,a@x,c@x\n"
    ]
    assert read_part_files(tmp_path / "nodes") == [",email\n0,a@x\n1,b@x\n2,c@x\n"]


def test_analyse_archive_resumes_after_interruption(
    spark, mailbox_dir, eml_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    kwargs = {
        "mailbox_path": mailbox_dir,
        "eml_path": eml_dir,
        "iterations": 2,
        "topic_count": 3,
    }

    def write_then_interrupt(ranks_df, path):
        ranks_df.write.csv(path)
        raise InterruptedError

    def get_part_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(delimited, "write_ranks", write_then_interrupt)
        archive.analyse_archive(spark, str(output_dir), **kwargs)
    mtimes_before_resume = get_part_file_mtimes()
    assert not (output_dir / "ranks").exists()

    counts = dict(
        collect_rows(archive.analyse_archive(spark, str(output_dir), **kwargs))
    )
    assert counts == {
        "messages": 62,
        "content": 62,
        "edges": 60,
        "nodes": 7,
        "ranks": 3,
        "topics": 3,
    }
    assert mtimes_before_resume.items() < get_part_file_mtimes().items()
    assert {path.name for path in output_dir.iterdir()} == {
        "_arguments",
        "parsed",
        *counts,
    }
    assert_rank_file(output_dir / "ranks", 2)

    mtimes_after_resume = get_part_file_mtimes()
    assert (
        dict(collect_rows(archive.analyse_archive(spark, str(output_dir), **kwargs)))
        == counts
    )
    assert get_part_file_mtimes() == mtimes_after_resume
    with pytest.raises(ValueError, match="other arguments"):
        archive.analyse_archive(spark, str(output_dir), **{**kwargs, "iterations": 5})


def test_analyse_archive_validates_arguments_before_writing(spark, eml_dir, tmp_path):
    output_dir = tmp_path / "out"
    for expected_error, target_dir, kwargs in [
        ("give mailboxes", output_dir, {}),
        ("does not exist", output_dir, {"mailbox_path": f"{tmp_path}/missing"}),
        ("does not exist", output_dir, {"eml_path": eml_dir, "words_dir": eml_dir}),
        ("topic_count", output_dir, {"eml_path": eml_dir, "topic_count": 1}),
        ("inside the input", f"{eml_dir}/out", {"eml_path": eml_dir}),
        ("did not write", tmp_path, {"eml_path": eml_dir}),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            archive.analyse_archive(spark, str(target_dir), **kwargs)
    assert not output_dir.exists()


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_merge_deliveries_is_idempotent_and_order_independent(spark, tmp_path, order):
    def make_delivery(file_id, file_name, day):
        return (
            file_id,
            "inbox",
            file_name,
            datetime(2022, 1, day),
            make_mail(subject=file_id, body=""),
        )

    batches = [
        [
            make_delivery(1, "newer", 1),
            make_delivery(2, "older", 5),
            make_delivery(3, "tie", 1),
            make_delivery(3, "tie", 1),
        ],
        [
            make_delivery(4, "newer", 2),
            make_delivery(5, "older", 4),
            make_delivery(6, "tie", 1),
            make_delivery(7, "Tie", 1),
        ],
    ]
    table = deliveries.get_delivered_messages_table(str(tmp_path))
    for batch_index in order:
        deliveries.merge_deliveries(
            make_df(spark, EML_FILE_SCHEMA, batches[batch_index]), table
        )
    assert_rows(
        table.read(spark).select("file_name", "file_id", "message"),
        [("newer", 4, "4 "), ("older", 2, "2 "), ("tie", 6, "6 "), ("Tie", 7, "7 ")],
    )
