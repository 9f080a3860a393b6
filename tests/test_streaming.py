"""Test streaming queries across restarts and micro-batch replays, using synthetic messages."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from mailscope.jobs.topics import fit_message_topics
from mailscope.operators.tokens import Lexicon, prepare_tokens
from mailscope.operators.vocabulary import build_vocabulary, term_statistics
from mailscope.schemas import EML_FILE_SCHEMA, EDGE_SCHEMA, MESSAGE_SCHEMA
from mailscope.sources.stored import VersionedTable
from mailscope.streaming import mail, network, statistics
from mailscope.streaming.batches import append_batches, read_parquet_stream
from tests.support.compare import assert_rows, collect_rows
from tests.support.frames import make_df
from tests.support.graphs import ReferenceGraph
from tests.support.mail import make_mail
from tests.support.themes import THEMES, make_themed_texts

FIRST_BATCH = [
    (5, "2 Jan 2022 10:00 GMT", "M@x", "n@x,N@x", "early early rising"),
    (6, "1 Jan 2038 10:00 GMT", "n@x", "m@x", " "),
    (7, None, "m@x", None, None),
]
LATE_BATCH = [
    (1, "2 Jan 2022 09:00 GMT", "m@x", "n@x,a@x", "rising"),
    (8, "1 Jan 2022 23:30 -0100", "a@x", " ", "rising"),
    (9, "junk", "m@x", "m@x", ""),
    (10, "junk", " ", "z@x", ""),
]


class StreamHarness:
    def __init__(self, spark, base_dir: Path, schema: str, start):
        self.spark = spark
        self.schema = schema
        self.start = start
        self.arrivals = str(base_dir / "arrivals")
        self.output = str(base_dir / "output")

    def drain(self):
        stream_df = read_parquet_stream(self.spark, self.arrivals, self.schema)
        self.start(stream_df, self.output).awaitTermination()

    def deliver(self, rows):
        make_df(self.spark, self.schema, rows).coalesce(1).write.parquet(
            self.arrivals, mode="append"
        )
        self.drain()

    def repeat_last_batch(self):
        """Replay the last batch by simulating a crash between its write and checkpoint commit."""
        commits_dir = Path(self.output, "_checkpoint", "commits")
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.drain()


def run_message_stream(spark, tmp_path, start):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA, start)
    harness.deliver(FIRST_BATCH)
    harness.deliver(LATE_BATCH)
    harness.repeat_last_batch()
    return harness.output


def test_link_counts(spark, tmp_path):
    links_df = network.link_counts_table(
        run_message_stream(spark, tmp_path, network.count_links)
    ).read(spark)
    assert sorted(collect_rows(links_df)) == [
        ("m@x", "a@x", 1, datetime(2022, 1, 2, 9)),
        ("m@x", "m@x", 1, None),
        ("m@x", "n@x", 2, datetime(2022, 1, 2, 10)),
        ("n@x", "m@x", 1, datetime(2038, 1, 1, 10)),
    ]


def test_node_ids_are_stable_across_batches(spark, tmp_path):
    nodes_table = network.addresses_table(
        run_message_stream(spark, tmp_path, network.register_addresses)
    )
    assert_rows(nodes_table.read(spark), [("m@x", 0, 1), ("n@x", 1, 1), ("a@x", 2, 1)])


EXPECTED_DAILY_VOLUME = [
    (date(2022, 1, 2), 3, 2),
    (date(2038, 1, 1), 1, 1),
    (None, 3, 1),
]


def test_late_messages_update_earlier_daily_volume(spark, tmp_path):
    volume_table = statistics.daily_volume_table(
        run_message_stream(spark, tmp_path, statistics.count_days)
    )
    assert_rows(volume_table.read(spark), EXPECTED_DAILY_VOLUME)


def test_daily_volume_recovers_from_failure_between_table_merges(
    spark, tmp_path, monkeypatch
):
    original_merge = VersionedTable.merge

    def fail_on_senders_merge(table, rows, version):
        if table.path.endswith("senders"):
            raise InterruptedError
        original_merge(table, rows, version)

    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA, statistics.count_days)
    harness.deliver(FIRST_BATCH)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "merge", fail_on_senders_merge)
        harness.deliver(LATE_BATCH)
    harness.deliver([(11, "2 Jan 2022 11:00 GMT", "a@x", None, None)])
    assert_rows(
        statistics.daily_volume_table(harness.output).read(spark),
        [(date(2022, 1, 2), 4, 2), *EXPECTED_DAILY_VOLUME[1:]],
    )


def test_streaming_term_statistics_match_batch_result(spark, tmp_path):
    lexicon = Lexicon.build(spark)
    output_dir = run_message_stream(
        spark, tmp_path, lambda rows, path: statistics.count_terms(rows, lexicon, path)
    )
    streamed_vocab_df = build_vocabulary(
        statistics.term_totals_table(output_dir).read(spark), size=1
    )
    batch_stats_df = term_statistics(
        prepare_tokens(
            make_df(spark, MESSAGE_SCHEMA, FIRST_BATCH + LATE_BATCH), lexicon
        )
    )
    assert_rows(
        streamed_vocab_df, collect_rows(build_vocabulary(batch_stats_df, size=1))
    )
    assert_rows(streamed_vocab_df.select("term", "term_count"), [("rising", 3)])


def test_ranks_are_published_after_each_batch(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        EDGE_SCHEMA,
        lambda edges_df, path: network.refresh_ranks(edges_df, path, 3),
    )
    seen_edges = []
    for batch in (
        [(1, "a", "b"), (2, "b", "a"), (3, None, "a")],
        [(1, "a", "b"), (4, "a", "c")],
    ):
        harness.deliver(batch)
        harness.repeat_last_batch()
        seen_edges += [edge[1:] for edge in batch]
        ranks_df = network.top_ranks_table(harness.output).read(spark)
        assert_rows(
            ranks_df.drop("place"),
            ReferenceGraph(seen_edges).rank_history(3)[-1].items(),
        )


def make_delivery_row(file_id, raw_bytes, year=2022):
    return file_id, "inbox", "same.eml", datetime(year, 1, 1), raw_bytes


def test_each_file_is_parsed_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, EML_FILE_SCHEMA, mail.parse_arriving_mail)
    harness.deliver([make_delivery_row(1, make_mail())] * 2)
    harness.deliver(
        [make_delivery_row(1, make_mail()), make_delivery_row(2, b"", year=1990)]
    )
    harness.repeat_last_batch()
    stored_df = spark.read.parquet(harness.output).select(
        "file_id", "from_addrs", "message"
    )
    assert_rows(stored_df, [(1, "ann@x.test", "Hello Some text"), (2, None, " ")])


def test_incoming_messages_are_scored_with_saved_model(spark, tmp_path, either_plan):
    lexicon = Lexicon.build(spark, nouns=make_df(spark, "lemma string", [("farma",)]))
    training_df = make_df(
        spark, "msg_id int, message string", enumerate(make_themed_texts(30))
    )
    model_dir = str(tmp_path / "model")
    fit_message_topics(training_df, "msg_id", 3, lexicon).save(spark, model_dir)

    def start_query(stream_df, path):
        return mail.score_mail_stream(stream_df, model_dir, lexicon, path)

    harness = StreamHarness(spark, tmp_path, EML_FILE_SCHEMA, start_query)
    farming_row = make_delivery_row(1, make_mail(body="farmas farmb farmb unknown"))
    harness.deliver([farming_row])
    harness.deliver(
        [
            farming_row,
            make_delivery_row(2, make_mail(body="everywhere")),
            make_delivery_row(3, b""),
        ]
    )
    harness.repeat_last_batch()
    scored_row, *zero_weight_rows = sorted(
        collect_rows(mail.read_topic_scores(spark, harness.output))
    )
    assert scored_row[:2] == (1, 3) and set(scored_row[4]) == THEMES[1]
    assert zero_weight_rows == [(2, 1, None, None, None), (3, 0, None, None, None)]


def test_large_micro_batch_is_split_into_small_arrow_batches(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def start_query(rows, path):
        return append_batches(
            rows,
            lambda batch_df: batch_df.mapInArrow(get_batch_sizes, "size bigint"),
            path,
            None,
        )

    harness = StreamHarness(spark, tmp_path, "message string", start_query)
    harness.deliver([(f"{n:04d}" * 2_500,) for n in range(800)])
    batch_sizes = [
        row[0]
        for row in collect_rows(spark.read.parquet(harness.output).select("size"))
    ]
    assert sum(batch_sizes) >= 8_000_000 and max(batch_sizes) < 2_000_000


def test_single_python_operator_drops_nearby_duplicates_and_parses(
    spark, tmp_path, capsys
):
    raw = b"Subject: made up\n\ntext"
    rows = [
        (n % 3, "inbox", "a.eml", datetime(2022, 1, 1), raw * (n % 3 > 0))
        for n in range(90)
    ]
    input_dir = str(tmp_path / "arrivals")
    output_dir = str(tmp_path / "output")
    make_df(spark, EML_FILE_SCHEMA, rows).coalesce(1).write.parquet(input_dir)
    query = mail.parse_arriving_mail(
        read_parquet_stream(spark, input_dir, EML_FILE_SCHEMA), output_dir
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    parsed_df = spark.read.parquet(output_dir).select("file_id", "message")
    assert_rows(parsed_df, [(0, " "), (1, "made up text"), (2, "made up text")])
