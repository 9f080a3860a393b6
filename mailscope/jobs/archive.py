"""Resumable end-to-end analysis of an email archive."""

from __future__ import annotations

import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, monotonically_increasing_id

from mailscope.arguments import validate_int_at_least
from mailscope.jobs.ingest import load_mailbox_messages
from mailscope.jobs.topics import fit_message_topics, write_topics
from mailscope.operators.edges import build_edge_list, build_node_list
from mailscope.operators.graph.ranking import ITERATIONS, pagerank, top_ranks
from mailscope.operators.messages import has_text, parse_messages
from mailscope.operators.tables import make_ids_consecutive, with_row_index
from mailscope.operators.topics import TOPIC_COUNT
from mailscope.schemas import MESSAGE_SCHEMA
from mailscope.scratch import publish_if_absent
from mailscope.sources import delimited, filesystem
from mailscope.sources.eml import read_eml
from mailscope.sources.words import list_lexicon_files, read_lexicon

_OUTPUT_LAYOUTS = {
    "messages": delimited.MESSAGES_FORMAT,
    "content": delimited.CONTENT_FORMAT,
    "edges": delimited.EDGES_FORMAT,
    "nodes": delimited.NODES_FORMAT,
    "ranks": delimited.RANKS_FORMAT,
}


def analyse_archive(
    spark: SparkSession,
    output_dir: str,
    *,
    mailbox_path: str | None = None,
    eml_path: str | None = None,
    split_digests: bool = False,
    words_dir: str | None = None,
    stop_words_path: str | None = None,
    iterations: int = ITERATIONS,
    topic_count: int = TOPIC_COUNT,
) -> DataFrame:
    """Parse an archive and write its messages, content, edges, nodes, ranks and topics.

    A stage's output directory is published only once the stage completes. When rerun with the same
    arguments, the job skips stages whose directory exists and runs the rest.

    Args:
        spark: the Spark session.
        output_dir: a new or empty directory, or the output directory of a previous run.
        mailbox_path: mailboxes to read.
        eml_path: single-message files to read. At least one of the two inputs is required.
        split_digests: whether to split the digests in a mailbox into individual messages.
        words_dir: a directory for ``read_lexicon``. If omitted, words are not lemmatised.
        stop_words_path: a file of additional stop words, one per line.
        iterations: the number of PageRank iterations.
        topic_count: the number of topics.

    Returns one row per ``output_name``, with the ``row_count`` read back from that output.
    """
    validate_int_at_least("iterations", iterations, minimum=0)
    validate_int_at_least("topic_count", topic_count, minimum=2)
    _validate_paths(
        spark,
        output_dir,
        [path for path in (mailbox_path, eml_path) if path],
        words_dir,
    )
    if stop_words_path and not filesystem.exists(spark, stop_words_path):
        raise ValueError(f"{stop_words_path} does not exist")
    options = {"split_digests": split_digests, "stop_words_path": stop_words_path}
    arguments = {
        "mailbox_path": mailbox_path,
        "eml_path": eml_path,
        "words_dir": words_dir,
        "iterations": iterations,
        "topic_count": topic_count,
        **{name: value for name, value in options.items() if value},
    }
    _record_or_verify_arguments(spark, output_dir, json.dumps(arguments))

    write_parsed = partial(
        _write_message_table, spark, mailbox_path, eml_path, split_digests
    )
    publish_if_absent(spark, f"{output_dir}/parsed", write_parsed)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{output_dir}/parsed/message_table"
    )
    edges = build_edge_list(messages, keep=())

    def write_messages(folder: str) -> None:
        delimited.write_delimited(messages, folder, delimited.MESSAGES_FORMAT)

    def write_content(folder: str) -> None:
        indexed = make_ids_consecutive(
            messages.withColumnRenamed("msg_id", "row_index"), "row_index"
        )
        delimited.write_delimited(
            indexed.filter(has_text()), folder, delimited.CONTENT_FORMAT
        )

    def write_edges(folder: str) -> None:
        delimited.write_delimited(
            with_row_index(edges, (), "edge_index"), folder, delimited.EDGES_FORMAT
        )

    def write_nodes(folder: str) -> None:
        delimited.write_delimited(
            build_node_list(edges), folder, delimited.NODES_FORMAT
        )

    def write_ranks(folder: str) -> None:
        delimited.write_ranks(top_ranks(pagerank(edges, iterations)), folder)

    def fit_and_write_topics(folder: str) -> None:
        lexicon = read_lexicon(spark, words_dir, stop_words_path)
        write_topics(
            fit_message_topics(messages, "msg_id", topic_count, lexicon), folder
        )

    stages = {
        "messages": write_messages,
        "content": write_content,
        "edges": write_edges,
        "nodes": write_nodes,
        "ranks": write_ranks,
        "topics": fit_and_write_topics,
    }
    for name, write in stages.items():
        publish_if_absent(spark, f"{output_dir}/{name}", write)
    return reduce(
        DataFrame.union, (_count_records(spark, output_dir, name) for name in stages)
    )


def _validate_paths(
    spark: SparkSession, output_dir: str, input_paths: list[str], words_dir: str | None
) -> None:
    if not output_dir:
        raise ValueError("an output folder is required")
    if not input_paths:
        raise ValueError("give mailboxes, message files or both")
    qualified_output = filesystem.qualify_path(spark, output_dir)
    for path in input_paths + (
        list_lexicon_files(spark, words_dir) if words_dir else []
    ):
        if not filesystem.exists(spark, path):
            raise ValueError(f"{path} does not exist")
        if f"{qualified_output}/".startswith(
            f"{filesystem.qualify_path(spark, path)}/"
        ):
            raise ValueError(f"the output folder must not lie inside the input {path}")


def _record_or_verify_arguments(
    spark: SparkSession, output_dir: str, arguments_json: str
) -> None:
    """Record the arguments on the first run, and verify that later runs use the same ones."""
    arguments_dir = f"{output_dir}/_arguments"
    visible_names = [
        name
        for name in filesystem.list_child_names(spark, output_dir)
        if name[0] not in "_."
    ]
    if visible_names and not filesystem.exists(spark, arguments_dir):
        raise ValueError(f"{output_dir} holds files that this job did not write")

    def write_arguments(folder: str) -> None:
        filesystem.write_text_file(spark, f"{folder}/run.json", arguments_json)

    publish_if_absent(spark, arguments_dir, write_arguments)
    recorded_json = filesystem.read_text_file(spark, f"{arguments_dir}/run.json")
    if recorded_json != arguments_json:
        raise ValueError(
            f"{output_dir} was started with other arguments: {recorded_json}"
        )


def _write_message_table(
    spark: SparkSession,
    mailbox_path: str | None,
    eml_path: str | None,
    split_digests: bool,
    folder: str,
) -> None:
    sources = []
    if mailbox_path:
        sources.append(
            load_mailbox_messages(spark, mailbox_path, folder, split_digests)
        )
    if eml_path:
        eml_files = read_eml(spark, eml_path).withColumn(
            "msg_no", lit(0).cast("bigint")
        )
        sources.append(parse_messages(eml_files))
    parsed = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    messages = parsed.withColumn("msg_id", monotonically_increasing_id())
    messages.write.parquet(f"{folder}/message_table")


def _count_records(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    folder = f"{output_dir}/{name}"
    if name in _OUTPUT_LAYOUTS:
        records = delimited.read_delimited(spark, folder, _OUTPUT_LAYOUTS[name])
    else:
        records = spark.read.text(folder)
    return records.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
