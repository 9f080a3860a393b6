"""Run the batch jobs and reports from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mailscope.jobs import archive, graph_files, imports, ingest, ranks, topics
from mailscope.operators.graph.ranking import ITERATIONS
from mailscope.operators.topics import TOPIC_COUNT
from mailscope.plans.catalog import REPORTS
from mailscope.scratch import cleared_afterwards
from mailscope.session import build_session
from mailscope.sources.tables import write_table
from mailscope.sources.words import read_lexicon

Job = Callable[..., DataFrame]

IMPORT_JOBS = {
    "messages": imports.import_message_files,
    "content": imports.import_content_files,
    "edges": imports.import_edge_files,
}


def import_files(
    spark: SparkSession, layout: str, path: str, output_dir: str
) -> DataFrame:
    """Import delimited files into the Parquet table ``rows``, and quarantine malformed records."""
    return write_table(
        IMPORT_JOBS[layout](spark, path, output_dir), f"{output_dir}/rows"
    )


def write_report(
    spark: SparkSession, name: str, tables_dir: str, output_dir: str
) -> DataFrame:
    """Run a report over a directory of tables and write its result as a Parquet table."""
    report = REPORTS[name]
    accepts_output_dir = "output_dir" in inspect.signature(report).parameters
    options = {"output_dir": f"{output_dir}/{name}_files"} if accepts_output_dir else {}
    return write_table(report(spark, tables_dir, **options), f"{output_dir}/{name}")


def _make_min_int_parser(minimum: int) -> Callable[[str], int]:
    def whole_number(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return whole_number


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Argument names match the jobs' parameter names."""
    ranking_options = argparse.ArgumentParser(add_help=False)
    ranking_options.add_argument(
        "--iterations", type=_make_min_int_parser(0), default=ITERATIONS
    )
    topic_options = argparse.ArgumentParser(add_help=False)
    topic_options.add_argument(
        "--topics",
        dest="topic_count",
        type=_make_min_int_parser(2),
        default=TOPIC_COUNT,
    )
    topic_options.add_argument(
        "--words", dest="words_dir", help="WordNet's folder, or the word tables"
    )
    topic_options.add_argument(
        "--stop-words",
        dest="stop_words_path",
        help="a file of words to add to the stop list",
    )
    digest_options = argparse.ArgumentParser(add_help=False)
    digest_options.add_argument(
        "--split-digests",
        action="store_true",
        help="also split digests and loosely formatted mail",
    )

    parser = argparse.ArgumentParser(prog="mailscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Job, input_arg: str | None, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        if input_arg:
            subparser.add_argument(input_arg)
        subparser.add_argument("output_dir")
        subparser.add_argument(
            "--show",
            type=_make_min_int_parser(0),
            default=10,
            help="result rows to print",
        )
        subparser.set_defaults(job=job)
        return subparser

    analyse_parser = add_command(
        "analyse",
        archive.analyse_archive,
        None,
        digest_options,
        ranking_options,
        topic_options,
    )
    analyse_parser.add_argument("--mailboxes", dest="mailbox_path")
    analyse_parser.add_argument("--files", dest="eml_path")
    add_command("unpack", ingest.unpack_mailboxes, "mailbox_path")
    add_command(
        "parse-mailboxes", ingest.parse_mailboxes, "mailbox_path", digest_options
    )
    add_command("parse-files", ingest.parse_mail_dump, "eml_path")
    graph_parser = add_command("graph", graph_files.build_graph_files, "messages_path")
    graph_parser.add_argument(
        "--has-ids", action="store_true", help="records start with a message id"
    )
    add_command("graph-of-digests", graph_files.digests_to_graph, "mailbox_path")
    add_command("rank", ranks.rank_top_addresses, "edges_path", ranking_options)
    add_command(
        "rank-mailboxes",
        ranks.archive_to_ranks,
        "mailbox_path",
        digest_options,
        ranking_options,
    )
    add_command("topics", topics.discover_topics, "content_path", topic_options)
    add_command("topics-of-files", topics.archive_to_topics, "eml_path", topic_options)
    add_command("import", import_files, "path").add_argument(
        "--layout", choices=IMPORT_JOBS, required=True
    )
    report_parser = add_command("report", write_report, "tables_dir")
    report_parser.add_argument(
        "--name", choices=REPORTS, required=True, metavar="NAME", help="%(choices)s"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print the first rows of its result."""
    job_kwargs = dict(vars(args))
    job = job_kwargs.pop("job")
    rows_to_show = job_kwargs.pop("show")
    if "lexicon" in inspect.signature(job).parameters:
        lexicon_paths = job_kwargs.pop("words_dir"), job_kwargs.pop("stop_words_path")
        job_kwargs["lexicon"] = read_lexicon(spark, *lexicon_paths)
    result = job(spark, **job_kwargs)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session, then clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    with build_session() as spark, cleared_afterwards(spark):
        run(spark, args)
