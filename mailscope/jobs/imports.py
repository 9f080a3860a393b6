"""Import delimited files from earlier runs as typed DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from mailscope.functions.addresses import split_addresses
from mailscope.scratch import stage_as_parquet
from mailscope.session import reads_small_files
from mailscope.sources import delimited


@reads_small_files
def import_files(
    spark: SparkSession,
    path: str,
    layout: delimited.DelimitedFormat,
    output_dir: str,
    source: Column | str = "path",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read delimited files and return the valid records, with ``source`` as the first column.

    The files are parsed once. Malformed records are written to ``quarantine`` in the output
    directory, with their source and the error. The source is the file's ``path`` or an expression
    derived from it, such as an id in the file name. ``prepare`` optionally transforms all records,
    valid or not, before they are staged.
    """
    records_df = delimited.scan_delimited(spark, path, layout)
    records_df = records_df.select(source, *records_df.drop("path").columns)
    records_df = stage_as_parquet(
        prepare(records_df) if prepare else records_df, "records"
    )
    delimited.select_malformed_records(records_df).write.json(
        f"{output_dir}/quarantine"
    )
    return delimited.select_valid_records(records_df)


def import_message_files(
    spark: SparkSession, path: str, output_dir: str, source: Column | str = "path"
) -> DataFrame:
    """Import ``Date|From|To|Message`` files, with the addresses as ``from_list`` and ``to_list``.

    Older files store a missing date as the string ``None``, which is converted to null.
    """
    messages_df = import_files(
        spark, path, delimited.MESSAGES_FORMAT, output_dir, source
    ).withColumns(
        {
            "date_header": nullif("date_header", lit("None")),
            "from_addrs": split_addresses(col("from_addrs")),
            "to_addrs": split_addresses(col("to_addrs")),
        }
    )
    return messages_df.withColumnsRenamed(
        {"from_addrs": "from_list", "to_addrs": "to_list"}
    )


def import_content_files(
    spark: SparkSession, path: str, output_dir: str, source: Column | str = "path"
) -> DataFrame:
    """Import ``|Message`` files as ``row_index`` and ``message``."""
    return import_files(spark, path, delimited.CONTENT_FORMAT, output_dir, source)


def import_edge_files(
    spark: SparkSession, path: str, output_dir: str, source: Column | str = "path"
) -> DataFrame:
    """Import ``,From,To`` files as ``src`` and ``dst``, treating quotes as literal characters."""
    edges_df = import_files(
        spark, path, delimited.UNQUOTED_EDGES_FORMAT, output_dir, source
    )
    return edges_df.drop("edge_index")
