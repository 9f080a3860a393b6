"""Schemas, readers and writers for delimited message, content, edge, node and rank files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif, size, when

from mailscope.functions.arrays import prevent_inlining
from mailscope.sources.records import read_records, split_fields


@dataclass(frozen=True)
class Field:
    """A column of a delimited file.

    Attributes:
        name: the DataFrame column name.
        title: the column name in the header line.
        data_type: the Spark SQL data type.
        pattern: an optional regex that the entire value must match.
        required: whether the value must be non-empty.
    """

    name: str
    title: str
    data_type: str = "string"
    pattern: str | None = None
    required: bool = False


@dataclass(frozen=True)
class DelimitedFormat:
    """The declared schema of a delimited file.

    Attributes:
        separator: the field delimiter.
        fields: the columns, in order.
        quoted: whether fields may be enclosed in double quotes.
        allows_surplus: whether extra trailing fields are ignored rather than rejected.
    """

    separator: str
    fields: tuple[Field, ...]
    quoted: bool = True
    allows_surplus: bool = False

    @property
    def columns(self) -> list[str]:
        """The DataFrame column names."""
        return [field.name for field in self.fields]

    @property
    def header(self) -> list[str]:
        """The column names in the header line."""
        return [field.title for field in self.fields]


_INDEX_PATTERN = "[0-9]{1,18}"

MESSAGES_FORMAT = DelimitedFormat(
    "|",
    (
        Field("date_header", "Date"),
        Field("from_addrs", "From"),
        Field("to_addrs", "To"),
        Field("message", "Message"),
    ),
)
MESSAGES_WITH_IDS_FORMAT = DelimitedFormat(
    "|", (Field("msg_id", "", "bigint", "-?[0-9]{1,19}"), *MESSAGES_FORMAT.fields)
)
CONTENT_FORMAT = DelimitedFormat(
    "|", (Field("row_index", "", "bigint", _INDEX_PATTERN), Field("message", "Message"))
)
EDGES_FORMAT = DelimitedFormat(
    ",",
    (
        Field("edge_index", "", "bigint"),
        Field("src", "From", required=True),
        Field("dst", "To", required=True),
    ),
    allows_surplus=True,
)
UNQUOTED_EDGES_FORMAT = replace(EDGES_FORMAT, quoted=False)
NODES_FORMAT = DelimitedFormat(
    ",", (Field("node_id", "", "bigint", _INDEX_PATTERN), Field("email", "email"))
)
RANKS_FORMAT = DelimitedFormat(
    ",", (Field("email", "email"), Field("pagerank", "pagerank", "double"))
)
NUMBERED_LINKS_FORMAT = DelimitedFormat(
    ",",
    tuple(
        Field(name, name, "bigint", _INDEX_PATTERN)
        for name in ("src_id", "dst_id", "messages")
    ),
)


def write_delimited(rows: DataFrame, folder: str, layout: DelimitedFormat) -> None:
    """Write part files to a new directory, each with a header, quoting only where needed."""
    rows.select(*layout.columns).toDF(*layout.header).write.csv(
        folder,
        sep=layout.separator,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_ranks(ranks_df: DataFrame, folder: str) -> None:
    """Write the top ranks as a single file, sorted by ``place``."""
    write_delimited(
        ranks_df.repartition(1).sortWithinPartitions("place"), folder, RANKS_FORMAT
    )


def scan_delimited(
    spark: SparkSession, path: str, layout: DelimitedFormat
) -> DataFrame:
    """Parse and validate all records in the files at or below ``path``, keeping malformed ones.

    Returns the file's ``path`` as a URI and the layout's columns, with empty fields as null.
    Malformed records also have their validation error in ``problem`` and raw text in ``record``.
    Empty lines and header lines are skipped wherever they occur.
    """
    fields = col("fields")
    parsed_fields = when(
        ~col("unclosed"), split_fields(col("record"), layout.separator, layout.quoted)
    )
    records_df = (
        read_records(spark, path, layout.separator, layout.quoted)
        .filter(col("record") != "")
        .withColumn("fields", prevent_inlining(parsed_fields))
        .filter(~fields.eqNullSafe(lit(layout.header)))
        .withColumn("problem", _validation_error(fields, layout))
    )
    typed_columns = [
        nullif(get(fields, position), lit(""))
        .try_cast(field.data_type)
        .alias(field.name)
        for position, field in enumerate(layout.fields)
    ]
    malformed_record = when(col("problem").isNotNull(), col("record")).alias("record")
    return records_df.select("path", *typed_columns, "problem", malformed_record)


def _validation_error(fields: Column, layout: DelimitedFormat) -> Column:
    error = when(fields.isNull(), "a quote is left open")
    error = error.when(size(fields) < len(layout.fields), "too few fields")
    if not layout.allows_surplus:
        error = error.when(size(fields) > len(layout.fields), "too many fields")
    for position, field in enumerate(layout.fields):
        if field.required:
            error = error.when(get(fields, position) == "", f"invalid {field.name}")
        if field.pattern is not None:
            is_valid = get(fields, position).rlike(rf"\A{field.pattern}\z")
            error = error.when(~is_valid, f"invalid {field.name}")
    return error


def select_valid_records(scanned_df: DataFrame) -> DataFrame:
    """Return the ``path`` and data columns of the valid records from :func:`scan_delimited`."""
    return scanned_df.filter(col("problem").isNull()).drop("problem", "record")


def select_malformed_records(scanned_df: DataFrame) -> DataFrame:
    """Return the first column, ``problem`` and ``record`` of the records that failed validation."""
    source_column = scanned_df.columns[0]
    return scanned_df.filter(col("problem").isNotNull()).select(
        source_column, "problem", "record"
    )


def read_delimited(
    spark: SparkSession, path: str, layout: DelimitedFormat
) -> DataFrame:
    """Read the layout's columns from delimited files, dropping malformed records."""
    return select_valid_records(scan_delimited(spark, path, layout)).drop("path")
