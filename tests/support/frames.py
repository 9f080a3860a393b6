"""Build small DataFrames and directories for tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import collect_rows


def make_df(spark, schema: str, rows):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_edges_df(spark, pairs):
    rows = [(edge_id, *pair) for edge_id, pair in enumerate(pairs)]
    return make_df(spark, "edge_id bigint, src string, dst string", rows)


def make_raw_messages_df(spark, messages):
    return make_df(spark, "file_id bigint, raw_bytes binary", enumerate(messages))


def evaluate_column_function(spark, function, values, data_type="string") -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    results = dict(
        collect_rows(
            input_df.select("position", function(col("value")).alias("result"))
        )
    )
    return [results[position] for position in range(len(results))]


def write_files(directory: Path, files: dict[str, bytes | str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_part_files(directory: Path) -> list[str]:
    return [
        part_file.read_bytes().decode()
        for part_file in sorted(directory.glob("part-*"))
    ]


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
