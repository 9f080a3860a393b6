"""Read and write a directory of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.schemas import TABLE_SCHEMAS
from mailscope.sources.filesystem import size_in_bytes

# Minimum on-disk bytes per text-processing task, and the approximate Parquet row group size.
_BYTES_PER_TASK = 128 << 10
_ROW_GROUP_BYTES = 32 << 20


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_balanced(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parallelise expensive per-row processing.

    A table with too few row groups to use all cores is repartitioned evenly. A larger table keeps
    its input partitioning, which avoids a shuffle.
    """
    df = read_table(spark, tables_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = size_in_bytes(spark, table_path(tables_dir, name))
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _ROW_GROUP_BYTES:
        return df
    return df.repartition(num_partitions)


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream steps avoid recomputing it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
