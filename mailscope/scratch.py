"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mailscope.sources.filesystem import ManagedDirectory, write_atomically_if_absent

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session may leave it unset, and then gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not root_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="mailscope-")
        atexit.register(shutil.rmtree, root_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def _get_app_scratch_dir(spark: SparkSession) -> str:
    return (
        _scope.get()
        or f"{get_scratch_root(spark)}/mailscope-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def publish_if_absent(
    spark: SparkSession, target_dir: str, write_fn: Callable[[str], object]
) -> bool:
    """Stage the output of ``write_fn`` in scratch and publish it as ``target_dir`` if absent."""
    return write_atomically_if_absent(
        spark, target_dir, write_fn, drafts_dir=_get_app_scratch_dir(spark)
    )


@contextmanager
def cleared_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Write final results inside the block."""
    scratch_dir = ManagedDirectory(spark, get_scratch_root(spark), "mailscope")
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Best for narrow rows read back in full."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet with the given writer ``options`` and read them back.

    Unlike a checkpoint, the table supports column pruning, can be read with new input splits,
    and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, prefix)
    rows.write.options(**options).parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)
