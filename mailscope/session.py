"""SparkSession setup, recommended configuration and query plan thresholds."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's default file open cost of 4 MB would limit each task to 32 small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(64 << 10)}
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(8 << 20)}

RECOMMENDED_SETTINGS = {
    **_SMALL_FILE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Iterative and streaming jobs plan many small, similar queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming deduplication state (seen IDs) on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class PlanThreshold:
    """A size threshold that selects an execution strategy. Thresholds never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value for ``key``, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A join key with more rows than this is treated as skewed and split across tasks.
MAX_ROWS_PER_KEY = PlanThreshold("spark.mailscope.rowsPerKey", 100_000)
# A lexicon of up to this many words is broadcast; a larger one is joined.
MAX_LEXICON_WORDS = PlanThreshold("spark.mailscope.lexiconWords", 1_000_000)
# A file up to this size is read whole; a larger one is streamed or split.
MAX_WHOLE_FILE_BYTES = PlanThreshold("spark.mailscope.wholeFileBytes", 32 << 20)

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 4_000_000


def build_session(
    app_name: str = "mailscope",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which the library does not require."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` narrow rows: up to one per core, or more if needed."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_ROWS_PER_TASK)
    )
    return max(2, parallelism, math.ceil(rows / _MAX_ROWS_PER_TASK))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def short_splits(spark: SparkSession) -> Iterator[None]:
    """Use small input splits within a ``with`` block, unless the session sets its own split size.

    Intended for text processed by Python workers. Tasks stay short regardless of input size, and
    little data queues at a worker, whose socket can block when both directions' buffers are full.
    """
    settings = {
        key: spark.conf.get(key, value) for key, value in _SMALL_SPLIT_SETTINGS.items()
    }
    with temporary_settings(spark, settings):
        yield


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object]
) -> list[object]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Waits for all actions, then returns their results or raises the first error in argument order.
    The actions share the session, so they must not change its settings.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def reads_small_files(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to pack thousands of files per task, unless the session sets an open cost."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _SMALL_FILE_SETTINGS.items()
        }
        with temporary_settings(spark, settings):
            return job(spark, *args, **kwargs)

    return wrapper
