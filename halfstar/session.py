"""Spark session helpers and library configuration settings."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

_MAX_CONCURRENT_JOBS = 8


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting. Settings affect the execution plan but never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast instead of shuffled.
BROADCAST_LIMIT = IntSetting("spark.halfstar.broadcastLimitBytes", 64 * 1024 * 1024)

# Maximum rows per key in a single task. Skewed keys above this limit are split.
ROWS_PER_TASK = IntSetting("spark.halfstar.rowsPerTask", 2_000_000)

# Number of streaming state partitions, fixed when the stream first starts.
STATE_PARTITIONS = IntSetting("spark.halfstar.statePartitions", 0)


def session_builder(app_name: str = "halfstar") -> SparkSession.Builder:
    """Return a builder with recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        # Iterative jobs reuse more generated classes than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` that uses every core and respects ``ROWS_PER_TASK``."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_TASK.of(spark)),
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], values: Iterable[T]
) -> list[R]:
    """Run an independent Spark action per value concurrently, so the jobs share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), value)
            for value in values
        ]
        return [future.result() for future in futures]
