"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import warnings
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from halfstar.functions.sql import aliased_columns
from halfstar.session import ROWS_PER_TASK, is_local, map_concurrently
from halfstar.sources.filesystem import TemporaryFolder, qualify_path

# Thread attribute listing the folders to delete when the thread's current job ends. Unlike a
# thread-local object, the attribute name can be pickled with a task's closure.
_STAGED = "halfstar_staged"

# Thread attribute indicating whether the thread's checkpoints should also be cleaned up.
_RELEASES_ALL = "halfstar_releases_all"

_ROW_GROUP_BYTES = 32 * 1024 * 1024

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each session's original shuffle cleanup setting, with one entry per job currently overriding it.
_scratch_values_by_session: dict[SparkSession, list[str]] = {}
_OVERRIDING = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir()).location
    elif not is_local(spark) and qualify_path(spark, folder).startswith("file:"):
        warnings.warn(
            f"spark.checkpoint.dir is a local path; every machine must mount {folder}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark)).location


@contextmanager
def releasing_staged_tables() -> Iterator[None]:
    """On exit, delete the tables that this thread staged inside the block.

    Intended for jobs that persist their own result.
    """
    thread_state = vars(threading.current_thread())
    outer_folders = thread_state.get(_STAGED)
    folders = []
    thread_state[_STAGED] = folders
    try:
        yield
    finally:
        thread_state[_STAGED] = outer_folders
        for folder in folders:
            folder.remove()


def stage(rows: DataFrame, row_group_bytes: int = _ROW_GROUP_BYTES) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later scans can prune columns.

    A row group is the smallest unit of one task's output that a downstream task can be assigned.
    """
    path = _create_staging_path(rows.sparkSession)
    rows.write.option("parquet.block.size", row_group_bytes).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``job`` and clean up its intermediate tables and shuffle files."""
    path, thread_state = _create_staging_path(spark), vars(threading.current_thread())
    outer_releases_all, thread_state[_RELEASES_ALL] = (
        thread_state.get(_RELEASES_ALL),
        True,
    )
    try:
        with freeing_shuffles(spark), releasing_staged_tables():
            result_df = job()
            result_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    finally:
        thread_state[_RELEASES_ALL] = outer_releases_all
    return spark.read.schema(result_df.schema).parquet(path)


def stage_results(
    spark: SparkSession, jobs: Iterable[Callable[[], DataFrame]], n_rows: int
) -> list[DataFrame]:
    """Run ``stage_result`` for each job, given an input size of ``n_rows`` rows.

    Small jobs run concurrently. Large jobs run sequentially to limit peak disk usage.
    """
    if n_rows <= ROWS_PER_TASK.of(spark):
        return map_concurrently(spark, lambda job: stage_result(spark, job), jobs)
    return [stage_result(spark, job) for job in jobs]


def stage_in_waves(
    source: DataFrame, build_wave: Callable[[DataFrame, int], DataFrame], n_waves: int
) -> DataFrame:
    """Run ``build_wave(source, i)`` for each wave in sequence and stage the results as one table.

    ``source`` stays staged until the last wave ends. Shuffle files are cleaned up after each wave.
    """
    if n_waves == 1:
        return stage(build_wave(source, 0))
    spark = source.sparkSession
    path = _create_staging_path(spark)
    with freeing_shuffles(spark), releasing_staged_tables():
        source = stage(source)
        for wave_index in range(n_waves):
            wave_df = build_wave(source, wave_index)
            wave_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                path, mode="append"
            )
    return spark.read.schema(wave_df.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a summary DataFrame and truncate its lineage."""
    if getattr(threading.current_thread(), _RELEASES_ALL, None):
        # Stage instead: native checkpoints are not cleaned up before garbage collection.
        return stage(rows)
    shared_folder(rows.sparkSession)
    # toDF assigns new attribute IDs, so the result can be joined to its source without ambiguity.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and collect aggregate metrics for planning in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def _create_staging_path(spark: SparkSession) -> str:
    folder = TemporaryFolder(spark, shared_folder(spark))
    if (folders := getattr(threading.current_thread(), _STAGED, None)) is not None:
        folders.append(folder)
    return f"{folder.location}/rows"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of on garbage collection."""
    with _OVERRIDING:
        saved_values = _scratch_values_by_session.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_FREE_SHUFFLES)
        )
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _OVERRIDING:
            original_value = saved_values.pop()
            if not saved_values:
                del _scratch_values_by_session[spark]
                spark.conf.set(_FREE_SHUFFLES, original_value)
