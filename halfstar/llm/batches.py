"""Helpers for running vectorised Python over a column in slices of bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than their text; at this size they fit in the CPU cache.
SLICE_BYTES = 256 * 1024
_ROW_BYTES = 256

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 1024 * 1024

# Executors keep Python workers per session, so reuse one small-batch session per source session.
_SMALL_BATCH_SESSIONS: WeakKeyDictionary[SparkSession, SparkSession] = (
    WeakKeyDictionary()
)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` with Arrow batches capped at a few megabytes, unless a size is configured.

    Spark's default suits short rows. With documents, each task holds several copies of a batch of
    tens of megabytes, both off-heap in the JVM and in Python. Batch size is a session setting, so
    the DataFrame is moved to a separate session with otherwise identical configuration, leaving the
    caller's session unchanged.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_KEY, None) is not None:
        return df
    batch_session = _SMALL_BATCH_SESSIONS.setdefault(spark, spark.newSession())
    target_conf = spark.conf.getAll | {BATCH_BYTES_KEY: str(_BATCH_BYTES)}
    current_conf = batch_session.conf.getAll
    for key in current_conf.keys() - target_conf.keys():
        batch_session.conf.unset(key)
    for key, value in target_conf.items() - current_conf.items():
        batch_session.conf.set(key, value)

    view_name = f"halfstar_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a no-op filter to keep it distinct from the caller's.
    df.where("true").createGlobalTempView(view_name)
    try:
        return batch_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def slice_by_sizes(sizes: np.ndarray, size: int) -> Iterator[slice]:
    """Return contiguous slices whose ``sizes`` sum to about ``size``, plus at most one element."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_array(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``size`` bytes or list elements, plus at most one text or list."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return slice_by_sizes(
        lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES, size
    )


def struct_udf(
    func: Callable[..., Mapping[str, Any]], schema_ddl: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with the schema ``schema_ddl``.

    ``func`` takes one Arrow array per argument and returns one sequence per field. The arguments
    are sliced by the size of the first, so worker memory scales with the longest single value
    rather than with Spark's batch size.
    """
    return streaming_udf(lambda *columns: [func(*columns)], schema_ddl, size)


def streaming_udf(
    func: Callable[..., Iterable[Mapping[str, Any]]], schema_ddl: str, size: int
) -> Callable[..., Column]:
    """Like ``struct_udf``, but for large results that ``func`` yields a few rows at a time."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in slice_array(columns[0], size):
                for result in func(*(column[rows] for column in columns)):
                    arrays = [
                        pa.array(result[field.name], field.type)
                        for field in arrow_fields
                    ]
                    yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        # Workers are reused across tasks and would otherwise hold their peak memory in later jobs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    udf = F.arrow_udf(process_batches, schema)
    return lambda *columns: udf(F.struct(*columns))


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by the numeric column ``key`` so that no group spans two batches."""
    carryover = None
    for batch in batches:
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch])
        if batch.num_rows:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield batch[:last_group_start]
            carryover = batch[last_group_start:]
    if carryover is not None:
        yield carryover
