"""Base class and helpers for streaming jobs: output and checkpoint location, and query startup."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, ReusableLookup, attach
from halfstar.operators.ratings import deduplicate_events
from halfstar.session import STATE_PARTITIONS, is_local
from halfstar.sources.store import KeyedTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State is unbounded, so a cluster uses this many partitions even if it starts with few cores. Each
# stateful task reports a metric per partition to the driver, so that overhead grows quadratically.
# More partitions are used only to match the core count, or if ``STATE_PARTITIONS`` is set higher.
_CLUSTER_STATE_PARTITIONS = 64

# Starting a query temporarily overrides the session config, so starts must be serialized.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` and resumes from it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._cached = ExitStack()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or run at an interval such as ``every="1 minute"``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        # There is no watermark, so state is unbounded and belongs on disk rather than on the heap.
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        }
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        with _START_LOCK, _override_session_conf(
            self.spark, settings | self._state_partitions()
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all available data and block until the query terminates."""
        with self._cached:
            self.start(*streams).awaitTermination()
        return self

    def close(self) -> None:
        """Release the static lookup tables cached by ``start``. Call after the query stops."""
        self._cached.close()

    def _frozen(self, lookup: Lookup) -> ReusableLookup:
        return self._cached.enter_context(ReusableLookup(lookup))

    def _state_partitions(self) -> dict[str, str]:
        n_cores = self.spark.sparkContext.defaultParallelism
        default = str(n_cores if is_local(self.spark) else _CLUSTER_STATE_PARTITIONS)
        max_partitions = max(n_cores, _CLUSTER_STATE_PARTITIONS)
        n_partitions = min(
            int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY, default)), max_partitions
        )
        return {
            _SHUFFLE_PARTITIONS_KEY: str(
                STATE_PARTITIONS.of(self.spark) or n_partitions
            )
        }

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink."""


def deduplicate_event_stream(feed: DataFrame) -> DataFrame:
    """Keep the first row per ``event_id``. Duplicates can arrive any time, so state never expires.

    Spark shuffles each row to the task that holds the state for its id. Deduplicating within each
    Arrow batch first prevents a heavily duplicated event from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["event_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return deduplicate_events(feed.mapInArrow(deduplicate_batches, feed.schema))


def foreach_batch_writer(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Pass each micro-batch and its id to ``write_batch``, which must be idempotent per batch id.

    Each batch is fully materialized once, because streaming state is only committed that way.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist().count()
        try:
            write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.outputMode(mode).foreachBatch(process_batch)


def add_stored_totals(table: KeyedTable, increments: DataFrame) -> Lookup:
    """Add the matching totals stored in the small ``table`` to a micro-batch's per-key sums."""
    batch_totals = Lookup.build(increments, *table.keys)
    if not table.store.exists():
        return batch_totals
    stored_totals = attach(
        table.read().select(*increments.columns), batch_totals.select(), how="left_semi"
    )
    sum_exprs = {
        name: f"sum({name})" for name in increments.columns if name not in table.keys
    }
    totals = (
        batch_totals.rows.unionByName(stored_totals)
        .groupBy(*table.keys)
        .agg(*aliased_columns(**sum_exprs))
    )
    return Lookup.build(totals, *table.keys)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A streaming query copies it at startup."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
