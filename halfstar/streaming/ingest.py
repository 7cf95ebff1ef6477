"""Append-mode streaming jobs that validate events and join requests with their outcomes."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.sql import aliased_columns
from halfstar.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros
from halfstar.operators.lookup import Lookup, attach, find_hot_keys
from halfstar.operators.ratings import filter_usable, with_status
from halfstar.session import ROWS_PER_TASK
from halfstar.sources.store import TableStore
from halfstar.streaming.job import (
    StreamJob,
    foreach_batch_writer,
    deduplicate_event_stream,
)

_PAIR_KEY = ["user_id", "item_id"]
_SALT_CONDITIONS = {"request_salts": "asks", "event_salts": "NOT asks"}
_MIN_TIME_SLOT = -(2**62)


class FeedIngest(StreamJob):
    """Stores each feed event once: enriched with title and genres, or quarantined with a reason."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        self._movies = movies
        self._store = TableStore(spark, f"{folder}/events")

    def read(self) -> DataFrame:
        """Return the accepted events."""
        return self._store.read("accepted")

    def rejected(self) -> DataFrame:
        """Return the quarantined events with their rejection ``reason``."""
        return self._store.read("rejected")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        movie_lookup = self._frozen(Lookup.measure(self._movies, "item_id").recurring())

        def write_batch(events: DataFrame, batch_id: int) -> None:
            rejected = with_status(events).where("status <> 'usable'")
            tables = {
                "accepted": attach(
                    filter_usable(events), movie_lookup.narrowed_to(events).recurring()
                ),
                "rejected": rejected.withColumnRenamed("status", "reason"),
            }
            self._store.accumulate(tables, version=batch_id)

        return foreach_batch_writer(deduplicate_event_stream(feed), write_batch)


class RequestOutcomes(StreamJob):
    """Joins requests with ratings of the same user-item pair that follow within the maximum wait.

    The join key includes a time slot as wide as the maximum wait, so a rating is only compared
    with recent requests. Hot pairs detected by ``salt_hot_pairs`` are salted to reduce skew.
    """

    _SCHEMA = (
        "request_id bigint, event_id bigint, user_id bigint, item_id bigint, rating double,"
        " wait_seconds bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_wait_hours: int = 168
    ) -> None:
        super().__init__(spark, folder)
        self._max_wait = max_wait_hours * MICROS_PER_HOUR
        self._matches = f"{folder}/matches"
        self._hot_pairs = TableStore(spark, f"{folder}/hot_pairs")

    def salt_hot_pairs(self, requests: DataFrame, feed: DataFrame) -> Self:
        """Detect hot pairs in static traffic tables and store salt counts for each join side.

        Call this before any start, with tables that cover everything the stream has read. Rows
        already in state cannot be re-salted, so if a pair needs more salts after the first start,
        the new counts only apply from the first slot after all of its existing rows.
        """
        traffic = (
            requests.select(
                *_PAIR_KEY,
                *aliased_columns(asks="true", slot=self._slot("requested_at")),
            )
            .unionByName(
                feed.select(
                    *_PAIR_KEY,
                    *aliased_columns(asks="false", slot=self._slot("rated_at")),
                )
            )
            .dropna()
        )
        hot_keys = find_hot_keys(traffic, traffic.columns, ROWS_PER_TASK.of(self.spark))
        salt_counts = {
            name: f"max(IF({condition}, _salts, 1))"
            for name, condition in _SALT_CONDITIONS.items()
        }
        required = hot_keys.rows.groupBy(*_PAIR_KEY).agg(
            *aliased_columns(**salt_counts)
        )
        if not self._hot_pairs.exists():
            periods = required.select(
                *_PAIR_KEY,
                *aliased_columns(first_slot=f"{_MIN_TIME_SLOT}L"),
                *_SALT_CONDITIONS,
            )
            self._hot_pairs.commit({"rows": periods})
            return self

        max_salts = aliased_columns(
            **{name: f"max({name})" for name in _SALT_CONDITIONS}
        )
        periods = self._hot_pairs.read("rows")
        existing = periods.select(*required.columns)
        increased = Lookup.build(
            existing.union(required)
            .groupBy(*_PAIR_KEY)
            .agg(*max_salts)
            .subtract(existing),
            *_PAIR_KEY,
        )
        if increased.n_rows:
            # Each request is also replicated into the next slot.
            by_pair = attach(traffic, increased, how="inner").groupBy(*required.columns)
            new_periods = by_pair.agg(
                *aliased_columns(first_slot="max(slot + IF(asks, 2, 1))")
            )
            by_period = periods.unionByName(new_periods).groupBy(
                *_PAIR_KEY, "first_slot"
            )
            self._hot_pairs.commit({"rows": by_period.agg(*max_salts)})
        return self

    def read(self) -> DataFrame:
        """Return all request-event matches with the wait time in whole seconds."""
        return self.spark.read.schema(self._SCHEMA).parquet(self._matches)

    def _writer(self, requests: DataFrame, feed: DataFrame) -> DataStreamWriter:
        if not self._hot_pairs.exists():
            empty_df = self.spark.range(0).select(
                *aliased_columns(
                    user_id="id",
                    item_id="id",
                    first_slot="id",
                    **dict.fromkeys(_SALT_CONDITIONS, "1"),
                )
            )
            self._hot_pairs.commit({"rows": empty_df})
        periods_desc = f"sort_array(collect_list(array(first_slot, {', '.join(_SALT_CONDITIONS)})), false)"
        by_pair = (
            self._hot_pairs.read("rows")
            .groupBy(*_PAIR_KEY)
            .agg(*aliased_columns(periods=periods_desc))
        )
        hot_pairs = Lookup.build(by_pair, *_PAIR_KEY).hinted()

        request_slot = self._slot("requested_at")
        slots = f"explode(array({request_slot}, {request_slot} + 1))"
        keyed_requests = requests.select(
            "*", *aliased_columns(asked=epoch_micros("requested_at"), slot=slots)
        )
        keyed_requests = _salt_hot_pairs(
            keyed_requests, hot_pairs, own="request", other="event"
        )
        keyed_events = deduplicate_event_stream(
            filter_usable(feed).where("rated_at IS NOT NULL")
        ).select(
            "*",
            *aliased_columns(
                rated=epoch_micros("rated_at"), slot=self._slot("rated_at")
            ),
        )
        keyed_events = _salt_hot_pairs(
            keyed_events, hot_pairs, own="event", other="request"
        )
        wait_seconds = f"(rated - asked) DIV {MICROS_PER_SECOND}"
        matches = (
            keyed_requests.join(
                keyed_events, [*_PAIR_KEY, "slot", "request_salt", "event_salt"]
            )
            .where(f"rated - asked BETWEEN 0 AND {self._max_wait}")
            .select(
                "request_id",
                "event_id",
                *_PAIR_KEY,
                "rating",
                *aliased_columns(wait_seconds=wait_seconds),
            )
        )
        return matches.writeStream.format("parquet").option("path", self._matches)

    def _slot(self, timestamp_col: str) -> str:
        return f"({epoch_micros(timestamp_col)} DIV {self._max_wait})"


def _salt_hot_pairs(
    df: DataFrame, hot_pairs: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each row to one ``own`` salt and explode all ``other`` salts, so rows join only once."""
    salt_exprs = {
        f"{own}_salt": f"pmod(hash({own}_id), coalesce({own}_salts, 1))",
        f"{other}_salt": f"explode(sequence(0, coalesce({other}_salts, 1) - 1))",
    }
    return (
        df.join(hot_pairs, _PAIR_KEY, "left")
        .select(
            "*",
            *aliased_columns(
                period="get(filter(periods, period -> period[0] <= slot), 0)"
            ),
        )
        .select(
            "*", *aliased_columns(request_salts="period[1]", event_salts="period[2]")
        )
        .select(*df.columns, *aliased_columns(**salt_exprs))
    )
