"""Streaming jobs that monitor the feed: daily model error and the most-rated items per week."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.metrics import TARGET_RMSE, meets_target
from halfstar.functions.sql import aliased_columns
from halfstar.functions.times import MICROS_PER_HOUR, epoch_micros
from halfstar.operators.bias import BiasModel
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import top_k_per_group
from halfstar.operators.ratings import filter_usable
from halfstar.sources.store import KeyedTable
from halfstar.streaming.job import (
    StreamJob,
    foreach_batch_writer,
    deduplicate_event_stream,
    add_stored_totals,
)


class DailyError(StreamJob):
    """Tracks a fixed model's RMSE per rating date. Late events update the date they belong to.

    Restarts must use the same model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BiasModel,
        target_rmse: float = TARGET_RMSE,
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._target = target_rmse
        self._days = KeyedTable(spark, f"{folder}/days", ["rated_on"])

    def read(self) -> DataFrame:
        """Return ``(rated_on, n_events, rmse, meets_target)``."""
        return self._days.read().drop("squared_error")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        items = self._frozen(self._model.items)
        users = self._frozen(self._model.users)

        def write_batch(events: DataFrame, batch_id: int) -> None:
            batch_lookups = {
                "items": items.narrowed_to(events),
                "users": users.narrowed_to(events),
            }
            self._add(replace(self._model, **batch_lookups).predict(events), batch_id)

        return foreach_batch_writer(
            deduplicate_event_stream(filter_usable(feed).where("rated_at IS NOT NULL")),
            write_batch,
        )

    def _add(self, predictions: DataFrame, batch_id: int) -> None:
        squared_error = "sum(pow(rating - fallback_prediction, 2))"
        by_day = predictions.groupBy(
            *aliased_columns(rated_on="CAST(rated_at AS DATE)")
        )
        errors = by_day.agg(
            *aliased_columns(n_events="count(*)", squared_error=squared_error)
        )
        daily_metrics = (
            add_stored_totals(self._days, errors)
            .rows.select("*", *aliased_columns(rmse="sqrt(squared_error / n_events)"))
            .select(
                "*", *aliased_columns(meets_target=meets_target("rmse", self._target))
            )
        )
        self._days.upsert(daily_metrics, batch_id)


class TrendingItems(StreamJob):
    """Tracks the ``k`` most-rated items in multi-day sliding windows starting each UTC midnight.

    Events are dropped if their event time and arrival time differ by more than ``max_skew_hours``.
    Only the windows affected by a micro-batch are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 10,
        window_days: int = 7,
        max_skew_hours: int = 72,
    ) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._window_days = window_days
        self._max_skew = max_skew_hours * MICROS_PER_HOUR
        self._leaders = KeyedTable(
            spark, f"{folder}/leaders", ["window_start", "place"]
        )

    def read(self) -> DataFrame:
        """Return ``(window_start, place, item_id, n_events, mean_rating)``, including open windows."""
        return self._leaders.read()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        time_skew = f"abs({epoch_micros('rated_at')} - {epoch_micros('arrived_at')})"
        counts = (
            deduplicate_event_stream(
                filter_usable(feed).where(f"{time_skew} <= {self._max_skew}")
            )
            .groupBy(
                F.window("rated_at", f"{self._window_days} days", "1 day"), "item_id"
            )
            .agg(*aliased_columns(n_events="count(*)", mean_rating="avg(rating)"))
            .select("*", *aliased_columns(window_start="CAST(window.start AS DATE)"))
            .drop("window")
        )
        return foreach_batch_writer(counts, self._write, mode="update")

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the top k. Counts only grow, so only the stored top k and updated items qualify."""
        candidates = updates
        if self._leaders.store.exists():
            affected_windows = Lookup.build(
                updates.select("window_start").distinct(), "window_start"
            )
            stored_top_items = attach(
                self.read().drop("place"), affected_windows, how="left_semi"
            )
            unchanged = stored_top_items.join(
                updates, ["window_start", "item_id"], "left_anti"
            )
            candidates = updates.unionByName(unchanged)
        top_items = top_k_per_group(
            candidates, "window_start", ("-n_events", "item_id"), self._k
        )
        self._leaders.upsert(
            top_items.select(
                "window_start", "place", "item_id", "n_events", "mean_rating"
            ),
            batch_id,
        )
