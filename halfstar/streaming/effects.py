"""Streaming jobs that incrementally update item and user effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.sql import double, aliased_columns
from halfstar.operators.bias import (
    DEFAULT_LAM,
    BiasModel,
    ItemTotals,
    aggregate_item_totals,
)
from halfstar.operators.ordering import top_k
from halfstar.operators.ratings import filter_usable
from halfstar.sources.scratch import checkpoint
from halfstar.sources.store import KeyedTable, TableStore
from halfstar.streaming.job import (
    StreamJob,
    foreach_batch_writer,
    deduplicate_event_stream,
)

_N_POPULAR_ITEMS = 10_000


class LiveItemEffects(StreamJob):
    """Maintains item counts and effects over ``history`` and all feed events processed so far.

    Every event changes the global mean mu and therefore every effect. Each micro-batch only
    upserts the totals of its own items, and effects are derived from the stored totals on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        lam: float = DEFAULT_LAM,
    ) -> None:
        super().__init__(spark, folder)
        self._history = history
        self._lam = lam
        self._history_totals = TableStore(spark, f"{folder}/history_totals")
        self._feed_totals = KeyedTable(spark, f"{folder}/feed_totals", ["item_id"])

    def read(self) -> DataFrame:
        """Return ``(item_id, times_rated, rating_sum, item_effect)``."""
        stored_totals = self._history_totals.read("rows")
        if self._feed_totals.store.exists():
            stored_totals = stored_totals.unionByName(self._feed_totals.read())
        totals = ItemTotals.from_totals(stored_totals)
        return totals.table.rows.select(
            "*", *aliased_columns(item_effect=totals.effect(self._lam))
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        self._history_totals.commit(
            {"rows": aggregate_item_totals(filter_usable(self._history))}, version=0
        )
        totals = aggregate_item_totals(deduplicate_event_stream(filter_usable(feed)))
        return foreach_batch_writer(totals, self._feed_totals.upsert, mode="update")


class LiveUserEffects(StreamJob):
    """Maintains effects for users in the feed, using the fixed mu and item effects of ``model``.

    The model's users seed the streaming state once, through a second source. After that, each
    micro-batch only reads and writes the sums of its own users. Restarts must use the same model.
    """

    def __init__(self, spark: SparkSession, folder: str, model: BiasModel) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._history = TableStore(spark, f"{folder}/history")
        self._users = KeyedTable(spark, f"{folder}/users", ["user_id"])

    def read(self) -> DataFrame:
        """Return ``(user_id, n_history, n_feed, user_effect)``."""
        return self._users.read()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        mu = double(self._model.mu)
        lam = double(self._model.lam)
        history = self._model.users.rows.select(
            "user_id",
            *aliased_columns(
                n_history="n_ratings", residual=f"user_effect * (n_ratings + {lam})"
            ),
        )
        self._history.commit({"rows": history}, version=0)
        (commit,) = self._history.commits()
        history_stream = self.spark.readStream.schema(history.schema).parquet(
            f"{commit.path}/rows"
        )

        events = self._with_item_effects(
            deduplicate_event_stream(filter_usable(feed))
        ).select(
            "user_id",
            "rating",
            *aliased_columns(residual=f"rating - {mu} - coalesce(item_effect, 0)"),
        )
        n_history = "coalesce(sum(n_history), 0)"
        effect = f"sum(residual) / ({n_history} + count(rating) + {lam})"
        users = (
            events.unionByName(history_stream, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                *aliased_columns(
                    n_history=n_history, n_feed="count(rating)", user_effect=effect
                )
            )
        )
        return foreach_batch_writer(
            users.where("n_feed > 0"), self._users.upsert, mode="update"
        )

    def _with_item_effects(self, events: DataFrame) -> DataFrame:
        """Join item effects onto the events.

        If a shuffle join is needed, popular items are resolved by a broadcast join first. Their
        ``item_id`` is then overwritten with ``event_id`` to avoid skew on the join key.
        """
        items = self._frozen(self._model.items.select("item_effect"))
        if items.lookup.fits_broadcast():
            return events.join(items.hinted(), "item_id", "left")
        hot_items = top_k(
            self._model.items.rows, ("-times_rated", "item_id"), _N_POPULAR_ITEMS
        )
        hot_items = checkpoint(
            hot_items.selectExpr("item_id", "item_effect AS early_effect")
        )
        return (
            events.join(F.broadcast(hot_items), "item_id", "left")
            .withColumn(
                "item_id", F.expr("IF(early_effect IS NULL, item_id, event_id)")
            )
            .join(items.hinted(), "item_id", "left")
            .withColumn("item_effect", F.coalesce("early_effect", "item_effect"))
        )
