"""Upserted tables that keep the latest version of each row, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ratings import filter_usable
from halfstar.sources.store import KeyedTable


class CurrentRatings:
    """The latest rating per user and item, with the ``origin`` and ``origin_id`` of its source row.

    The latest ``rated_at`` takes precedence, with null treated as oldest. Ties are broken in favour
    of the feed, then the larger id.
    """

    _RECENCY = "struct(rated_at, origin = 'feed' AS from_feed, origin_id)"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, ["user_id", "item_id"])

    def merge_history(self, ratings_df: DataFrame) -> None:
        """Upsert the valid historical ratings, identified by ``rating_id``."""
        self._merge(ratings_df, "history", "rating_id")

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Upsert the valid feed events, identified by ``event_id``."""
        self._merge(feed_df, "feed", "event_id")

    def read(self) -> DataFrame:
        """Read the current ratings."""
        return self.table.read()

    def _merge(self, df: DataFrame, origin: str, id_col: str) -> None:
        versions_df = filter_usable(df).select(
            "user_id",
            "item_id",
            "rating",
            "rated_at",
            *aliased_columns(origin=repr(origin), origin_id=id_col),
        )
        upsert_latest(self.table, versions_df, self._RECENCY)


class Catalogue:
    """The movie catalogue with its updates applied.

    Any update overrides the initial record. Among updates the latest ``updated_at`` takes
    precedence, with null treated as oldest. Ties are broken by the larger ``update_id``.
    """

    _RECENCY = "struct(updated_at, update_id)"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, f"{folder}/movies", ["item_id"])
        self._rejected = KeyedTable(spark, f"{folder}/rejected_updates", ["update_id"])

    def merge_listing(self, movies_df: DataFrame) -> None:
        """Upsert the initial catalogue snapshot."""
        null_cols = aliased_columns(
            updated_at="CAST(NULL AS TIMESTAMP_NTZ)", update_id="CAST(NULL AS BIGINT)"
        )
        versions_df = movies_df.select("item_id", "title", "genres", *null_cols)
        upsert_latest(self.table, versions_df, self._RECENCY)

    def merge_updates(self, updates_df: DataFrame) -> None:
        """Upsert full-row movie updates and quarantine those with a null ``item_id``."""
        missing_id_df = updates_df.where("item_id IS NULL").selectExpr(
            "*", "'no_item' AS reason"
        )
        upsert_latest(self._rejected, missing_id_df, self._RECENCY)
        versions_df = updates_df.where("item_id IS NOT NULL").select(
            "item_id", "title", "genres", "updated_at", "update_id"
        )
        upsert_latest(self.table, versions_df, self._RECENCY)

    def read(self) -> DataFrame:
        """Read the current catalogue as ``(item_id, title, genres)``."""
        return self.table.read().select("item_id", "title", "genres")

    def rejected_updates(self) -> DataFrame:
        """Return the deduplicated quarantined updates with their rejection ``reason``."""
        return self._rejected.read()

    def compared_with(self, movies_df: DataFrame) -> DataFrame:
        """Diff the catalogue against ``movies_df``, adding a ``status``: added, changed or same."""
        baseline_df = movies_df.select(
            "item_id", *aliased_columns(before="struct(title, genres)")
        )
        status_expr = """CASE WHEN before IS NULL THEN 'added'
            WHEN title <=> before.title AND genres <=> before.genres THEN 'same'
            ELSE 'changed' END"""
        joined_df = self.read().join(baseline_df, "item_id", "left")
        return joined_df.select(
            "item_id", "title", "genres", *aliased_columns(status=status_expr)
        )


def upsert_latest(table: KeyedTable, versions_df: DataFrame, order_by: str) -> None:
    """Upsert the latest row per key by ``order_by``, unless the stored row is at least as recent.

    Only new or changed rows are written. If there are none, the write is skipped.
    """
    latest_df = _get_latest_per_key(versions_df, table.keys, order_by)
    if not table.store.exists():
        table.upsert(latest_df)
        return
    incoming = Lookup.build(latest_df, *table.keys)
    existing_df = attach(table.read(), incoming.select(), how="left_semi")
    changes = Lookup.build(
        incoming.rows.join(
            existing_df.select(*table.keys, *aliased_columns(stored=order_by)),
            table.keys,
            "left",
        )
        .where(f"stored IS NULL OR {order_by} > stored")
        .drop("stored")
    )
    if changes.n_rows:
        table.upsert(changes.rows)


def _get_latest_per_key(
    versions_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    value_cols = ", ".join(
        column for column in versions_df.columns if column not in keys
    )
    latest_df = versions_df.groupBy(*keys).agg(
        *aliased_columns(newest=f"max_by(struct({value_cols}), {order_by})")
    )
    return latest_df.select(*keys, "newest.*")
