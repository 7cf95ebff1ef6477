"""Nightly job that merges new ratings and catalogue updates and refreshes user recommendations.

Ratings and the catalogue are upserted, so each run writes only the changed rows. A release is a
single commit with the model, the recommendation lists, and a manifest of the input table commits it
was built from. Readers go through the manifest, so they never see unreleased changes.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import VALIDATION_STATUS
from halfstar.functions.sql import aliased_columns
from halfstar.jobs.merge import Catalogue, CurrentRatings, upsert_latest
from halfstar.jobs.models import model_tables, read_model
from halfstar.operators.bias import DEFAULT_LAM, BiasModel
from halfstar.operators.rankings import recommend
from halfstar.sources.scratch import releasing_staged_tables, stage
from halfstar.sources.store import Commit, KeyedTable, TableStore


@dataclass(frozen=True)
class Release:
    """An immutable release snapshot that remains readable after later releases.

    ``lists`` has the columns ``(user_id, place, item_id, title, prediction, old_place)``, where
    ``old_place`` is the item's rank in the user's list in the previous release, if any.
    """

    number: int
    ratings: DataFrame
    movies: DataFrame
    model: BiasModel
    lists: DataFrame


class ReleaseStore:
    """Stores releases of top-``k`` recommendations from a model with shrinkage ``lam``."""

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 10, lam: float = DEFAULT_LAM
    ) -> None:
        self._k, self._lam = k, float(lam)
        self._ratings = CurrentRatings(spark, f"{folder}/ratings")
        self._catalogue = Catalogue(spark, f"{folder}/catalogue")
        self._rejected_events = KeyedTable(
            spark, f"{folder}/rejected_events", ["event_id"]
        )
        self._store = TableStore(spark, f"{folder}/releases")
        self._inputs = {"ratings": self._ratings.table, "movies": self._catalogue.table}

    def start(self, ratings_df: DataFrame, movies_df: DataFrame) -> None:
        """Publish the initial release from historical ratings and a catalogue, if none exists."""
        if not self._store.exists():
            self._ratings.merge_history(ratings_df)
            self._catalogue.merge_listing(movies_df)
            self._release()

    def advance(self, feed_df: DataFrame, updates_df: DataFrame) -> Release:
        """Merge rating events and catalogue updates, then publish a new release.

        If no current rating or movie changes, the latest release stays current. Retrying the call
        after an interruption completes the work.
        """
        released_manifest = self._stored_manifest(self._store.commits())
        invalid_df = feed_df.select(
            "*", *aliased_columns(reason=VALIDATION_STATUS)
        ).where("reason <> 'usable'")
        upsert_latest(self._rejected_events, invalid_df, "event_id")
        self._ratings.merge_feed(feed_df)
        self._catalogue.merge_updates(updates_df)
        if self._manifest() != released_manifest:
            self._release()
        return self.current()

    def current(self) -> Release:
        """Return the latest committed release."""
        latest_commits = self._store.commits()
        manifest = self._stored_manifest(latest_commits)
        ratings_df, movies_df = (
            table.read(
                [
                    Commit.at(f"{table.store.folder}/{commit}")
                    for commit in manifest[name]
                ]
            )
            for name, table in self._inputs.items()
        )
        model = read_model(self._store, latest_commits)
        lists_df = self._store.read("lists", latest_commits)
        movies_df = movies_df.select("item_id", "title", "genres")
        return Release(
            latest_commits[-1].version, ratings_df, movies_df, model, lists_df
        )

    def rejected_events(self) -> DataFrame:
        """Return the deduplicated invalid events with their rejection ``reason``."""
        return self._rejected_events.read()

    def rejected_updates(self) -> DataFrame:
        """Return the deduplicated catalogue updates that lack an ``item_id``, with a ``reason``."""
        return self._catalogue.rejected_updates()

    @releasing_staged_tables()
    def _release(self) -> None:
        ratings_df = self._ratings.read().select("user_id", "item_id", "rating")
        # Fitting and recommending scan the ratings three times, so materialize the merge once.
        if len(self._ratings.table.store.commits()) > 1:
            ratings_df = stage(ratings_df)
        model = BiasModel.fit(ratings_df, self._lam)
        previous_lists_df = self._store.read("lists") if self._store.exists() else None
        lists_df = recommend(
            model, ratings_df, self._k, self._catalogue.read(), previous_lists_df
        )
        if previous_lists_df is None:
            lists_df = lists_df.withColumn("old_place", F.lit(None).cast("int"))
        manifest_col = F.lit(json.dumps(self._manifest())).alias("json")
        manifest_df = self._store.spark.range(1).select(manifest_col)
        self._store.commit(
            model_tables(model) | {"lists": lists_df, "manifest": manifest_df}
        )

    def _manifest(self) -> dict:
        commits = {
            name: [commit.path.rpartition("/")[2] for commit in table.store.commits()]
            for name, table in self._inputs.items()
        }
        return commits | {"k": self._k, "lam": self._lam}

    def _stored_manifest(self, commits: list[Commit]) -> dict:
        return json.loads(self._store.read("manifest", commits).first()[0])
