"""Row-level preparation of ratings."""

from pyspark.sql import DataFrame

from halfstar.functions.scale import VALIDATION_STATUS, IS_VALID_ROW
from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach


def filter_usable(ratings: DataFrame) -> DataFrame:
    """Keep rows that have a user, an item and a rating on the half-star scale."""
    return ratings.where(IS_VALID_ROW)


def with_status(ratings: DataFrame) -> DataFrame:
    """Add a validation ``status``: 'usable', 'no_user', 'no_item', 'no_rating' or 'off_scale'."""
    return ratings.select("*", *aliased_columns(status=VALIDATION_STATUS))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once event feed by ``event_id``."""
    return events.dropDuplicates(["event_id"])


def attach_movie_metadata(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the movie catalogue. Its columns are null for ratings with no matching movie."""
    return attach(ratings, Lookup.measure(movies, "item_id"))


def with_titles(items: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``. Assumes few rows per item, so the join key is not skewed."""
    return items.join(movies.select("item_id", "title"), "item_id", "left")


def with_shortlist_titles(shortlist: DataFrame, movies: DataFrame) -> DataFrame:
    """Like ``with_titles``, but semi-join the catalogue first to avoid shuffling all of it."""
    lookup = Lookup.build(shortlist, "item_id")
    return with_titles(
        lookup.rows, movies.join(lookup.select().hinted(), "item_id", "left_semi")
    )


def aggregate_by_user_and_item(
    df: DataFrame, *group_cols: str, **aggregates: str
) -> DataFrame:
    """Aggregate per user and per item in one scan; in each result row the other id is null."""
    grouping_sets = [(*group_cols, "user_id"), (*group_cols, "item_id")]
    return df.groupingSets(grouping_sets, *group_cols, "user_id", "item_id").agg(
        *aliased_columns(**aggregates)
    )


def filter_seen_ids(df: DataFrame, history: DataFrame) -> DataFrame:
    """Keep rows whose user and item both appear in ``history``, not necessarily as a pair."""
    seen_ids = Lookup.build(aggregate_by_user_and_item(history, n="count(*)").drop("n"))
    return attach(
        df,
        seen_ids.on("user_id").select(),
        seen_ids.on("item_id").select(),
        how="left_semi",
    )
