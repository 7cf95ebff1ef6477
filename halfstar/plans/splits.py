"""Plans for splitting ratings into training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import ratings, split
from halfstar.operators.stratified import TEST_SHARE, draw_stratified_samples
from halfstar.plans.common import (
    FEED_CTE,
    SPLIT_CTES,
    USABLE_CTE,
    load_ratings_for_split,
    load_usable_ratings,
)
from halfstar.sources.tables import load_table


def stratified_split(
    spark: SparkSession, data_dir: str, share: float = TEST_SHARE, seed: int = 1
) -> DataFrame:
    """Flag an exact, reproducible fraction of the usable ratings in each stratum as held out."""
    flagged_ratings = draw_stratified_samples(
        load_ratings_for_split(spark, data_dir), share=share, seeds=[seed]
    )
    return flagged_ratings.drop("trial")


STRATIFIED_SPLIT_SQL = f"""
    WITH {SPLIT_CTES}
    SELECT rating_id, user_id, item_id, rating, stratum, held FROM drawn"""


def holdout_split(
    spark: SparkSession, data_dir: str, share: float = TEST_SHARE, seed: int = 1
) -> DataFrame:
    """Label usable ratings as train or test, ensuring every test user and movie is in train."""
    holdout = split.stratified_holdout(
        load_ratings_for_split(spark, data_dir, dated=True), share=share, seed=seed
    )
    return holdout.labelled()


HOLDOUT_SPLIT_SQL = f"""
    WITH {SPLIT_CTES}
    SELECT rating_id, user_id, item_id, rating, rated_at, split FROM divided"""


def removed_rows(
    spark: SparkSession, data_dir: str, share: float = TEST_SHARE, seed: int = 1
) -> DataFrame:
    """Return held-out ratings moved back to train because their user or movie would be unseen."""
    holdout = split.stratified_holdout(
        load_ratings_for_split(spark, data_dir, dated=True), share=share, seed=seed
    )
    enriched = ratings.attach_movie_metadata(
        holdout.moved_back, load_table(spark, data_dir, "movies")
    )
    return enriched.select(
        *holdout.columns, "title", "genres", "user_unseen", "item_unseen"
    )


REMOVED_ROWS_SQL = f"""
    WITH {SPLIT_CTES}
    SELECT rating_id, user_id, item_id, rating, rated_at, title, genres, user_unseen, item_unseen
    FROM divided LEFT JOIN movies USING (item_id) WHERE held AND split = 'train'"""


def approx_holdout_split(
    spark: SparkSession, data_dir: str, share: float = TEST_SHARE, seed: int = 1
) -> DataFrame:
    """Build a cheap approximate holdout where new ratings never change existing ``held`` flags."""
    holdout = split.stable_holdout(
        load_ratings_for_split(spark, data_dir), share=share, seed=seed
    )
    return holdout.labelled("held")


def latest_rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings into train and test by holding out each user's latest rating."""
    return split.latest_holdout(
        load_ratings_for_split(spark, data_dir, dated=True)
    ).labelled()


LATEST_RATING_SPLIT_SQL = f"""
    WITH {USABLE_CTE}
    SELECT * EXCLUDE (held), if(
        held AND NOT bool_and(held) OVER (PARTITION BY user_id)
            AND NOT bool_and(held) OVER (PARTITION BY item_id), 'test', 'train') AS split
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1 AS held
        FROM usable)"""


def keep_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an evaluation set of feed ratings whose user and movie both have historical ratings."""
    feed = ratings.filter_usable(load_table(spark, data_dir, "rating_feed")).drop(
        "arrived_at"
    )
    return ratings.filter_seen_ids(
        ratings.deduplicate_events(feed), load_usable_ratings(spark, data_dir)
    )


KEEP_SEEN_SQL = f"""
    WITH {USABLE_CTE}, {FEED_CTE}
    SELECT event_id, user_id, item_id, rating, rated_at FROM feed
    WHERE user_id IN (SELECT user_id FROM usable) AND item_id IN (SELECT item_id FROM usable)"""
