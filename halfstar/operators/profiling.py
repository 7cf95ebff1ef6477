"""Data profiling for ratings: counts, data quality checks and distributions by item and user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.scale import (
    IS_VALID_RATING,
    cumulative_rating_counts,
    rating_quantile,
)
from halfstar.functions.sql import is_in, aliased_columns
from halfstar.operators.bias import ItemTotals
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import with_running_sums

# Default items for detailed analysis: the most rated, plus some rarely rated ones for comparison.
POPULAR_AT_LEAST = 320
POPULAR_EXACTLY = 41
POPULAR_EXCLUDED = (2085,)

_ROW_CHECKS = {
    "rows": "true",
    "null_user": "user_id IS NULL",
    "null_item": "item_id IS NULL",
    "null_rating": "rating IS NULL",
    "null_time": "rated_at IS NULL",
    "off_scale_rating": f"NOT {IS_VALID_RATING}",
}


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Return one row with the exact distinct counts ``count_users`` and ``count_items``."""
    return ratings.agg(
        *aliased_columns(
            count_users="count(DISTINCT user_id)", count_items="count(DISTINCT item_id)"
        )
    )


def item_frequency(ratings: DataFrame) -> DataFrame:
    """Return ``(item_id, times_rated)``, counting every row with an item id, valid or not."""
    with_item = ratings.where("item_id IS NOT NULL")
    return with_item.groupBy("item_id").agg(*aliased_columns(times_rated="count(*)"))


def attach_item_counts(ratings: DataFrame) -> DataFrame:
    """Join ``times_rated`` to every row. A window would put all of a hot item's rows in one task."""
    return attach(ratings, Lookup.build(item_frequency(ratings), "item_id"))


def build_popularity_filter(
    min_count: int = POPULAR_AT_LEAST,
    exact_count: int = POPULAR_EXACTLY,
    exclude: Sequence[int] = POPULAR_EXCLUDED,
) -> str:
    """Build a SQL predicate on ``item_id`` and ``times_rated`` that selects items by popularity."""
    return (
        f"(times_rated >= {int(min_count)} OR times_rated = {int(exact_count)})"
        f" AND NOT {is_in('item_id', exclude)}"
    )


def filter_by_popularity(ratings: DataFrame, condition: str) -> DataFrame:
    """Filter to items matching a ``build_popularity_filter`` predicate and add ``times_rated``."""
    selected_items = Lookup.build(item_frequency(ratings).where(condition), "item_id")
    return attach(ratings, selected_items, how="inner")


def audit_data_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(check_name, n)`` for each data quality check on the ratings and movies."""
    check_sums = {name: f"coalesce(sum(`{name}`), 0)" for name in _ROW_CHECKS}
    by_item = (
        ratings.groupBy("item_id", "user_id")
        .agg(
            *aliased_columns(
                **{name: f"count_if({check})" for name, check in _ROW_CHECKS.items()}
            )
        )
        .groupBy("item_id")
        .agg(
            *aliased_columns(
                **check_sums,
                repeats="sum(IF(user_id IS NULL OR item_id IS NULL, 0, `rows` - 1))",
            )
        )
    )
    catalog_items = movies.selectExpr("item_id", "true AS listed")
    rating_checks = by_item.join(catalog_items, "item_id", "full").agg(
        *aliased_columns(
            **check_sums,
            unlisted_item="coalesce(sum(IF(listed, 0, IF(item_id IS NULL, 0, `rows`))), 0)",
            repeated_pair="coalesce(sum(repeats), 0)",
            unrated_movie="count_if(`rows` IS NULL)",
        )
    )
    title_checks = (
        movies.where("title IS NOT NULL")
        .groupBy("title")
        .agg(*aliased_columns(n_movies="count(*)"))
        .agg(
            *aliased_columns(
                shared_title="coalesce(sum(IF(n_movies > 1, n_movies, 0)), 0)"
            )
        )
    )
    return rating_checks.unpivot([], None, "check_name", "n").unionByName(
        title_checks.unpivot([], None, "check_name", "n")
    )


def summarize_long_tail(totals: ItemTotals) -> DataFrame:
    """Compute the item count, cumulative shares and mean absolute effect per ``times_rated``."""
    by_count = totals.effects(lam=0).rows.groupBy("times_rated")
    counts = by_count.agg(
        *aliased_columns(n_items="count(*)", mean_abs_effect="avg(abs(item_effect))")
    )
    running_totals = with_running_sums(
        counts, ["times_rated"], items="n_items", ratings="n_items * times_rated"
    )
    shares = aliased_columns(
        item_share=f"items / {totals.table.rows.count()}",
        rating_share=f"ratings / {totals.n_ratings}",
    )
    return running_totals.select("times_rated", "n_items", *shares, "mean_abs_effect")


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute per-user activity, repeat and rating statistics. The exact median needs no sort."""
    repeat_stats = (
        ratings.groupBy("user_id", "item_id")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("user_id")
        .agg(*aliased_columns(n_items="count(*)", max_repeats="max(n)"))
    )
    rating_stats = ratings.groupBy("user_id").agg(
        *aliased_columns(
            n_ratings="count(*)",
            mean_rating="avg(rating)",
            stars=cumulative_rating_counts(),
            sd_rating="stddev_samp(rating)",
            first_rated_at="min(rated_at)",
            last_rated_at="max(rated_at)",
        )
    )
    return rating_stats.join(repeat_stats, "user_id").select(
        "user_id",
        "n_ratings",
        "n_items",
        "max_repeats",
        "mean_rating",
        *aliased_columns(median_rating=rating_quantile("stars", 0.5)),
        "sd_rating",
        "first_rated_at",
        "last_rated_at",
    )
