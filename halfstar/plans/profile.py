"""Exploratory data profiling queries for the ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import charts, history, profiling, sketches
from halfstar.operators.bias import DEFAULT_LAM, ItemTotals
from halfstar.operators.profiling import (
    POPULAR_AT_LEAST,
    POPULAR_EXACTLY,
    POPULAR_EXCLUDED,
)
from halfstar.operators.ratings import with_titles
from halfstar.plans.common import (
    FULL_FIT_CTES,
    ON_SCALE_SQL,
    USABLE_CTE,
    fit_ctes,
    predictions_sql,
    load_usable_ratings,
)
from halfstar.sources.tables import load_table


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users and movies in the ratings."""
    return profiling.distinct_counts(load_table(spark, data_dir, "ratings"))


DISTINCT_COUNTS_SQL = """
    SELECT count(DISTINCT user_id) AS count_users, count(DISTINCT item_id) AS count_items
    FROM ratings"""


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each rated movie to its title."""
    rated_items = (
        load_table(spark, data_dir, "ratings").select("item_id").dropna().distinct()
    )
    return with_titles(rated_items, load_table(spark, data_dir, "movies"))


DISTINCT_TITLES_SQL = """
    SELECT DISTINCT item_id, title
    FROM ratings LEFT JOIN movies USING (item_id) WHERE item_id IS NOT NULL"""


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per movie."""
    return profiling.item_frequency(load_table(spark, data_dir, "ratings"))


ITEM_FREQUENCY_SQL = """
    SELECT item_id, count(*) AS times_rated
    FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id"""


def attach_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie's rating count to every rating."""
    return profiling.attach_item_counts(load_table(spark, data_dir, "ratings"))


ATTACH_ITEM_COUNTS_SQL = """
    SELECT *, nullif(count(item_id) OVER (PARTITION BY item_id), 0) AS times_rated FROM ratings"""


def filter_by_popularity(
    spark: SparkSession,
    data_dir: str,
    at_least: int = POPULAR_AT_LEAST,
    exactly: int = POPULAR_EXACTLY,
    exclude: Sequence[int] = POPULAR_EXCLUDED,
) -> DataFrame:
    """Filter ratings to non-excluded movies that meet the minimum or exact rating count."""
    predicate = profiling.build_popularity_filter(at_least, exactly, exclude)
    return profiling.filter_by_popularity(
        load_table(spark, data_dir, "ratings"), predicate
    )


FILTER_BY_POPULARITY_SQL = f"""
    SELECT * FROM ({ATTACH_ITEM_COUNTS_SQL})
    WHERE (times_rated >= 320 OR times_rated = 41) AND item_id <> 2085"""


def rating_boxplot(
    spark: SparkSession,
    data_dir: str,
    at_least: int = POPULAR_AT_LEAST,
    exactly: int = POPULAR_EXACTLY,
    exclude: Sequence[int] = POPULAR_EXCLUDED,
) -> DataFrame:
    """Compute box plot statistics per title for the movies selected by filter_by_popularity."""
    return charts.compute_boxplot_stats(
        load_table(spark, data_dir, "ratings"),
        load_table(spark, data_dir, "movies"),
        profiling.build_popularity_filter(at_least, exactly, exclude),
    )


RATING_BOXPLOT_SQL = f"""
    SELECT title, count(*) AS n, min(rating) FILTER (inside) AS whisker_low, q1, median, q3,
        max(rating) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT title, rating,
            quantile_cont(rating, 0.25) OVER box AS q1,
            quantile_cont(rating, 0.5) OVER box AS median,
            quantile_cont(rating, 0.75) OVER box AS q3,
            rating BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM ({FILTER_BY_POPULARITY_SQL}) LEFT JOIN movies USING (item_id)
        WHERE {ON_SCALE_SQL}
        WINDOW box AS (PARTITION BY title))
    GROUP BY title, q1, median, q3"""


def item_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative movie and rating shares and the mean absolute bias, by rating count."""
    return profiling.summarize_long_tail(
        ItemTotals.of(load_usable_ratings(spark, data_dir))
    )


ITEM_LONG_TAIL_SQL = f"""
    WITH {USABLE_CTE}, {fit_ctes("usable", "SELECT 0")}
    SELECT times_rated, count(*) AS n_items,
        sum(count(*)) OVER rarer / (SELECT count(*) FROM item_fit) AS item_share,
        sum(sum(times_rated)) OVER rarer / (SELECT count(*) FROM usable) AS rating_share,
        avg(abs(item_effect)) AS mean_abs_effect
    FROM item_fit GROUP BY times_rated
    WINDOW rarer AS (ORDER BY times_rated)"""


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, rating distribution and repeat ratings."""
    return profiling.build_user_profiles(load_usable_ratings(spark, data_dir))


USER_RATING_PROFILE_SQL = f"""
    WITH {USABLE_CTE}
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
        max(repeats) AS max_repeats, avg(rating) AS mean_rating, median(rating) AS median_rating,
        stddev_samp(rating) AS sd_rating,
        min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS repeats FROM usable)
    GROUP BY user_id"""


def monthly_rating_drift(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Measure the monthly rating drift not explained by movie and user effects."""
    return history.monthly_drift(load_usable_ratings(spark, data_dir), lam)


MONTHLY_RATING_DRIFT_SQL = f"""
    WITH {FULL_FIT_CTES}
    SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month_start, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
        avg(rating - prediction) AS mean_residual
    FROM {predictions_sql("usable")} GROUP BY month_start"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users and movies per month, per year and overall."""
    return sketches.activity_by_period(load_table(spark, data_dir, "ratings"))


def approx_popular_items(
    spark: SparkSession, data_dir: str, support: float = 0.001
) -> DataFrame:
    """Find movies with at least a given share of all ratings, using a frequent-items sketch."""
    return sketches.find_frequent_items(load_table(spark, data_dir, "ratings"), support)


# The exact result, which the sketch matches as long as all items fit within its capacity.
APPROX_POPULAR_ITEMS_SQL = f"""
    SELECT * FROM ({ITEM_FREQUENCY_SQL})
    WHERE times_rated * 1000 >= (SELECT count(item_id) FROM ratings)"""
