"""Plans that run the streaming jobs until all available input is processed.

Rerunning with the same ``folder`` resumes a job and processes only new files. Without a ``folder``,
the job starts from scratch and its output is kept until the Spark application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.models import ensure_model
from halfstar.operators.bias import DEFAULT_LAM
from halfstar.plans.common import FEED_CTE, FULL_FIT_CTES, SCORED_FEED_CTES, USABLE_CTE
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.tables import load_table, stream_table
from halfstar.streaming.effects import LiveItemEffects, LiveUserEffects
from halfstar.streaming.ingest import FeedIngest, RequestOutcomes
from halfstar.streaming.monitors import DailyError, TrendingItems


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate incoming ratings, add titles and genres, and write each rating exactly once."""
    job = FeedIngest(
        spark,
        folder or create_scratch_folder(spark),
        load_table(spark, data_dir, "movies"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_feed")).read()


STREAM_INGEST_FEED_SQL = f"""
    WITH {FEED_CTE}
    SELECT feed.*, title, genres FROM feed LEFT JOIN movies USING (item_id)"""


def stream_item_effects(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Incrementally update each movie's rating count and bias as ratings arrive."""
    history = load_table(spark, data_dir, "ratings")
    job = LiveItemEffects(spark, folder or create_scratch_folder(spark), history, lam)
    return job.catch_up(stream_table(spark, data_dir, "rating_feed")).read()


STREAM_ITEM_EFFECTS_SQL = f"""
    WITH {USABLE_CTE}, {FEED_CTE},
    grown AS (SELECT item_id, rating FROM usable UNION ALL SELECT item_id, rating FROM feed)
    SELECT item_id, count(*) AS times_rated, sum(rating) AS rating_sum,
        (rating_sum - times_rated * (SELECT avg(rating) FROM grown)) / (times_rated + 3)
            AS item_effect
    FROM grown GROUP BY item_id"""


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Update user biases against a frozen movie model, so new users get a bias immediately."""
    folder = folder or create_scratch_folder(spark)
    model = ensure_model(
        load_table(spark, data_dir, "ratings"), f"{folder}/frozen_model", lam
    )
    job = LiveUserEffects(spark, folder, model)
    return job.catch_up(stream_table(spark, data_dir, "rating_feed")).read()


STREAM_USER_EFFECTS_SQL = f"""
    WITH {FULL_FIT_CTES}, {FEED_CTE}
    SELECT user_id, count(*) FILTER (NOT is_new) AS n_history, count(*) FILTER (is_new) AS n_feed,
        sum(rating - (SELECT avg(rating) FROM usable) - coalesce(item_effect, 0)) / (count(*) + 3)
            AS user_effect
    FROM (
        SELECT user_id, item_id, rating, false AS is_new FROM usable
        UNION ALL SELECT user_id, item_id, rating, true FROM feed)
    LEFT JOIN item_fit USING (item_id)
    GROUP BY user_id HAVING n_feed > 0"""


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Monitor a frozen model's daily RMSE on incoming ratings against the RMSE target."""
    folder = folder or create_scratch_folder(spark)
    model = ensure_model(
        load_table(spark, data_dir, "ratings"), f"{folder}/frozen_model", lam
    )
    job = DailyError(spark, folder, model)
    return job.catch_up(stream_table(spark, data_dir, "rating_feed")).read()


STREAM_DAILY_RMSE_SQL = f"""
    WITH {SCORED_FEED_CTES}
    SELECT CAST(rated_at AS DATE) AS rated_on, count(*) AS n_events,
        sqrt(avg((rating - prediction) ** 2)) AS rmse, rmse < 0.85 AS meets_target
    FROM scored_feed WHERE rated_at IS NOT NULL GROUP BY rated_on"""


def stream_trending_items(
    spark: SparkSession, data_dir: str, folder: str | None = None, k: int = 10
) -> DataFrame:
    """Track the ``k`` most rated movies in each seven-day sliding window as ratings arrive."""
    job = TrendingItems(spark, folder or create_scratch_folder(spark), k)
    return job.catch_up(stream_table(spark, data_dir, "rating_feed")).read()


STREAM_TRENDING_ITEMS_SQL = f"""
    WITH {FEED_CTE}
    SELECT CAST(rated_at AS DATE) - CAST(days_in AS INTEGER) AS window_start,
        CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item_id)
            AS INTEGER) AS place,
        item_id, count(*) AS n_events, avg(rating) AS mean_rating
    FROM (SELECT *, unnest(range(7)) AS days_in FROM feed)
    WHERE rated_at BETWEEN arrived_at - INTERVAL 72 HOUR AND arrived_at + INTERVAL 72 HOUR
    GROUP BY window_start, item_id
    QUALIFY place <= 10"""


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join prediction requests to matching ratings made within the following seven days."""
    table_names = ("score_requests", "rating_feed")
    job = RequestOutcomes(spark, folder or create_scratch_folder(spark))
    job.salt_hot_pairs(*(load_table(spark, data_dir, name) for name in table_names))
    return job.catch_up(
        *(stream_table(spark, data_dir, name) for name in table_names)
    ).read()


STREAM_REQUEST_OUTCOMES_SQL = f"""
    WITH {FEED_CTE}
    SELECT request_id, event_id, user_id, item_id, rating,
        (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
    FROM score_requests JOIN feed USING (user_id, item_id)
    WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOUR"""
