"""Model lifecycle plans. Without a ``folder``, models are kept until the Spark application ends."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import erasure, models, release
from halfstar.operators.bias import DEFAULT_LAM
from halfstar.plans.common import (
    CURVE_CTES,
    FEED_CTE,
    FULL_FIT_CTES,
    IS_USABLE_SQL,
    best_lam_sql,
    fit_ctes,
)
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.store import TableStore
from halfstar.sources.tables import load_table

_PUBLISHED_CTES = (
    f"{CURVE_CTES}, {fit_ctes('usable', best_lam_sql('rmse_item_user'), 'final_')}"
)


def publish_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tune and refit on all ratings, save to ``<folder>/model`` and return the saved parameters."""
    model_folder = f"{folder or create_scratch_folder(spark)}/model"
    models.publish_model(load_table(spark, data_dir, "ratings"), model_folder)
    return models.load_model(spark, model_folder).parameters()


PUBLISH_MODEL_SQL = f"""
    WITH {_PUBLISHED_CTES}
    SELECT 'mean' AS kind, CAST(NULL AS BIGINT) AS id, avg(rating) AS estimate, count(*) AS n,
        {best_lam_sql("rmse_item_user")} AS lam
    FROM usable
    UNION ALL SELECT 'item', item_id, item_effect, times_rated, lam FROM final_item_fit
    UNION ALL SELECT 'user', user_id, user_effect, n_ratings, lam FROM final_user_fit"""


def predict_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save a prediction per request using the model in ``folder``, publishing one if missing."""
    folder = folder or create_scratch_folder(spark)
    if not TableStore(spark, f"{folder}/model").exists():
        models.publish_model(load_table(spark, data_dir, "ratings"), f"{folder}/model")
    requests = load_table(spark, data_dir, "score_requests")
    return models.answer_requests(f"{folder}/model", requests, f"{folder}/predictions")


PREDICT_REQUESTS_SQL = f"""
    WITH {_PUBLISHED_CTES}
    SELECT request_id, user_id, item_id,
        user_effect IS NOT NULL AS user_known, item_effect IS NOT NULL AS item_known,
        mu + item_effect + user_effect AS prediction,
        (SELECT avg(rating) FROM usable) + coalesce(item_effect, 0) + coalesce(user_effect, 0)
            AS fallback_prediction
    FROM score_requests
    LEFT JOIN final_item_fit USING (item_id) LEFT JOIN final_user_fit USING (user_id)"""


def refresh_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Retrain the stored model to include the rating feed and report the change in each bias."""
    model_folder = f"{folder or create_scratch_folder(spark)}/model"
    ratings = load_table(spark, data_dir, "ratings")
    models.ensure_model(ratings, model_folder, lam)
    feed = load_table(spark, data_dir, "rating_feed")
    return models.refresh_model(model_folder, ratings, feed).movements()


REFRESH_MODEL_SQL = f"""
    WITH {FULL_FIT_CTES}, {FEED_CTE},
    grown AS (
        SELECT user_id, item_id, rating FROM usable
        UNION ALL SELECT user_id, item_id, rating FROM feed),
    {fit_ctes("grown", "SELECT 3", "new_")}
    SELECT 'item' AS kind, item_id AS id, coalesce(o.times_rated, 0) AS old_n,
        o.item_effect AS old_effect, n.times_rated AS new_n, n.item_effect AS new_effect
    FROM new_item_fit n LEFT JOIN item_fit o USING (item_id)
    UNION ALL
    SELECT 'user', user_id, coalesce(o.n_ratings, 0), o.user_effect, n.n_ratings, n.user_effect
    FROM new_user_fit n LEFT JOIN user_fit o USING (user_id)"""


def promote_model(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trial_hours: float = release.TRIAL_HOURS,
) -> DataFrame:
    """Compare the live and retrained models on the latest ratings and serve the better one."""
    tables = (load_table(spark, data_dir, name) for name in ("ratings", "rating_feed"))
    return release.promote_model(
        folder or create_scratch_folder(spark), *tables, trial_hours
    )


def _trial_score_sql(model: str, train_table: str, prefix: str) -> str:
    mu = f"(SELECT avg(rating) FROM {train_table})"
    return f"""
        SELECT '{model}' AS model, {best_lam_sql("rmse_item_user")} AS lam,
            (SELECT count(*) FROM {train_table}) AS n_fit, count(*) AS n_trial,
            sqrt(avg((rating - {mu} - coalesce(item_effect, 0) - coalesce(user_effect, 0)) ** 2))
                AS rmse
        FROM trial
        LEFT JOIN {prefix}item_fit USING (item_id) LEFT JOIN {prefix}user_fit USING (user_id)"""


PROMOTE_MODEL_SQL = f"""
    WITH {_PUBLISHED_CTES}, {FEED_CTE},
    trial AS (FROM feed WHERE arrived_at > (SELECT max(arrived_at) FROM feed) - INTERVAL 168 HOUR),
    grown AS (
        SELECT user_id, item_id, rating FROM usable
        UNION ALL SELECT user_id, item_id, rating FROM feed ANTI JOIN trial USING (event_id)),
    {fit_ctes("grown", best_lam_sql("rmse_item_user"), "new_")},
    live AS ({_trial_score_sql("live", "usable", "final_")}),
    candidate AS ({_trial_score_sql("candidate", "grown", "new_")}),
    outcome AS (
        SELECT coalesce(coalesce(live.rmse, 'inf') - candidate.rmse > 1e-9, false)
        FROM live, candidate)
    SELECT *, NOT (FROM outcome) AS serving FROM live
    UNION ALL SELECT *, (FROM outcome) FROM candidate"""


def erase_users(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    who: str = "user_id % 50 = 0",
) -> DataFrame:
    """Erase users' data and report the stored model with remaining and deleted row counts.

    ``who`` is a SQL predicate on the tables' user IDs. The default selects 1 in 50 as a test run.
    """
    folder = folder or create_scratch_folder(spark)
    tables = {name: load_table(spark, data_dir, name) for name in erasure.USER_TABLES}
    erasure.store_user_data(folder, tables)
    user_ids = reduce(DataFrame.union, (df.select("user_id") for df in tables.values()))
    return erasure.erase_users(folder, user_ids.where(who)).current.report()


def _remaining_rows_sql(table: str) -> str:
    return f"""
    SELECT '{table}', NULL, NULL, count(*) FILTER (user_id % 50 IS DISTINCT FROM 0),
        count(*) FILTER (user_id % 50 = 0), (SELECT max(lam) FROM model)
    FROM {table}"""


ERASE_USERS_SQL = f"""
    WITH remaining AS (FROM ratings WHERE user_id % 50 IS DISTINCT FROM 0),
    model AS MATERIALIZED (WITH ratings AS (FROM remaining) FROM ({PUBLISH_MODEL_SQL})),
    erased AS (
        SELECT if(grouping(item_id) = 1, 'mean', 'item') AS kind, item_id, count(*) AS n_erased
        FROM ratings WHERE {IS_USABLE_SQL} AND user_id % 50 = 0 GROUP BY ROLLUP (item_id))
    SELECT model.kind, id, estimate, n, coalesce(n_erased, 0) AS n_erased, lam
    FROM model LEFT JOIN erased ON model.kind = erased.kind AND id IS NOT DISTINCT FROM item_id
    UNION ALL {" UNION ALL ".join(map(_remaining_rows_sql, erasure.USER_TABLES))}"""
