"""Error analysis and uncertainty estimates for the bias model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import evaluation
from halfstar.operators.bias import DEFAULT_LAM, BiasModel
from halfstar.operators.genres import item_genres
from halfstar.operators.ratings import (
    deduplicate_events,
    filter_usable,
    with_shortlist_titles,
)
from halfstar.plans.common import (
    GENRES_CTE,
    RAW_TEST_CTES,
    SCORED_FEED_CTES,
    SPLIT_CTES,
    TEST_CTES,
    fit_ctes,
    predictions_sql,
    split_and_fit,
    get_standard_split,
    load_usable_ratings,
)
from halfstar.sources.tables import load_table


def rmse_by_support(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compare test RMSE with and without regularization, by number of training ratings."""
    split = get_standard_split(spark, data_dir)
    return evaluation.errors_by_support(split.train, split.test, lam)


RMSE_BY_SUPPORT_SQL = f"""
    WITH {SPLIT_CTES}, {fit_ctes("train", "SELECT unnest([0, 3])")}
    SELECT side, CAST(2 ** floor(log2(support)) AS BIGINT) AS band,
        count(*) FILTER (lam = 0) AS n_test,
        sqrt(avg((rating - prediction) ** 2) FILTER (lam = 0)) AS rmse_raw,
        sqrt(avg((rating - prediction) ** 2) FILTER (lam = 3)) AS rmse_regularized
    FROM (
        SELECT *, unnest(['item', 'user']) AS side, unnest([times_rated, n_ratings]) AS support
        FROM {predictions_sql("test")})
    GROUP BY side, band"""


def rmse_by_genre(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute the regularized model's test error per genre."""
    genres = item_genres(load_table(spark, data_dir, "movies"))
    return evaluation.errors_by_genre(_predict_test_set(spark, data_dir, lam), genres)


RMSE_BY_GENRE_SQL = f"""
    WITH {TEST_CTES}, {GENRES_CTE}
    SELECT genre, count(*) AS n_test, avg(rating - prediction) AS mean_error,
        sqrt(avg((rating - prediction) ** 2)) AS rmse
    FROM scored LEFT JOIN item_genres USING (item_id) GROUP BY genre"""


def largest_errors(
    spark: SparkSession, data_dir: str, k: int = 100, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Return the regularized model's largest absolute test errors, with training rating counts."""
    top_errors = evaluation.largest_errors(_predict_test_set(spark, data_dir, lam), k)
    return with_shortlist_titles(
        top_errors, load_table(spark, data_dir, "movies")
    ).selectExpr(
        "place",
        "rating_id",
        "user_id",
        "item_id",
        "rating",
        "title",
        "prediction",
        "error",
        "times_rated AS item_ratings",
        "n_ratings AS user_ratings",
    )


LARGEST_ERRORS_SQL = f"""
    WITH {TEST_CTES}
    SELECT CAST(row_number() OVER (ORDER BY round(abs(rating - prediction), 12) DESC, rating_id)
            AS INTEGER) AS place,
        rating_id, user_id, item_id, rating, title, prediction, rating - prediction AS error,
        times_rated AS item_ratings, n_ratings AS user_ratings
    FROM scored LEFT JOIN movies USING (item_id)
    QUALIFY place <= 100"""


def prediction_calibration(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compare predicted and actual ratings per bucket, and count out-of-range predictions."""
    return evaluation.compute_calibration(_predict_test_set(spark, data_dir, lam))


PREDICTION_CALIBRATION_SQL = f"""
    WITH {TEST_CTES}
    SELECT floor(round(prediction, 12) * 2 + 0.5) / 2 AS bucket, count(*) AS n_test,
        avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
        sqrt(avg((rating - prediction) ** 2)) AS rmse,
        count(*) FILTER (prediction NOT BETWEEN 0.5 - 1e-9 AND 5 + 1e-9) AS n_off_scale
    FROM scored GROUP BY bucket"""


def cold_start_scores(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute RMSE on the feed by cold-start segment, which a holdout cannot measure."""
    model = BiasModel.fit(load_usable_ratings(spark, data_dir), lam)
    events = deduplicate_events(
        filter_usable(load_table(spark, data_dir, "rating_feed"))
    )
    return evaluation.cold_start_errors(model, events)


COLD_START_SCORES_SQL = f"""
    WITH {SCORED_FEED_CTES}
    SELECT segment, count(event_id) AS n_events, sqrt(avg((rating - prediction) ** 2)) AS rmse,
        sqrt(avg((rating - mu) ** 2)) AS rmse_mean
    FROM (
        VALUES ('known', false, false), ('new_user', true, false),
            ('new_item', false, true), ('new_both', true, true)
    ) AS segments(segment, new_user, new_item)
    LEFT JOIN scored_feed ON new_user = (user_effect IS NULL) AND new_item = (item_effect IS NULL)
    GROUP BY segment"""


def bootstrap_rmse(
    spark: SparkSession, data_dir: str, n_resamples: int = 200
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each unregularized model's test RMSE."""
    split, model = split_and_fit(spark, data_dir, lam=0)
    return evaluation.bootstrap_scores(model.predict_in_layers(split.test), n_resamples)


def model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE reduction from adding each effect, with its standard error."""
    split, model = split_and_fit(spark, data_dir, lam=0)
    return evaluation.layer_gains(model.predict_in_layers(split.test))


MODEL_GAINS_SQL = f"""
    WITH {RAW_TEST_CTES},
    gains AS (
        SELECT user_id, unnest([2, 3]) AS model_no, unnest([
            (rating - mu) ** 2 - (rating - mu - item_effect) ** 2,
            (rating - mu - item_effect) ** 2 - (rating - prediction) ** 2]) AS gain
        FROM scored),
    by_user AS (
        SELECT model_no, mse_gain, count(*) AS n, sum(gain - mse_gain) AS deviation
        FROM (SELECT *, avg(gain) OVER (PARTITION BY model_no) AS mse_gain FROM gains)
        GROUP BY model_no, mse_gain, user_id)
    SELECT model_no, mse_gain,
        sqrt(sum(deviation ** 2) * count(n) / nullif(count(n) - 1, 0)) / sum(n) AS standard_error
    FROM (SELECT unnest([2, 3]) AS model_no) LEFT JOIN by_user USING (model_no)
    GROUP BY model_no, mse_gain"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate test error quantiles for each unregularized model."""
    split, model = split_and_fit(spark, data_dir, lam=0)
    return evaluation.error_quantiles(model.predict_in_layers(split.test))


def _predict_test_set(spark: SparkSession, data_dir: str, lam: float) -> DataFrame:
    split, model = split_and_fit(spark, data_dir, lam)
    return model.predict(split.test)
