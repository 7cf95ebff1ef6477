"""Plans for test set prediction, regularization tuning and model comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import double, aliased_columns, case_when
from halfstar.operators import tuning
from halfstar.operators.backtest import yearly_backtest
from halfstar.operators.bias import DEFAULT_LAM, BiasModel
from halfstar.operators.lookup import attach
from halfstar.operators.split import (
    folds,
    build_nested_train_sets,
    stratified_holdout,
    repeated_holdouts,
)
from halfstar.operators.trials import DEFAULT_GRID, Trials, lambda_grid
from halfstar.plans.common import (
    CURVE_CTES,
    GRID_CTE,
    RAW_TEST_CTES,
    SPLIT_CTES,
    USABLE_CTE,
    best_lam_sql,
    curve_ctes,
    fit_ctes,
    predictions_sql,
    load_ratings_for_split,
    split_and_fit,
    split_ctes,
    get_standard_split,
    load_usable_ratings,
)


def predict_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with its fitted biases and the three unregularized predictions."""
    split, model = split_and_fit(spark, data_dir, lam=0)
    return model.predict_in_layers(split.test)


PREDICT_BASELINES_SQL = f"""
    WITH {RAW_TEST_CTES}
    SELECT rating_id, user_id, item_id, rating, item_effect, user_effect,
        mu AS pred_mean, mu + item_effect AS pred_item, prediction AS pred_item_user
    FROM scored"""


def predict_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test ratings with both regularized models, each at its own best lambda."""
    split = get_standard_split(spark, data_dir)
    trials = Trials.of(split.rows)
    item_lam, item_user_lam = tuning.collect_best_lams(
        trials.scores(), "rmse_item", "rmse_item_user"
    )
    totals = trials.train_totals()
    item_preds = totals.table.select(
        pred_item=f"{double(totals.mu)} + {totals.effect(item_lam)}"
    )
    predictions = BiasModel.fit(split.train, item_user_lam, totals).predict(
        attach(split.test, item_preds)
    )
    return predictions.select(
        *split.columns, "pred_item", *aliased_columns(pred_item_user="prediction")
    )


PREDICT_REGULARIZED_SQL = f"""
    WITH {CURVE_CTES}
    SELECT rating_id, user_id, item_id, rating,
        max(mu + item_effect) FILTER (lam = {best_lam_sql("rmse_item")}) AS pred_item,
        max(prediction) FILTER (lam = {best_lam_sql("rmse_item_user")}) AS pred_item_user
    FROM {predictions_sql("test")} GROUP BY rating_id, user_id, item_id, rating"""


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the mean, movie-effect and movie-and-user-effect models."""
    return tuning.build_baseline_table(
        _build_standard_trial(spark, data_dir).scores(grid=[0])
    )


_BASELINE_ROWS_SQL = """
    SELECT unnest([1, 2, 3]) AS model_no,
        unnest(['Average of all ratings', 'Movie Effects Model', 'Movie and User Effects Model'])
            AS method,
        unnest([rmse_mean, rmse_item, rmse_item_user]) AS rmse
    FROM curve WHERE lam = 0"""

BASELINE_SCORES_SQL = f"WITH {CURVE_CTES} {_BASELINE_ROWS_SQL}"


def model_comparison(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Compare the test RMSE of all four models, using the best lambda for the regularized one.

    Lambda is selected on the test set, so the regularized score is slightly optimistic.
    Use ``nested_holdout_score`` for an unbiased estimate.
    """
    return tuning.build_score_table(
        _build_standard_trial(spark, data_dir).scores(tuning.with_zero_lam(grid)), grid
    )


MODEL_COMPARISON_SQL = f"""
    WITH {CURVE_CTES}
    SELECT model_no, method, if(rmse IS NULL, NULL, lam) AS lam, rmse,
        printf('%.6f', rmse) AS rmse_text
    FROM (
        {_BASELINE_ROWS_SQL}
        UNION ALL BY NAME
        SELECT 4 AS model_no, 'Regularized Movie Effects and Regularized User Effects' AS method,
            lam, rmse_item_user AS rmse
        FROM curve WHERE lam = {best_lam_sql("rmse_item_user")})"""


def sweep_item(
    spark: SparkSession,
    data_dir: str,
    start: float = 0,
    stop: float = 10,
    step: float = 0.25,
) -> DataFrame:
    """Compute the test RMSE of the movie-only model for each lambda in a grid."""
    scores = _build_standard_trial(spark, data_dir).item_scores(
        lambda_grid(start, stop, step)
    )
    return scores.selectExpr("lam", "rmse_item AS rmse")


SWEEP_ITEM_SQL = f"WITH {CURVE_CTES} SELECT lam, rmse_item AS rmse FROM curve"


def sweep_item_user(
    spark: SparkSession,
    data_dir: str,
    start: float = 0,
    stop: float = 10,
    step: float = 0.25,
) -> DataFrame:
    """Compute the test RMSE of the movie-and-user model for each lambda in a grid."""
    scores = _build_standard_trial(spark, data_dir).scores(
        lambda_grid(start, stop, step)
    )
    return scores.selectExpr("lam", "rmse_item_user AS rmse")


SWEEP_ITEM_USER_SQL = f"WITH {CURVE_CTES} SELECT lam, rmse_item_user AS rmse FROM curve"


def best_lambda(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Find each regularized model's best lambda and report whether it meets the RMSE target."""
    return tuning.find_best_lambdas(_build_standard_trial(spark, data_dir).scores(grid))


BEST_LAMBDA_SQL = f"""
    WITH {CURVE_CTES}
    SELECT model, if(rmse IS NULL, NULL, lam) AS lam, rmse, rmse < 0.85 AS meets_target
    FROM (
        SELECT 'item' AS model, lam, rmse_item AS rmse
        FROM curve WHERE lam = {best_lam_sql("rmse_item")}
        UNION ALL SELECT 'item_user', lam, rmse_item_user
        FROM curve WHERE lam = {best_lam_sql("rmse_item_user")})"""


def sweep_two_lambdas(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Compute the test RMSE for every combination of movie lambda and user lambda."""
    return _build_standard_trial(spark, data_dir).two_way_scores(grid).drop("trial")


SWEEP_TWO_LAMBDAS_SQL = f"""
    WITH {SPLIT_CTES}, {GRID_CTE}, {fit_ctes("train", "SELECT lam FROM grid")}
    SELECT lam AS lam_item, lam_user, sqrt(avg(
        (rating - mu - item_effect - user_effect * (n_ratings + lam) / (n_ratings + lam_user)) ** 2
    )) AS rmse
    FROM (SELECT lam, unnest((SELECT list(lam) FROM grid)) AS lam_user FROM grid)
    LEFT JOIN {predictions_sql("test")} USING (lam)
    GROUP BY lam, lam_user"""


def refine_lambda(
    spark: SparkSession, data_dir: str, upper: float = 100, tolerance: float = 1e-6
) -> DataFrame:
    """Search for the best lambda over a continuous range instead of a fixed grid."""
    lam, rmse = tuning.search_lambda(
        _build_standard_trial(spark, data_dir), upper, tolerance
    )
    return spark.sql(f"SELECT {double(lam)} AS lam, {double(rmse)} AS rmse")


def cross_validate_lambda(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    grid: Sequence[float] = DEFAULT_GRID,
) -> DataFrame:
    """Evaluate each lambda with k-fold cross-validation instead of a single holdout."""
    trials = Trials.of(folds(load_ratings_for_split(spark, data_dir), n_folds=n_folds))
    return tuning.average_over_trials(trials.scores(grid))


# Fit each trial on its training rows and predict its test rows. Unseen IDs get an effect of 0.
_TRIAL_ERRORS_CTE = """errors AS (
    SELECT *, rating - mu - item_effect - user_effect AS error
    FROM (
        SELECT *, count(*) FILTER (NOT is_test) OVER same_user AS n_user,
            coalesce(sum(rating - mu - item_effect) FILTER (NOT is_test) OVER same_user
                / (n_user + lam), 0) AS user_effect
        FROM (
            SELECT *, count(*) FILTER (NOT is_test) OVER same_item AS n_item,
                coalesce(sum(rating - mu) FILTER (NOT is_test) OVER same_item / (n_item + lam), 0)
                    AS item_effect
            FROM (
                SELECT *, avg(rating) FILTER (NOT is_test) OVER (PARTITION BY trial, lam) AS mu
                FROM trials)
            WINDOW same_item AS (PARTITION BY trial, lam, item_id))
        WINDOW same_user AS (PARTITION BY trial, lam, user_id))
    WHERE is_test)"""

CROSS_VALIDATE_LAMBDA_SQL = f"""
    WITH {USABLE_CTE}, {GRID_CTE},
    trials AS (
        SELECT user_id, item_id, rating, trial, unnest((SELECT list(lam) FROM grid)) AS lam,
            CAST('0x' || left(md5('1:' || rating_id), 8) AS BIGINT) % 5 = trial AS is_test
        FROM (SELECT *, unnest(range(5)) AS trial FROM usable)),
    {_TRIAL_ERRORS_CTE}
    SELECT lam, if(count(rmse) > 1, avg(rmse), NULL) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
    FROM grid
    LEFT JOIN (SELECT lam, sqrt(avg(error ** 2)) AS rmse FROM errors GROUP BY trial, lam)
        USING (lam)
    GROUP BY lam"""


def temporal_backtest(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Simulate production use by evaluating each year with a model fitted on all earlier years."""
    return yearly_backtest(load_usable_ratings(spark, data_dir), lam)


TEMPORAL_BACKTEST_SQL = f"""
    WITH {USABLE_CTE},
    trials AS (
        SELECT *, 3 AS lam, year(rated_at) = trial AS is_test
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT year(rated_at)) FROM usable)) AS trial
            FROM usable)
        WHERE year(rated_at) <= trial),
    {_TRIAL_ERRORS_CTE}
    SELECT CAST(trial AS INTEGER) AS test_year,
        (SELECT count(*) FROM usable WHERE year(usable.rated_at) < trial) AS n_train,
        count(*) AS n_test, count(*) FILTER (n_user = 0 OR n_item = 0) AS n_unseen,
        sqrt(avg(error ** 2)) AS rmse
    FROM errors WHERE mu IS NOT NULL GROUP BY trial"""


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 10, 25, 50, 100),
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Compute the test RMSE at increasing training set sizes to show the benefit of more data."""
    trials = Trials.of(
        build_nested_train_sets(get_standard_split(spark, data_dir), percents), percents
    )
    n_train = case_when(
        "trial", {t: size.n_train for t, size in trials.sizes.items()}, "BIGINT"
    )
    scores = trials.scores(grid=[lam])
    return scores.select(
        *aliased_columns(train_percent="trial", n_train=n_train, rmse="rmse_item_user")
    )


LEARNING_CURVE_SQL = f"""
    WITH {SPLIT_CTES},
    trials AS (
        SELECT *, 3 AS lam, split = 'test' AS is_test
        FROM (SELECT *, unnest([5, 10, 25, 50, 100]) AS trial FROM divided)
        WHERE is_test OR CAST('0x' || left(md5('2:' || rating_id), 8) AS BIGINT) % 100 < trial),
    {_TRIAL_ERRORS_CTE}
    SELECT train_percent,
        (SELECT count(*) FROM trials WHERE trial = train_percent AND NOT is_test) AS n_train,
        (SELECT sqrt(avg(error ** 2)) FROM errors WHERE trial = train_percent) AS rmse
    FROM (SELECT unnest([5, 10, 25, 50, 100]) AS train_percent)"""


def nested_holdout_score(
    spark: SparkSession, data_dir: str, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Tune lambda on an inner validation split, then use the test set once for an unbiased RMSE."""
    outer_split = get_standard_split(spark, data_dir)
    inner_trials = Trials.of(stratified_holdout(outer_split.train, seed=2).rows)
    tuning_result = tuning.summarize_trials(inner_trials.scores(grid), grid).first()
    test_scores = Trials.of(outer_split.rows).scores(grid=[tuning_result.lam or 0])
    return test_scores.select(
        "lam",
        *aliased_columns(
            validation_rmse=double(tuning_result.rmse_regularized),
            test_rmse="rmse_item_user",
            n_fit=f"{inner_trials.size.n_train}L",
            n_validation=f"{inner_trials.size.n_test}L",
        ),
        "n_test",
    )


NESTED_HOLDOUT_SCORE_SQL = f"""
    WITH {CURVE_CTES}, {split_ctes("train", seed=2, prefix="inner_")}, {curve_ctes("inner_")}
    SELECT lam, inner_curve.rmse_item_user AS validation_rmse, curve.rmse_item_user AS test_rmse,
        (SELECT count(*) FROM inner_train) AS n_fit,
        (SELECT count(*) FROM inner_test) AS n_validation,
        (SELECT count(*) FROM test) AS n_test
    FROM inner_curve JOIN curve USING (lam)
    WHERE lam = {best_lam_sql("rmse_item_user", "inner_")}"""


def repeated_holdout_scores(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Repeat the model comparison for each seed to show how much scores vary across splits."""
    trials = Trials.of(
        repeated_holdouts(load_ratings_for_split(spark, data_dir), seeds),
        expected=seeds,
    )
    return tuning.summarize_trials(trials.scores()).withColumnRenamed("trial", "seed")


REPEATED_HOLDOUT_SCORES_SQL = " UNION ALL ".join(f"""(
    WITH {USABLE_CTE}, {split_ctes(seed=seed)}, {GRID_CTE}, {curve_ctes()}
    SELECT {seed} AS seed, (SELECT count(*) FROM test) AS n_test,
        rmse_mean, rmse_item, rmse_item_user,
        (SELECT min(rmse_item_user) FROM curve) AS rmse_regularized,
        if(rmse_mean IS NULL, NULL, {best_lam_sql("rmse_item_user")}) AS lam
    FROM curve WHERE curve.lam = 0)""" for seed in range(1, 6))


def _build_standard_trial(spark: SparkSession, data_dir: str) -> Trials:
    return Trials.of(get_standard_split(spark, data_dir).rows)
