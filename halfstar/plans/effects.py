"""Queries and reports on the bias model's fitted effects."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import double, aliased_columns
from halfstar.operators import charts
from halfstar.operators.bias import DEFAULT_LAM, ItemTotals
from halfstar.operators.history import effects_as_of
from halfstar.operators.joint import fit_jointly
from halfstar.operators.rankings import get_best_and_worst_items
from halfstar.operators.ratings import with_titles
from halfstar.operators.trials import Trials
from halfstar.operators.tuning import collect_best_lams
from halfstar.plans.common import (
    CURVE_CTES,
    RAW_TEST_CTES,
    SPLIT_CTES,
    USABLE_CTE,
    best_lam_sql,
    predictions_sql,
    split_and_fit,
    get_standard_split,
    load_usable_ratings,
)
from halfstar.sources.tables import load_table


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline model: the mean of all training ratings."""
    return get_standard_split(spark, data_dir).train.agg(
        *aliased_columns(mu="avg(rating)", n_train="count(*)")
    )


GLOBAL_MEAN_SQL = (
    f"WITH {SPLIT_CTES} SELECT avg(rating) AS mu, count(*) AS n_train FROM train"
)


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's raw bias, with the residual sum and count needed to regularize it."""
    return ItemTotals.of(get_standard_split(spark, data_dir).train).raw_effects()


ITEM_EFFECTS_SQL = f"""
    WITH {RAW_TEST_CTES}
    SELECT item_id, item_effect, item_effect * times_rated AS residual_sum, times_rated
    FROM item_fit"""


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's bias after removing the global mean and the movie biases."""
    train = get_standard_split(spark, data_dir).train
    return ItemTotals.of(train).user_effects(train, lam=0)


USER_EFFECTS_SQL = (
    f"WITH {RAW_TEST_CTES} SELECT user_id, user_effect, n_ratings FROM user_fit"
)


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every movie's raw bias with its title and rating count."""
    effects = ItemTotals.of(get_standard_split(spark, data_dir).train).effects(lam=0)
    effects_with_titles = with_titles(
        effects.rows, load_table(spark, data_dir, "movies")
    )
    return effects_with_titles.select("item_id", "title", "item_effect", "times_rated")


ATTACH_TITLES_SQL = f"""
    WITH {RAW_TEST_CTES}
    SELECT item_id, title, item_effect, times_rated
    FROM item_fit LEFT JOIN movies USING (item_id)"""


def attach_effects(spark: SparkSession, data_dir: str, lam: float = 0) -> DataFrame:
    """Add the movie bias, user bias and residual to every training rating."""
    split, model = split_and_fit(spark, data_dir, lam)
    return model.predict(split.train).select(
        *split.columns,
        "item_effect",
        "user_effect",
        *aliased_columns(residual="rating - prediction"),
    )


ATTACH_EFFECTS_SQL = f"""
    WITH {RAW_TEST_CTES}
    SELECT rating_id, user_id, item_id, rating, item_effect, user_effect,
        rating - prediction AS residual
    FROM {predictions_sql("train")}"""


def regularized_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie biases at the tuned lambda, shrinking those with few ratings toward zero."""
    totals, lam = _tune_item_model(spark, data_dir)
    return totals.effects(lam).rows.select("*", *aliased_columns(lam=double(lam)))


REGULARIZED_ITEM_EFFECTS_SQL = f"""
    WITH {CURVE_CTES}
    SELECT item_id, item_effect, times_rated, lam
    FROM item_fit WHERE lam = {best_lam_sql("rmse_item")}"""


def regularized_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user biases net of movie biases, regularizing both with one tuned lambda."""
    split = get_standard_split(spark, data_dir)
    trials = Trials.of(split.rows)
    (lam,) = collect_best_lams(trials.scores(), "rmse_item_user")
    return (
        trials.train_totals()
        .user_effects(split.train, lam)
        .select("*", *aliased_columns(lam=double(lam)))
    )


REGULARIZED_USER_EFFECTS_SQL = f"""
    WITH {CURVE_CTES}
    SELECT user_id, user_effect, n_ratings, lam
    FROM user_fit WHERE lam = {best_lam_sql("rmse_item_user")}"""


def effect_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of raw movie biases."""
    return charts.effect_histogram(
        ItemTotals.of(get_standard_split(spark, data_dir).train), bins
    )


EFFECT_HISTOGRAM_SQL = f"""
    WITH {RAW_TEST_CTES},
    binned AS (
        SELECT width, CAST(ceil(round(item_effect / width - 0.5, 12)) AS BIGINT) AS bin
        FROM (
            SELECT item_effect,
                coalesce(nullif(max(item_effect) OVER () - min(item_effect) OVER (), 0) / 9, 0.1)
                    AS width
            FROM item_fit)),
    bins AS (
        SELECT width, unnest(generate_series(min(bin), max(bin))) AS bin FROM binned GROUP BY width)
    SELECT bin, (bin - 0.5) * width AS bin_low, (bin + 0.5) * width AS bin_high,
        (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS n_items
    FROM bins"""


def shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's raw and regularized bias."""
    return charts.shrinkage_comparison(*_tune_item_model(spark, data_dir))


SHRINKAGE_COMPARISON_SQL = f"""
    SELECT item_id, item_effect * (times_rated + lam) / times_rated AS original,
        item_effect AS regularized, times_rated, sqrt(times_rated) AS point_size
    FROM ({REGULARIZED_ITEM_EFFECTS_SQL})"""


def best_worst_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top and bottom k movies by raw bias; these tend to have few ratings."""
    effects = ItemTotals.of(get_standard_split(spark, data_dir).train).effects(lam=0)
    return get_best_and_worst_items(
        effects.rows, load_table(spark, data_dir, "movies"), k
    )


def best_worst_items_regularized(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top and bottom k movies by regularized bias at the tuned lambda."""
    totals, lam = _tune_item_model(spark, data_dir)
    return get_best_and_worst_items(
        totals.effects(lam).rows, load_table(spark, data_dir, "movies"), k
    )


def _best_and_worst_sql(effects: str) -> str:
    return f"""
    SELECT side,
        CAST(row_number() OVER (
            PARTITION BY side ORDER BY round(item_effect, 12) * if(side = 'best', -1, 1), item_id
        ) AS INTEGER) AS place,
        item_id, title, item_effect, times_rated
    FROM (SELECT *, unnest(['best', 'worst']) AS side FROM ({effects}))
    LEFT JOIN movies USING (item_id)
    QUALIFY place <= 5"""


BEST_WORST_ITEMS_SQL = _best_and_worst_sql(ITEM_EFFECTS_SQL)

BEST_WORST_ITEMS_REGULARIZED_SQL = _best_and_worst_sql(REGULARIZED_ITEM_EFFECTS_SQL)


def point_in_time_effects(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute the global mean and movie bias as of just before each timestamped rating."""
    ratings = load_usable_ratings(spark, data_dir).drop("user_id")
    return effects_as_of(ratings, lam).drop("rating")


POINT_IN_TIME_EFFECTS_SQL = f"""
    WITH {USABLE_CTE}
    SELECT rating_id, item_id, rated_at,
        avg(rating) OVER past AS mu,
        count(*) OVER item_past AS times_rated,
        coalesce((sum(rating) OVER item_past - times_rated * mu) / (times_rated + 3), 0)
            AS item_effect
    FROM usable WHERE rated_at IS NOT NULL
    WINDOW past AS (ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        item_past AS (
            PARTITION BY item_id
            ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def joint_effects(
    spark: SparkSession,
    data_dir: str,
    lam: float = DEFAULT_LAM,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Fit movie and user biases jointly, so that user bias does not confound movie bias."""
    fit = fit_jointly(load_usable_ratings(spark, data_dir), lam, tolerance)
    if not fit.converged:
        raise RuntimeError(
            f"The joint fit has not converged: after {fit.iterations} iterations an effect may"
            f" still be off by {fit.error_bound:.2g}"
        )
    return fit.effects


def _tune_item_model(spark: SparkSession, data_dir: str) -> tuple[ItemTotals, float]:
    trials = Trials.of(get_standard_split(spark, data_dir).rows)
    (lam,) = collect_best_lams(trials.item_scores(), "rmse_item")
    return trials.train_totals(), lam
