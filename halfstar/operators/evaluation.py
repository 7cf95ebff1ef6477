"""Error analysis for a fitted model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.draws import poisson, uniform
from halfstar.functions.metrics import round_for_comparison, rmse
from halfstar.functions.scale import RATING_VALUES
from halfstar.functions.sql import array, double, aliased_columns
from halfstar.operators.bias import DEFAULT_LAM, BiasModel, ItemTotals
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import top_k
from halfstar.operators.sketches import estimate_quantiles

_ERROR_EXPR = "(rating - prediction)"

# Error expressions for the three layers of ``BiasModel.predict_in_layers``, keyed by model number.
_LAYER_ERROR_EXPRS = {
    1: "(rating - pred_mean)",
    2: "(rating - pred_item)",
    3: "(rating - pred_item_user)",
}

# Cold-start segments, based on whether an event's user and item were seen in training.
_SEGMENT_CONDITIONS = {
    "known": "user_effect IS NOT NULL AND item_effect IS NOT NULL",
    "new_user": "user_effect IS NULL AND item_effect IS NOT NULL",
    "new_item": "user_effect IS NOT NULL AND item_effect IS NULL",
    "new_both": "user_effect IS NULL AND item_effect IS NULL",
}

_SCALE_TOLERANCE = 1e-9


def errors_by_support(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_LAM
) -> DataFrame:
    """Compute test RMSE with and without regularization, grouped by item or user support.

    Support is the number of training rows, and ``band`` rounds it down to a power of two. Both
    models are fitted together.
    """
    totals = ItemTotals.of(train)
    item_effects = totals.table.select(
        "times_rated", item_raw=totals.effect(0), item=totals.effect(lam)
    )
    centered_rating = f"rating - {double(totals.mu)}"
    by_user = attach(train, item_effects).groupBy("user_id")
    user_effects = by_user.agg(
        *aliased_columns(
            n_ratings="count(*)",
            user_raw=f"avg({centered_rating} - item_raw)",
            user_effect=f"sum({centered_rating} - item) / (count(*) + {double(lam)})",
        )
    )
    return (
        attach(test, item_effects, Lookup.build(user_effects, "user_id"))
        .selectExpr(
            "*", "stack(2, 'item', times_rated, 'user', n_ratings) AS (side, support)"
        )
        .groupBy(
            "side", *aliased_columns(band="shiftleft(1L, length(bin(support)) - 1)")
        )
        .agg(
            *aliased_columns(
                n_test="count(*)",
                rmse_raw=rmse(f"{centered_rating} - item_raw - user_raw"),
                rmse_regularized=rmse(f"{centered_rating} - item - user_effect"),
            )
        )
    )


def errors_by_genre(predictions: DataFrame, genres: Lookup) -> DataFrame:
    """Return ``(genre, n_test, mean_error, rmse)``, grouping items without a genre under null.

    Errors are pre-aggregated per item, so the genre join fans out items rather than ratings.
    """
    by_item = predictions.groupBy("item_id").agg(
        *aliased_columns(
            n="count(*)",
            errors=f"sum({_ERROR_EXPR})",
            squares=f"sum(pow({_ERROR_EXPR}, 2))",
        )
    )
    return (
        by_item.join(genres.rows, "item_id", "left")
        .groupBy("genre")
        .agg(
            *aliased_columns(
                n_test="sum(n)",
                mean_error="sum(errors) / sum(n)",
                rmse="sqrt(sum(squares) / sum(n))",
            )
        )
    )


def largest_errors(
    predictions: DataFrame, k: int = 100, key: str = "rating_id"
) -> DataFrame:
    """Return the ``k`` rows with the largest absolute ``error``, breaking ties by ascending key."""
    errors = predictions.select("*", *aliased_columns(error=_ERROR_EXPR))
    return top_k(errors, (f"-{round_for_comparison('abs(error)')}", key), k)


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings, bucketing predictions to the nearest half star."""
    low = double(RATING_VALUES[0] - _SCALE_TOLERANCE)
    high = double(RATING_VALUES[-1] + _SCALE_TOLERANCE)
    bucket = f"floor({round_for_comparison('prediction')} * 2 + 0.5) / 2"
    return predictions.groupBy(*aliased_columns(bucket=bucket)).agg(
        *aliased_columns(
            n_test="count(*)",
            mean_prediction="avg(prediction)",
            mean_rating="avg(rating)",
            rmse=rmse(_ERROR_EXPR),
            n_off_scale=f"count_if(prediction < {low} OR prediction > {high})",
        )
    )


def cold_start_errors(model: BiasModel, events: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of the global-mean baseline per cold-start ``segment``."""
    segment_structs = (
        f"""struct(
            '{segment}' AS segment,
            count_if({condition}) AS n_events,
            sqrt(avg(IF({condition}, pow(rating - fallback_prediction, 2), NULL))) AS rmse,
            sqrt(avg(IF({condition}, pow(rating - {double(model.mu)}, 2), NULL))) AS rmse_mean)"""
        for segment, condition in _SEGMENT_CONDITIONS.items()
    )
    return (
        model.predict(events)
        .agg(*aliased_columns(rows=array(segment_structs)))
        .selectExpr("inline(`rows`)")
    )


def layer_gains(layers: DataFrame) -> DataFrame:
    """Return each layer's reduction in MSE as ``(model_no, mse_gain, standard_error)``.

    Both models predict the same rows, so the differences are paired. A user's errors are not
    independent, so the standard error is clustered by user.
    """
    gain_exprs = {
        f"gain_{model_no}": f"sum(pow({_LAYER_ERROR_EXPRS[model_no - 1]}, 2) - pow({error}, 2))"
        for model_no, error in _LAYER_ERROR_EXPRS.items()
        if model_no - 1 in _LAYER_ERROR_EXPRS
    }

    def build_gain_struct(model_no: int, gain: str) -> str:
        mean = f"(sum({gain}) / sum(n))"
        sum_squares = f"sum({gain} * {gain}) - {mean} * (2 * sum({gain} * n) - {mean} * sum(n * n))"
        standard_error = (
            f"sqrt(abs({sum_squares}) * try_divide(count(*), count(*) - 1)) / sum(n)"
        )
        return f"struct({model_no} AS model_no, {mean} AS mse_gain, {standard_error} AS standard_error)"

    by_user = layers.groupBy("user_id").agg(
        *aliased_columns(n="CAST(count(*) AS DOUBLE)", **gain_exprs)
    )
    gain_structs = array(
        build_gain_struct(model_no, gain)
        for model_no, gain in enumerate(gain_exprs, start=2)
    )
    return by_user.agg(*aliased_columns(rows=gain_structs)).selectExpr("inline(`rows`)")


def error_quantiles(
    layers: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.95, 0.99)
) -> DataFrame:
    """Return ``(model_no, p, abs_error)`` from one quantile sketch per layer (0.04% rank error)."""
    abs_errors = {
        f"model_{model_no}": f"abs({error})"
        for model_no, error in _LAYER_ERROR_EXPRS.items()
    }
    quantile_structs = (
        f"struct({model_no} AS model_no, {double(p)} AS p, model_{model_no}[{index}] AS abs_error)"
        for model_no in _LAYER_ERROR_EXPRS
        for index, p in enumerate(probabilities)
    )
    quantiles = estimate_quantiles(
        layers.select(*aliased_columns(**abs_errors)), probabilities
    )
    return quantiles.selectExpr(f"inline({array(quantile_structs)})")


def bootstrap_scores(
    layers: DataFrame,
    n_resamples: int = 200,
    confidence: float = 0.95,
    key: str = "rating_id",
    seed: int = 1,
) -> DataFrame:
    """Return each layer's RMSE and confidence interval: ``(model_no, rmse, rmse_low, rmse_high)``.

    Uses a Poisson bootstrap, where every row gets a hash-based weight per resample. Resamples are
    never materialized, and each task shuffles one partial sum per resample. Resample 0 is the
    original data.
    """
    rmse_exprs = {
        f"model_{model_no}": f"sqrt(try_divide(sum(weight * square_{model_no}), sum(weight)))"
        for model_no in _LAYER_ERROR_EXPRS
    }
    squared_errors = {
        f"square_{model_no}": f"pow({error}, 2)"
        for model_no, error in _LAYER_ERROR_EXPRS.items()
    }
    resampled = (
        layers.select(key, *aliased_columns(**squared_errors))
        .select(
            "*", *aliased_columns(resample=f"explode(sequence(0, {int(n_resamples)}))")
        )
        .select("*", *aliased_columns(draw=uniform(seed, [key, "resample"])))
        .select("*", *aliased_columns(weight=f"IF(resample = 0, 1, {poisson('draw')})"))
        .groupBy("resample")
        .agg(*aliased_columns(**rmse_exprs))
    )

    def build_percentile_expr(rmse_col: str, p: float) -> str:
        return round_for_comparison(
            f"percentile(IF(resample > 0, {rmse_col}, NULL), {double(p)})"
        )

    score_structs = (
        f"""struct(
            {model_no} AS model_no,
            {round_for_comparison(f"max(IF(resample = 0, {rmse_col}, NULL))")} AS rmse,
            {build_percentile_expr(rmse_col, (1 - confidence) / 2)} AS rmse_low,
            {build_percentile_expr(rmse_col, (1 + confidence) / 2)} AS rmse_high)"""
        for model_no, rmse_col in zip(_LAYER_ERROR_EXPRS, rmse_exprs)
    )
    return resampled.agg(*aliased_columns(rows=array(score_structs))).selectExpr(
        "inline(`rows`)"
    )
