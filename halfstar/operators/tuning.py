"""Regularization tuning and model comparison, based on the scores from ``Trials``."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from halfstar.functions.metrics import TARGET_RMSE, round_for_comparison, meets_target
from halfstar.functions.sql import array, double_array, aliased_columns
from halfstar.operators.bias import validate_lam
from halfstar.operators.trials import DEFAULT_GRID, Trials

# Display names of the four models, in order of increasing complexity.
METHOD_NAMES = (
    "Average of all ratings",
    "Movie Effects Model",
    "Movie and User Effects Model",
    "Regularized Movie Effects and Regularized User Effects",
)

_SEARCH_POINTS = 41
_MIN_BRACKET_WIDTH = 1e-9


def collect_best_lams(scores: DataFrame, *score_cols: str) -> tuple[float, ...]:
    """Return the best lambda for each score column of one trial, or 0 if the test set is empty."""
    return tuple(
        scores.selectExpr(
            *(f"coalesce({_best_lam_expr(c)}, 0)" for c in score_cols)
        ).first()
    )


def find_best_lambdas(scores: DataFrame, target: float = TARGET_RMSE) -> DataFrame:
    """Return ``(model, lam, rmse, meets_target)`` at each model's minimum RMSE for one trial."""
    row_exprs = (
        f"struct('{model}' AS model, {_best_lam_expr(score_col)} AS lam, min({score_col}) AS rmse)"
        for model, score_col in (("item", "rmse_item"), ("item_user", "rmse_item_user"))
    )
    best = scores.select(*aliased_columns(best=array(row_exprs))).selectExpr(
        "inline(best)"
    )
    return best.select("*", *aliased_columns(meets_target=meets_target("rmse", target)))


def summarize_trials(
    scores: DataFrame, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Return each model's RMSE per trial; the regularized one uses its best ``lam`` in ``grid``.

    ``scores`` must cover ``with_zero_lam(grid)``.
    """
    in_grid = f"array_contains({double_array(grid)}, lam)"
    return scores.groupBy("trial").agg(
        *aliased_columns(
            n_test="max(n_test)",
            rmse_mean="max(IF(lam = 0, rmse_mean, NULL))",
            rmse_item="max(IF(lam = 0, rmse_item, NULL))",
            rmse_item_user="max(IF(lam = 0, rmse_item_user, NULL))",
            rmse_regularized=f"min(IF({in_grid}, rmse_item_user, NULL))",
            lam=_best_lam_expr("rmse_item_user", among=in_grid),
        )
    )


def with_zero_lam(grid: Sequence[float]) -> list[float]:
    """Return the sorted distinct values of ``grid``, plus 0 for the unregularized models."""
    return sorted({0.0, *grid})


def build_score_table(
    scores: DataFrame, grid: Sequence[float] = DEFAULT_GRID
) -> DataFrame:
    """Unpivot one trial's summary into four rows ``(model_no, method, lam, rmse, rmse_text)``."""
    values = (
        "NULL, rmse_mean",
        "NULL, rmse_item",
        "NULL, rmse_item_user",
        "lam, rmse_regularized",
    )
    stack_args = ", ".join(
        f"{model_no}, '{method}', {value}"
        for model_no, (method, value) in enumerate(zip(METHOD_NAMES, values), start=1)
    )
    return (
        summarize_trials(scores, grid)
        .selectExpr(
            f"stack({len(METHOD_NAMES)}, {stack_args}) AS (model_no, method, lam, rmse)"
        )
        .select(
            "*",
            *aliased_columns(rmse_text="CAST(CAST(rmse AS DECIMAL(18, 6)) AS STRING)"),
        )
    )


def build_baseline_table(scores: DataFrame) -> DataFrame:
    """Return the unregularized rows of ``build_score_table`` as ``(model_no, method, rmse)``."""
    table = build_score_table(scores, grid=[0]).where(f"model_no < {len(METHOD_NAMES)}")
    return table.select("model_no", "method", "rmse")


def average_over_trials(scores: DataFrame) -> DataFrame:
    """Return ``(lam, mean_rmse, sd_rmse)``; both statistics are null with under two scored trials."""
    return scores.groupBy("lam").agg(
        *aliased_columns(
            mean_rmse="IF(count(rmse_item_user) > 1, avg(rmse_item_user), NULL)",
            sd_rmse="stddev_samp(rmse_item_user)",
        )
    )


def search_lambda(
    trials: Trials, max_lam: float = 100, tolerance: float = 1e-6
) -> tuple[float | None, float | None]:
    """Return ``(lam, rmse)`` with ``lam <= max_lam`` and RMSE within ``tolerance`` of the minimum.

    The RMSE curve is smooth in ``log(1 + lam)``, so the initial grid is evenly spaced on that
    scale. Later passes refine the grid around every local minimum that could still improve on
    the best RMSE. Both values are ``None`` if the test set is empty.
    """
    validate_lam(max_lam)
    curve: dict[float, float] = {}
    brackets = [(0.0, float(max_lam))]
    while brackets:
        n_points = max(_SEARCH_POINTS // len(brackets), 6)
        grid = {
            lam for low, high in brackets for lam in _log_spaced(low, high, n_points)
        }
        scores = trials.scores(sorted(grid - curve.keys())).select(
            "lam", "rmse_item_user"
        )
        curve.update(scores.collect())
        if None in curve.values():
            return None, None
        brackets = _find_candidate_brackets(curve, tolerance)
    return min(curve.items(), key=lambda point: (point[1], point[0]))


def _best_lam_expr(score_col: str, among: str = "true") -> str:
    """Build a SQL aggregate for the smallest lambda with the lowest non-null ``score_col``."""
    sort_key = f"struct({round_for_comparison(score_col)}, lam)"
    return f"min_by(lam, {sort_key}) FILTER (WHERE {score_col} IS NOT NULL AND {among})"


def _log_spaced(low: float, high: float, n_points: int) -> list[float]:
    start, stop = math.log1p(low), math.log1p(high)
    steps = (
        start + (stop - start) * index / (n_points - 1)
        for index in range(1, n_points - 1)
    )
    return [low, *(round(math.expm1(step), 12) for step in steps), high]


def _find_candidate_brackets(
    curve: Mapping[float, float], tolerance: float
) -> list[tuple[float, float]]:
    """Return the brackets around local minima that could improve on the best RMSE so far.

    The curve is convex near a local minimum, so the steepest nearby secant bounds its decrease.
    """
    lams = sorted(curve)
    best_rmse = min(curve.values())
    brackets = []
    for index, lam in enumerate(lams):
        low = lams[max(index - 1, 0)]
        high = lams[min(index + 1, len(lams) - 1)]
        if curve[lam] > min(curve[low], curve[high]) or high - low < _MIN_BRACKET_WIDTH:
            continue
        start = min(max(index - 1, 0), len(lams) - 3)
        window = lams[start : start + 3]
        max_slope = max(
            abs(curve[b] - curve[a]) / (b - a) for a, b in zip(window, window[1:])
        )
        if curve[lam] - max_slope * max(lam - low, high - lam) < best_rmse - tolerance:
            brackets.append((low, high))
    return brackets
