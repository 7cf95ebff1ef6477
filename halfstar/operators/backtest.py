"""Expanding-window backtest of the bias model: each year is scored by a fit on all earlier years.

All years are fitted together. An item's predictions for every test year are computed from its
yearly totals and joined to each rating as one array, which avoids shuffling ratings once per year.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from halfstar.functions.sql import bigint_array, double, double_array, aliased_columns
from halfstar.operators.bias import DEFAULT_LAM, validate_lam
from halfstar.operators.lookup import Lookup, attach, partition_by_key
from halfstar.operators.trials import user_error_delta_expr
from halfstar.sources.scratch import checkpoint


@dataclass(frozen=True)
class _BacktestSchedule:
    """Ordered test years with the size and mean of each training set, indexed by ``step``."""

    years: Sequence[int]
    n_train: Sequence[int]
    mu: Sequence[float]


def yearly_backtest(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Return ``(test_year, n_train, n_test, n_unseen, rmse)``, using effect 0 for unseen ids."""
    validate_lam(lam)
    dated_ratings = ratings.where("rated_at IS NOT NULL").select(
        "user_id", "item_id", "rating", *aliased_columns(year="year(rated_at)")
    )
    item_year_totals = checkpoint(
        dated_ratings.groupBy("item_id", "year").agg(
            *aliased_columns(n="count(*)", total="sum(rating)")
        )
    )
    year_totals = sorted(
        item_year_totals.groupBy("year")
        .agg(*aliased_columns(n="sum(n)", total="sum(total)"))
        .collect()
    )
    train_sizes = list(accumulate(row.n for row in year_totals[:-1]))
    train_means = [
        total / n
        for total, n in zip(accumulate(row.total for row in year_totals), train_sizes)
    ]
    calendar = _BacktestSchedule(
        [row.year for row in year_totals[1:]], train_sizes, train_means
    )

    item_predictions = _predict_items_by_step(item_year_totals, calendar, lam)
    n_rows = sum(row.n for row in year_totals)
    partitions = partition_by_key(
        dated_ratings,
        "user_id",
        n_rows,
        partial(_attach_future_predictions, item_predictions, calendar),
    )
    user_residuals = reduce(
        DataFrame.unionByName,
        (_sum_residuals_by_user(partition, calendar) for partition in partitions),
    )

    error_delta = user_error_delta_expr(
        f"IF(n_past = 0, 0, past_residual / (n_past + {double(lam)}))"
    )
    step_metrics = user_residuals.groupBy("step").agg(
        *aliased_columns(
            test_year=f"CAST({bigint_array(calendar.years)}[step] AS INT)",
            n_train=f"{bigint_array(calendar.n_train)}[step]",
            n_test="sum(n_test)",
            n_unseen="sum(IF(n_past = 0, n_test, n_new_items))",
            rmse=f"sqrt(abs(sum(test_squares + {error_delta})) / sum(n_test))",
        )
    )
    return step_metrics.drop("step")


def _predict_items_by_step(
    item_year_totals: DataFrame, calendar: _BacktestSchedule, lam: float
) -> Lookup:
    """Compute mu plus the item effect at each step, or null if the item has no earlier rating."""
    train_count, train_sum = (
        f"aggregate(history, 0D, (so_far, past) -> so_far + IF(past.year < y, past.{field}, 0))"
        for field in ("n", "total")
    )
    prior = f"{double(lam)} * {double_array(calendar.mu)}[step]"
    shrunken_mean = (
        f"({train_sum} + {prior}) / (nullif({train_count}, 0) + {double(lam)})"
    )
    predictions = (
        f"transform({bigint_array(calendar.years)}, (y, step) -> {shrunken_mean})"
    )
    item_history = item_year_totals.groupBy("item_id").agg(
        *aliased_columns(history="collect_list(struct(year, n, total))")
    )
    return Lookup.build(
        item_history.select("item_id", *aliased_columns(predictions=predictions)),
        "item_id",
    )


def _attach_future_predictions(
    items: Lookup, calendar: _BacktestSchedule, rows: DataFrame
) -> DataFrame:
    """Join each rating to its item's predictions for the rating's year and all later years."""
    rating_step = (
        f"CAST(array_position({bigint_array(calendar.years)}, year) AS INT) - 1"
    )
    future_predictions = (
        f"slice(predictions, greatest(own_step, 0) + 1, {len(calendar.years)})"
    )
    return (
        attach(rows, items)
        .select("*", *aliased_columns(own_step=rating_step))
        .select(
            "user_id", "rating", "own_step", *aliased_columns(ahead=future_predictions)
        )
    )


def _sum_residuals_by_user(rows: DataFrame, calendar: _BacktestSchedule) -> DataFrame:
    """Sum the item model's train and test residuals for each step in which a user has ratings."""
    residual = f"rating - coalesce(prediction, {double_array(calendar.mu)}[step])"
    return (
        rows.selectExpr("*", "posexplode(ahead) AS (pos, prediction)")
        .select("*", *aliased_columns(step="greatest(own_step, 0) + pos"))
        .select("*", *aliased_columns(residual=residual, is_test="step = own_step"))
        .groupBy("user_id", "step")
        .agg(
            *aliased_columns(
                n_past="count_if(NOT is_test)",
                past_residual="sum(IF(is_test, 0, residual))",
                n_test="count_if(is_test)",
                n_new_items="count_if(prediction IS NULL)",
                test_residual="sum(IF(is_test, residual, 0))",
                test_squares="sum(IF(is_test, residual * residual, 0))",
            )
        )
        .where("n_test > 0")
    )
