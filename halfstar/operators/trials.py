"""Evaluate the bias models' test error over a whole grid of regularization strengths at once.

The input is a table of trials, ``(trial, user_id, item_id, rating, is_test)``: one split, several
seeds or the folds of a cross-validation. Instead of fitting a model per lambda, any grid is
evaluated in two passes:

* Per item, the training total and three test moments give the item model's squared error.
* Per user, let R and T be the sums of the item model's residuals over the user's n training and k
  test rows. The user effect ``b = R / (n + lam)`` changes that error by ``b(kb - 2T)``.

This avoids joining user effects to the ratings. An id with no training rows has an effect of 0.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.functions.sql import (
    array,
    double,
    double_array,
    aliased_columns,
    case_when,
)
from halfstar.operators.bias import ItemTotals, validate_lam
from halfstar.operators.lookup import Lookup, attach, partition_by_key

# The JVM compiles an aggregate over this many lambdas well; one over 41 is several times slower.
_LAMS_PER_BLOCK = 11

# Floating-point cancellation can make a perfect fit's squared error slightly negative, hence abs().
_RMSE_TEMPLATE = "sqrt(abs(try_divide({}, sum(n_test))))"
_ITEM_SCORE_EXPRS = {
    "n_test": "sum(n_test)",
    "rmse_mean": _RMSE_TEMPLATE.format("sum(mean_error)"),
    "rmse_item": _RMSE_TEMPLATE.format("sum(item_error)"),
}
_FULL_RMSE_EXPR = _RMSE_TEMPLATE.format(
    "sum(item_error) + coalesce(sum(user_change), 0)"
)


def lambda_grid(
    start: float = 0, stop: float = 10, step: float = 0.25
) -> tuple[float, ...]:
    """Return evenly spaced regularization strengths from ``start`` to ``stop``, inclusive."""
    if not 0 <= start <= stop or step <= 0:
        raise ValueError(
            f"Need 0 <= start <= stop and step > 0, got {start}, {stop} and {step}"
        )
    exact_start, exact_stop, exact_step = (
        Fraction(str(value)) for value in (start, stop, step)
    )
    return tuple(
        float(exact_start + index * exact_step)
        for index in range((exact_stop - exact_start) // exact_step + 1)
    )


DEFAULT_GRID = lambda_grid()


class TrialSize(NamedTuple):
    """Row counts and the sum of training ratings for one trial."""

    n_train: int = 0
    train_sum: float = 0.0
    n_test: int = 0


class PackedTrials(NamedTuple):
    """Multiple trials stored as one row per rating, with a shuffle-free ``unpack`` function.

    Unpacking expands each row into at most ``n_trials`` rows and preserves any added columns.
    """

    rows: DataFrame
    unpack: Callable[[DataFrame], DataFrame]
    n_trials: int

    def laid_out(
        self,
        key: str,
        n_rows: int,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[DataFrame]:
        """Apply ``partition_by_key`` before unpacking, so each rating is shuffled only once."""
        parts = partition_by_key(self.rows, key, n_rows, prepare, self.n_trials)
        return [self.unpack(part) for part in parts]


@dataclass(frozen=True)
class Trials:
    """Training and test rows, with the per-item aggregates shared by all lambdas."""

    rows: DataFrame
    items: Lookup
    sizes: Mapping[int, TrialSize]
    packed: PackedTrials | None = None
    n_packed: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame | PackedTrials, expected: Sequence[int] = ()
    ) -> "Trials":
        """Build trials by aggregating rows that have ``trial`` and ``is_test`` columns.

        An ``expected`` trial without rows gets null scores, as does trial 1 of an empty input.
        """
        packed, n_packed, parts = None, 0, [rows]
        if isinstance(rows, PackedTrials):
            packed = rows
            n_packed = rows.rows.count()
            rows = rows.unpack(rows.rows)
            parts = packed.laid_out("item_id", n_packed)
        rows = rows.select("trial", "user_id", "item_id", "rating", "is_test")
        moments = aliased_columns(
            n_train="count_if(NOT is_test)",
            train_sum="sum(IF(is_test, 0, rating))",
            n_test="count_if(is_test)",
            test_sum="sum(IF(is_test, rating, 0))",
            test_squares="sum(IF(is_test, rating * rating, 0))",
        )
        by_item = reduce(
            DataFrame.unionByName,
            (part.groupBy("trial", "item_id").agg(*moments) for part in parts),
        )
        item_stats = Lookup.build(by_item, "trial", "item_id")
        sizes = dict.fromkeys(expected, TrialSize())
        for trial, *totals in (
            item_stats.rows.groupBy("trial").sum(*TrialSize._fields).collect()
        ):
            sizes[trial] = TrialSize(*totals)
        mu = _train_mean_expr(sizes)
        items = item_stats.select(
            "n_train",
            "train_sum",
            "n_test",
            mu=mu,
            item_count="CAST(greatest(n_train, 1) AS DOUBLE)",
            item_residual=f"train_sum - n_train * {mu}",
            test_offset=f"try_divide(test_sum, n_test) - {mu}",
            test_scatter="test_squares - try_divide(test_sum * test_sum, n_test)",
        )
        return cls(rows, items, sizes or {1: TrialSize()}, packed, n_packed)

    @classmethod
    def of_sets(cls, train: DataFrame, test: DataFrame) -> "Trials":
        """Build a single trial from separate training and test DataFrames."""
        columns = ("1 AS trial", "user_id", "item_id", "rating")
        labelled_train = train.selectExpr(*columns, "false AS is_test")
        return cls.of(
            labelled_train.unionByName(test.selectExpr(*columns, "true AS is_test"))
        )

    @property
    def size(self) -> TrialSize:
        """The trial's totals. Requires exactly one trial."""
        (size,) = self.sizes.values()
        return size

    def train_totals(self) -> ItemTotals:
        """Return per-item training totals without another scan. Requires exactly one trial."""
        items = self.items.where("n_train > 0").on("item_id")
        table = items.select(times_rated="n_train", rating_sum="train_sum")
        return ItemTotals(table, self.size.n_train, self.size.train_sum)

    def item_scores(self, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        """Return ``(trial, lam, n_test, rmse_mean, rmse_item)`` without rescanning the ratings."""
        return (
            self._item_errors(grid)
            .groupBy("trial", "lam")
            .agg(*aliased_columns(**_ITEM_SCORE_EXPRS))
        )

    def scores(self, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        """Return ``item_scores`` plus ``rmse_item_user``, using one lambda for both effects."""
        error_delta = user_error_delta_expr("(train_residual / (n_train + lam))")
        user_deltas = self._user_residuals(grid).select(
            "trial", "lam", *aliased_columns(user_change=error_delta)
        )
        error_terms = self._item_errors(grid).unionByName(
            user_deltas, allowMissingColumns=True
        )
        return error_terms.groupBy("trial", "lam").agg(
            *aliased_columns(**_ITEM_SCORE_EXPRS, rmse_item_user=_FULL_RMSE_EXPR)
        )

    def two_way_scores(self, grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
        """Return ``(trial, lam_item, lam_user, rmse)`` for every pair of lambdas.

        Users with the same number of training rows share a shrinkage factor, so they are
        pre-aggregated before the second grid is exploded.
        """
        lam_user_expr = f"explode({double_array(grid)}) AS lam_user"
        error_delta = (
            "(squares / (n_train + lam_user) - 2 * products) / (n_train + lam_user)"
        )
        user_deltas = (
            self._user_residuals(grid)
            .groupBy("trial", "lam", "n_train")
            .agg(
                *aliased_columns(
                    squares="sum(n_test * train_residual * train_residual)",
                    products="sum(train_residual * test_residual)",
                )
            )
            .selectExpr("*", lam_user_expr)
            .select(
                "trial", "lam", "lam_user", *aliased_columns(user_change=error_delta)
            )
        )
        item_errors = (
            self._item_errors(grid)
            .groupBy("trial", "lam")
            .agg(*aliased_columns(n_test="sum(n_test)", item_error="sum(item_error)"))
            .selectExpr("*", lam_user_expr)
        )
        return (
            item_errors.unionByName(user_deltas, allowMissingColumns=True)
            .groupBy("trial", *aliased_columns(lam_item="lam"), "lam_user")
            .agg(*aliased_columns(rmse=_FULL_RMSE_EXPR))
        )

    def _item_errors(self, grid: Sequence[float]) -> DataFrame:
        """Compute squared errors per item and lambda.

        Placeholder rows keep trials with no test rows in the output.
        """
        _validate_grid(grid)
        trial_ids = array(map(str, self.sizes))
        placeholders = self.rows.sparkSession.sql(
            f"SELECT explode({trial_ids}) AS trial, 0L AS n_test"
        )
        effect = "item_residual / (item_count + lam)"
        return (
            self.items.rows.where("n_test > 0")
            .unionByName(placeholders, allowMissingColumns=True)
            .selectExpr("*", f"explode({double_array(grid)}) AS lam")
            .select(
                "trial",
                "lam",
                "n_test",
                *aliased_columns(
                    mean_error="test_scatter + n_test * pow(test_offset, 2)",
                    item_error=f"test_scatter + n_test * pow(test_offset - {effect}, 2)",
                ),
            )
        )

    def _with_items(self, df: DataFrame) -> DataFrame:
        """Join the columns needed for the item effect, ``item_residual / (item_count + lam)``."""
        item_stats = self.items.select("mu", "item_count", "item_residual")
        return attach(df, item_stats).select(
            "*", *aliased_columns(deviation="rating - mu")
        )

    def _user_residuals(self, grid: Sequence[float]) -> DataFrame:
        _validate_grid(grid)
        skip_partitioning = len(grid) == 1 and self.packed is None
        parts = [self._with_items(self.rows)] if skip_partitioning else self._user_parts
        return reduce(
            DataFrame.unionByName, (_sum_residuals(part, grid) for part in parts)
        )

    @cached_property
    def _user_parts(self) -> list[DataFrame]:
        if self.packed is None:
            n_rows = sum(size.n_train + size.n_test for size in self.sizes.values())
            return partition_by_key(self.rows, "user_id", n_rows, self._with_items)

        # Pivot the per-trial totals to one row per item, so each rating is joined only once.
        pivot_exprs = {
            f"{stat}_{index}": f"max(IF(trial = {trial}, {stat}, NULL))"
            for index, trial in enumerate(self.sizes)
            for stat in ("n_train", "train_sum")
        }
        item_stats = Lookup.build(
            self.items.rows.groupBy("item_id").agg(*aliased_columns(**pivot_exprs)),
            "item_id",
        )

        def with_item_stats(df: DataFrame) -> DataFrame:
            return attach(df, item_stats, n_rows=self.n_packed)

        if item_stats.fits_broadcast():
            parts = map(with_item_stats, self.packed.laid_out("user_id", self.n_packed))
        else:
            parts = self.packed.laid_out("user_id", self.n_packed, with_item_stats)

        n_train, train_sum = (
            case_when(
                "trial",
                {trial: f"{stat}_{n}" for n, trial in enumerate(self.sizes)},
                "DOUBLE",
            )
            for stat in ("n_train", "train_sum")
        )
        mu = _train_mean_expr(self.sizes)
        residual_terms = aliased_columns(
            item_count=f"greatest({n_train}, 1)",
            item_residual=f"{train_sum} - {n_train} * {mu}",
            deviation=f"rating - {mu}",
        )
        return [
            part.select("trial", "user_id", "is_test", *residual_terms)
            for part in parts
        ]


def user_error_delta_expr(effect: str) -> str:
    """Return a SQL expression for the change in a user's squared test error due to ``effect``."""
    return f"{effect} * (n_test * {effect} - 2 * test_residual)"


def _train_mean_expr(sizes: Mapping[int, TrialSize]) -> str:
    means = {trial: double(total / n) for trial, (n, total, _) in sizes.items() if n}
    return case_when("trial", means, "DOUBLE")


def _sum_residuals(df: DataFrame, grid: Sequence[float]) -> DataFrame:
    """Sum the item model's residuals per user, evaluating the lambdas in blocks of columns."""
    n_blocks = math.ceil(len(grid) / _LAMS_PER_BLOCK)
    block_size = math.ceil(len(grid) / n_blocks)
    padded_lams = double_array([*grid, *[0] * (n_blocks * block_size - len(grid))])
    residuals = [
        f"deviation - item_residual / (item_count + lam_{n})" for n in range(block_size)
    ]
    return (
        df.select(
            "*",
            *aliased_columns(
                start=f"explode(sequence(0, {len(grid) - 1}, {block_size}))"
            ),
        )
        .selectExpr(
            "*", *(f"{padded_lams}[start + {n}] AS lam_{n}" for n in range(block_size))
        )
        .groupBy("trial", "user_id", "start")
        .agg(
            *aliased_columns(
                n_train="count_if(NOT is_test)",
                n_test="count_if(is_test)",
                on_train=array(
                    f"sum(IF(is_test, 0, {residual}))" for residual in residuals
                ),
                on_test=array(
                    f"sum(IF(is_test, {residual}, 0))" for residual in residuals
                ),
            )
        )
        .where("n_train > 0 AND n_test > 0")
        .selectExpr("*", "posexplode(on_train) AS (pos, train_residual)")
        .where(f"start + pos < {len(grid)}")
        .select(
            "*",
            *aliased_columns(
                lam=f"{padded_lams}[start + pos]", test_residual="on_test[pos]"
            ),
        )
    )


def _validate_grid(grid: Sequence[float]) -> None:
    if not grid or len(set(grid)) < len(grid):
        raise ValueError("A grid needs at least one strength, and none twice")
    for lam in grid:
        validate_lam(lam)
