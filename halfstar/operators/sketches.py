"""Approximate counts and quantiles from fixed-size sketches, in one scan without shuffling ids.

Each scan task builds its own sketches. They are merged in two stages, first within a fixed number
of buckets and then across buckets, so each task merges only a small fraction of them.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData

from halfstar.functions.sql import double_array, aliased_columns
from halfstar.functions.times import month_start

_N_BUCKETS = 128

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# A frequent-items sketch overcounts by at most 2.7 N / (tracked items).
_TRACKED_PER_RESULT = 12
_MIN_TRACKED = 12_000

_QUANTILE_ACCURACY = 10_000
_QUANTILE_POINTS = 2000


def activity_by_period(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users and items at 'month', 'year' and 'all' grain.

    HyperLogLog sketches are built once per month, then merged for the longer periods.
    """
    with_month = ratings.select(
        "user_id", "item_id", *aliased_columns(month=month_start("rated_at"))
    )
    monthly_sketches = _group_by_bucket(with_month, "month").agg(
        *aliased_columns(
            n_ratings="count(*)",
            users=f"hll_sketch_agg(user_id, {_HLL_LOG_REGISTERS})",
            items=f"hll_sketch_agg(item_id, {_HLL_LOG_REGISTERS})",
        )
    )
    placeholder = ratings.sparkSession.sql("SELECT 0L AS n_ratings")
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'YEAR'), 'all', NULL)"
    return (
        monthly_sketches.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr("*", f"{periods_expr} AS (grain, period_start)")
        .where("period_start IS NOT NULL OR grain = 'all'")
        .groupBy("grain", "period_start")
        .agg(
            *aliased_columns(
                n_ratings="sum(n_ratings)",
                count_users="hll_sketch_estimate(hll_union_agg(users))",
                count_items="hll_sketch_estimate(hll_union_agg(items))",
            )
        )
    )


def find_frequent_items(ratings: DataFrame, support: float = 0.001) -> DataFrame:
    """Return ``(item_id, times_rated)`` for items that meet the minimum ``support``.

    Support is a fraction of the rows with a non-null ``item_id``. There are no false negatives.
    Counts are exact if all items fit in the sketch. Otherwise they are overestimated by less than a
    quarter of ``support``, so items within that margin of the threshold may also be returned.
    """
    min_support = Fraction(str(support))
    n_results = math.ceil(2 / min_support)
    n_tracked = max(math.ceil(_TRACKED_PER_RESULT / min_support), _MIN_TRACKED)
    return (
        _group_by_bucket(ratings.select("item_id").where("item_id IS NOT NULL"))
        .agg(
            *aliased_columns(
                n="count(*)", sketch=f"approx_top_k_accumulate(item_id, {n_tracked})"
            )
        )
        # Unlike a global aggregate, grouping by a constant skips the sketch merge on empty input.
        .groupBy(*aliased_columns(everything="true"))
        .agg(
            *aliased_columns(
                n="sum(n)", sketch=f"approx_top_k_combine(sketch, {n_tracked})"
            )
        )
        .selectExpr("n", f"inline(approx_top_k_estimate(sketch, {n_results}))")
        .where(f"count * {min_support.denominator} >= n * {min_support.numerator}")
        .selectExpr("item AS item_id", "count AS times_rated")
    )


def estimate_quantiles(df: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return one row with the quantiles of each non-null column, within a rank error of 0.04%.

    Each bucket is summarized by evenly spaced quantiles, which are then weighted by its row count.
    """
    probability_grid = double_array(
        (index + 0.5) / _QUANTILE_POINTS for index in range(_QUANTILE_POINTS)
    )
    quantile_exprs = {
        c: f"percentile_approx({c}, {probability_grid}, {_QUANTILE_ACCURACY})"
        for c in df.columns
    }
    return (
        _group_by_bucket(df)
        .agg(*aliased_columns(weight="count(*)", **quantile_exprs))
        .selectExpr("weight", f"inline(arrays_zip({', '.join(quantile_exprs)}))")
        .agg(
            *aliased_columns(
                **{
                    c: f"percentile({c}, {double_array(probabilities)}, weight)"
                    for c in quantile_exprs
                }
            )
        )
    )


def _group_by_bucket(df: DataFrame, *keys: str) -> GroupedData:
    bucketed = df.select(
        "*", *aliased_columns(team=f"spark_partition_id() % {_N_BUCKETS}")
    )
    return bucketed.groupBy("team", *keys)
