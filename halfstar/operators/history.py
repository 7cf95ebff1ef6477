"""Time-based analysis of ratings: monthly drift and point-in-time effects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from halfstar.functions.sql import bigint_array, double, double_array, aliased_columns
from halfstar.functions.times import epoch_micros, month_start
from halfstar.operators.bias import DEFAULT_LAM, ItemTotals, validate_lam
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import with_running_sums
from halfstar.session import compute_task_count

_MAX_TIME_BOUNDARIES = 2**17 - 1
_SAMPLES_PER_BOUNDARY = 50
_MAX_TIMESTAMP_MICROS = 2**63 - 1


def monthly_drift(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Compute the rating count, user count, mean rating and mean bias-model residual per month.

    A user effect is constant across the user's rows, so it is subtracted from the monthly sums.
    The window that fits it therefore processes only one row per user and month.
    """
    user_window = "OVER (PARTITION BY user_id)"
    user_effect = (
        f"sum(residual_sum) {user_window} / (sum(n) {user_window} + {double(lam)})"
    )
    return (
        ItemTotals.of(ratings)
        .residuals(ratings, lam)
        .groupBy("user_id", *aliased_columns(month_start=month_start("rated_at")))
        .agg(
            *aliased_columns(
                n="count(*)", rating_sum="sum(rating)", residual_sum="sum(residual)"
            )
        )
        .select("*", *aliased_columns(user_effect=user_effect))
        .groupBy("month_start")
        .agg(
            *aliased_columns(
                n_ratings="sum(n)",
                n_users="count(*)",
                mean_rating="sum(rating_sum) / sum(n)",
                mean_residual="sum(residual_sum - n * user_effect) / sum(n)",
            )
        )
    )


def effects_as_of(ratings: DataFrame, lam: float = DEFAULT_LAM) -> DataFrame:
    """Add point-in-time ``mu``, ``times_rated`` and ``item_effect`` to each timestamped rating.

    Only strictly earlier ratings contribute. A global or per-item running sum would run in a single
    task, so rows are split into time buckets (``span``) of roughly equal size. A row's history is
    the total of the earlier buckets plus a running sum within its own.

    Each boundary timestamp gets its own bucket, which isolates heavily skewed timestamps. Rows with
    the same timestamp do not affect each other, so such a bucket can be spread across many tasks.
    """
    validate_lam(lam)
    dated = ratings.where("rated_at IS NOT NULL")
    with_micros = dated.select("*", *aliased_columns(micros=epoch_micros("rated_at")))
    bucketed = _with_time_bucket(with_micros, _estimate_time_boundaries(with_micros))

    item_bucket_totals = bucketed.groupBy("item_id", "span").agg(
        *aliased_columns(n="count(*)", total="sum(rating)")
    )
    item_window = "PARTITION BY item_id ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    item_offsets = Lookup.build(
        item_bucket_totals.select(
            "*", *_window_sum_columns("item_before", "n", "total", item_window)
        ),
        "item_id",
        "span",
    )
    bucket_totals = item_offsets.rows.groupBy("span").agg(
        *aliased_columns(n="sum(n)", total="sum(total)")
    )
    running_totals = Lookup.build(
        with_running_sums(bucket_totals, ["span"], n_so_far="n", sum_so_far="total"),
        "span",
    )
    global_offsets = running_totals.select(
        all_before_n="n_so_far - n", all_before_sum="sum_so_far - total"
    )

    preceding_frame = (
        "ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    residual = "item_before_sum + item_within_sum - times_rated * mu"
    effect = f"IF(times_rated = 0, 0, ({residual}) / (times_rated + {double(lam)}))"
    salt = f"hash(spark_partition_id(), {', '.join(ratings.columns)})"
    return (
        attach(
            bucketed,
            global_offsets,
            item_offsets.select("item_before_n", "item_before_sum"),
        )
        .select("*", *aliased_columns(part=f"IF(span % 2 = 1, {salt}, 0)"))
        .select(
            "*",
            *_window_sum_columns(
                "all_within",
                "1",
                "rating",
                f"PARTITION BY span, part {preceding_frame}",
            ),
        )
        .select(
            "*",
            *_window_sum_columns(
                "item_within",
                "1",
                "rating",
                f"PARTITION BY span, part, item_id {preceding_frame}",
            ),
        )
        .select(
            "*",
            *aliased_columns(
                mu="try_divide(all_before_sum + all_within_sum, all_before_n + all_within_n)",
                times_rated="item_before_n + item_within_n",
            ),
        )
        .select(
            *ratings.columns, "mu", "times_rated", *aliased_columns(item_effect=effect)
        )
    )


def _window_sum_columns(
    prefix: str, count_expr: str, total_expr: str, window: str
) -> list[Column]:
    exprs = {f"{prefix}_n": count_expr, f"{prefix}_sum": total_expr}
    return aliased_columns(
        **{
            name: f"coalesce(sum({expr}) OVER ({window}), 0)"
            for name, expr in exprs.items()
        }
    )


def _estimate_time_boundaries(df: DataFrame) -> list[int]:
    """Estimate timestamp quantiles, two per task. The boundaries only affect performance."""
    n_rows = df.count()
    n_boundaries = min(
        2 * compute_task_count(df.sparkSession, n_rows), _MAX_TIME_BOUNDARIES
    )
    sample = df.select("micros").sample(
        min(1.0, _SAMPLES_PER_BOUNDARY * n_boundaries / (n_rows + 1)), seed=0
    )
    probabilities = double_array(
        (index + 1) / (n_boundaries + 1) for index in range(n_boundaries)
    )
    boundaries = sample.selectExpr(
        f"percentile_approx(micros, {probabilities}, {10 * n_boundaries})"
    ).first()[0]
    return sorted(set(boundaries or []))


def _with_time_bucket(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add the bucket index ``span`` by binary search: even between boundaries, odd on them."""
    depth = len(boundaries).bit_length()
    padded = bigint_array(
        [*boundaries, *[_MAX_TIMESTAMP_MICROS] * (2**depth - len(boundaries))]
    )
    search_state = df.select("*", *aliased_columns(cuts=padded, passed="0"))
    for step in (2**level for level in reversed(range(depth))):
        position = f"passed + IF(cuts[passed + {step - 1}] < micros, {step}, 0)"
        search_state = search_state.select(
            *df.columns, "cuts", *aliased_columns(passed=position)
        )
    return search_state.select(
        *df.columns,
        *aliased_columns(span="2 * passed + IF(cuts[passed] = micros, 1, 0)"),
    )
