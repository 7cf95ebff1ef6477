"""Test profiling on hand-crafted rows and compare approximate results with exact ones."""

import numpy as np
import pytest

from halfstar.operators import charts, profiling, sketches
from halfstar.plans.diagnostics import approx_error_quantiles, bootstrap_rmse
from halfstar.plans.profile import approx_distinct_counts
from halfstar.plans.scores import PREDICT_BASELINES_SQL
from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    create_ratings_df,
    run_sql,
    get_sample_data_dir,
    settings,
    collect_sorted,
)

EXACT_ACTIVITY_SQL = """
    SELECT grain, period_start, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
    FROM (
        SELECT *, unnest(['month', 'year', 'all']) AS grain,
            unnest([date_trunc('month', rated_at), date_trunc('year', rated_at), NULL])::DATE
                AS period_start
        FROM ratings)
    WHERE period_start IS NOT NULL OR grain = 'all' GROUP BY ALL"""


@pytest.fixture(scope="module")
def errors_by_model():
    pdf = run_sql(get_sample_data_dir("sf0.01"), PREDICT_BASELINES_SQL).to_pandas()
    columns = enumerate(["pred_mean", "pred_item", "pred_item_user"], start=1)
    return {
        model_no: (pdf.rating - pdf[column]).abs().to_numpy()
        for model_no, column in columns
    }


def test_popularity_filter_applies_thresholds_and_exclusions(spark):
    counts = {1: 40, 2: 41, 3: 42, 4: 319, 5: 320, 2085: 320, None: 320}
    ratings = create_ratings_df(
        spark, [(None, i, None) for i in counts for _ in range(counts[i])]
    )
    filtered_df = profiling.filter_by_popularity(
        ratings, profiling.build_popularity_filter()
    )
    assert collect_sorted(filtered_df.groupBy("item_id", "times_rated").count()) == [
        (2, 41, 41),
        (5, 320, 320),
    ]


def test_boxplot_groups_by_title_and_excludes_outliers_from_whiskers(spark):
    ratings_by_item = {1: [1, 2], 2: [3, 5, 3.7], 3: [0.5, 4, 4, 4, 4.5], 4: [None]}
    ratings = create_ratings_df(
        spark, [(1, item, r) for item in ratings_by_item for r in ratings_by_item[item]]
    )
    movies = create_df(
        spark, "movies", [(1, "Twin", ""), (2, "Twin", ""), (4, "Unrated", "")]
    )
    assert collect_sorted(
        charts.compute_boxplot_stats(
            ratings, movies, profiling.build_popularity_filter(1, exclude=[])
        )
    ) == [
        (None, 5, 4, 4, 4, 4, 4, 2),
        ("Twin", 4, 1, 1.75, 2.5, 3.5, 5, 0),
    ]


def test_finds_frequent_items_in_long_tail_data(spark):
    item_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 100 THEN -2 ELSE id END AS item_id"
    )
    ratings = spark.range(0, 10_000, numPartitions=7).selectExpr(item_expr)
    assert collect_sorted(sketches.find_frequent_items(ratings, support=0.01)) == [
        (-1, 100)
    ]


def test_frequent_items_over_sketch_capacity_use_one_scan_without_coalesce(spark):
    item_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2002 = 1 THEN -2 ELSE id END AS item_id"
    actual = sketches.find_frequent_items(
        spark.range(0, 1_000_000, numPartitions=20).selectExpr(item_expr)
    )
    assert get_physical_plan(actual).count(
        ") Range"
    ) == 1 and "Coalesce" not in get_physical_plan(actual)
    assert collect_sorted(actual) == [(-1, pytest.approx(1125, abs=125))]


def test_approx_distinct_counts_are_within_five_percent(spark, odd_data):
    for data_dir in (odd_data, get_sample_data_dir("sf0.1")):
        expected = sort_rows(
            zip(*run_sql(data_dir, EXACT_ACTIVITY_SQL).to_pydict().values())
        )
        actual = collect_sorted(approx_distinct_counts(spark, data_dir))
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        for approx_row, exact_row in zip(actual, expected):
            assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_error_quantiles_are_within_rank_tolerance(spark, errors_by_model):
    quantiles = collect_sorted(
        approx_error_quantiles(spark, get_sample_data_dir("sf0.01"))
    )
    assert len(quantiles) == 12
    for model_no, p, value in quantiles:
        assert (errors_by_model[model_no] < value - 1e-9).mean() <= p + 0.001
        assert (errors_by_model[model_no] <= value + 1e-9).mean() >= p - 0.001


def test_bootstrap_matches_normal_interval_and_is_deterministic(spark, errors_by_model):
    intervals = collect_sorted(bootstrap_rmse(spark, get_sample_data_dir("sf0.01")))
    assert len(intervals) == 3
    for model_no, rmse, lower, upper in intervals:
        squared_errors = errors_by_model[model_no] ** 2
        standard_error = squared_errors.std(ddof=1) / (
            2 * rmse * np.sqrt(len(squared_errors))
        )
        assert rmse == pytest.approx(np.sqrt(squared_errors.mean()), abs=1e-10)
        assert lower == pytest.approx(rmse - 1.96 * standard_error, abs=standard_error)
        assert upper == pytest.approx(rmse + 1.96 * standard_error, abs=standard_error)
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert (
            collect_sorted(bootstrap_rmse(spark, get_sample_data_dir("sf0.01")))
            == intervals
        )
