"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from halfstar.operators.trials import Trials, lambda_grid
from halfstar.plans.catalog import QUERIES
from halfstar.plans.common import SPLIT_FOLDER_KEY, get_standard_split
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    get_physical_plan,
    get_sample_data_dir,
    settings,
)


def get_query_plan(spark, name):
    return get_physical_plan(QUERIES[name](spark, get_sample_data_dir("sf0.001")))


def test_item_frequency_scan_prunes_unused_columns(spark):
    assert "ReadSchema: struct<item_id:bigint>" in get_query_plan(
        spark, "item_frequency"
    )


def test_sampled_user_filter_is_pushed_down_to_scan(spark):
    assert "PushedFilters: [In(user_id" in get_query_plan(spark, "filter_members")


def test_grid_search_runs_in_jvm_with_one_scan_and_one_shuffle_by_user(spark):
    trials = Trials.of(get_standard_split(spark, get_sample_data_dir("sf0.001")).rows)
    for grid in ([3], lambda_grid(stop=100)):
        plan = get_physical_plan(trials.scores(grid))
        assert len(re.findall(r"\) Scan parquet", plan)) == 1
        assert len(re.findall(r"hashpartitioning\([^)]*user_id", plan)) == 1
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["cross_validate_lambda", "repeated_holdout_scores"])
def test_ratings_are_shuffled_before_being_replicated_per_trial(spark, name):
    user_shuffle_pattern = r"Input (.*)\nArguments: hashpartitioning\([^)]*user_id"
    (shuffled_columns,) = re.findall(user_shuffle_pattern, get_query_plan(spark, name))
    assert "trial" not in shuffled_columns


def test_title_lookup_prefilters_movies_with_broadcast_semi_join(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(spark, "best_worst_items")


def test_stored_split_is_reused_until_ratings_change(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    add_parquet_file(
        data_dir, "ratings", [(n, n % 7, n % 5, 1 + n % 4) for n in range(100)]
    )
    expected = get_standard_split(spark, data_dir).test
    with settings(spark, {SPLIT_FOLDER_KEY: f"{tmp_path}/splits"}):
        first, second = (get_standard_split(spark, data_dir) for _ in range(2))
        add_parquet_file(data_dir, "ratings", [(100, 1, 1, 3)])
        assert get_standard_split(spark, data_dir).rows.count() == 101
    assert first.rows.inputFiles() == second.rows.inputFiles()
    assert_tables_equal(second.test, expected)
