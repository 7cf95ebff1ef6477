"""Tests for shuffles, disk usage and driver traffic when jobs run on large tables."""

import random
import re
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq

from halfstar.jobs.nightly import ReleaseStore
from halfstar.operators import cooccurrence
from halfstar.operators.joint import fit_jointly
from halfstar.operators.split import (
    folds,
    build_nested_train_sets,
    stratified_holdout,
    repeated_holdouts,
)
from halfstar.operators.trials import Trials
from halfstar.session import BROADCAST_LIMIT, ROWS_PER_TASK, STATE_PARTITIONS
from halfstar.sources import scratch
from halfstar.sources.store import TableStore
from halfstar.sources.tables import stream_table
from halfstar.streaming.ingest import FeedIngest, RequestOutcomes
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    create_df,
    get_physical_plan,
    create_ratings_df,
    settings,
    collect_sorted,
)


def create_random_ratings_df(spark, n_users, n_items, per_user):
    rng = random.Random(1)
    pairs = [
        (u, item)
        for u in range(n_users)
        for item in rng.sample(range(n_items), per_user)
    ]
    return create_ratings_df(
        spark, [(*pair, rng.randrange(1, 11) / 2) for pair in pairs]
    )


def list_shuffle_files(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for folder in block_manager.localDirsString()
        for file in Path(folder).glob("*/*.data")
    }


def patch_staging_dir(spark, folder):
    scratch.shared_folder(spark)
    return patch.object(scratch, "shared_folder", return_value=str(folder))


def count_staged_rows(folder, column):
    """Count the rows in all tables under ``folder`` that contain ``column``."""
    files = (pq.ParquetFile(file) for file in folder.glob("*/rows/*.parquet"))
    return sum(
        file.metadata.num_rows for file in files if column in file.schema_arrow.names
    )


def create_random_data_dir(spark, folder):
    """Write 2,000 random ratings and 60 movies to ``folder`` and return its path."""
    add_parquet_file(
        folder,
        "ratings",
        collect_sorted(
            create_random_ratings_df(spark, n_users=100, n_items=60, per_user=20)
        ),
    )
    add_parquet_file(
        folder, "movies", [(n, "Title", f"Drama|Kind {n % 3}") for n in range(60)]
    )
    return str(folder)


def test_partial_sums_for_popular_item_are_not_staged(spark, tmp_path):
    items_expr = "explode(array(-1, id % 10, 100 + id)) AS item_id"
    entries = spark.range(400).selectExpr("id AS user_id", items_expr, "2D AS value")
    with (
        settings(spark, {ROWS_PER_TASK.key: "300"}),
        patch_staging_dir(spark, tmp_path),
    ):
        result = cooccurrence.reduce_pairs(entries, 5, cooccurrence.Tile.named_pairs)
    assert collect_sorted(result.split_pairs) == [
        (-1, n, 40, 160, 160, 160) for n in range(10)
    ]
    assert collect_sorted(result.reduced) == [
        (n, -1, 40, 160, 160, 160) for n in range(10)
    ]
    assert count_staged_rows(tmp_path, "sum_xy") == 20


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def create_hot_user_ratings_df(spark):
    hot_user_ratings = create_ratings_df(
        spark, [(-1, n % 25, 1 + n % 4) for n in range(300)]
    )
    return create_random_ratings_df(spark, n_users=30, n_items=20, per_user=5).union(
        hot_user_ratings
    )


def assert_ratings_not_shuffled_per_trial(spark, split_fn):
    ratings = create_random_ratings_df(spark, n_users=60, n_items=40, per_user=3)
    expected = Trials.of(split_fn(ratings)).scores([3]).toArrow()
    with settings(spark, {BROADCAST_LIMIT.key: "0"}):
        scores = Trials.of(split_fn(ratings)).scores([3])
        assert not any(
            {"trial", "user_id"} <= columns for columns in get_shuffle_columns(scores)
        )
        assert_tables_equal(scores, expected)


def test_folds_share_shuffles_without_broadcasts(spark):
    assert_ratings_not_shuffled_per_trial(spark, folds)


def test_repeated_holdouts_share_shuffles_without_broadcasts(spark):
    assert_ratings_not_shuffled_per_trial(
        spark, lambda df: repeated_holdouts(df, [1, 2])
    )


def test_nested_train_sets_share_shuffles_without_broadcasts(spark):
    assert_ratings_not_shuffled_per_trial(
        spark, lambda df: build_nested_train_sets(stratified_holdout(df), [25, 50, 100])
    )


def test_joint_fit_broadcast_count_does_not_grow_with_iterations(spark):
    ratings = create_random_ratings_df(spark, n_users=100, n_items=100, per_user=4)

    def count_broadcasts(iterations):
        with patch(
            "halfstar.operators.lookup.F.broadcast", side_effect=lambda df: df
        ) as broadcast_mock:
            fit_jointly(ratings, tolerance=0, max_iterations=iterations)
        return broadcast_mock.call_count

    with settings(spark, {BROADCAST_LIMIT.key: "10000"}):
        assert count_broadcasts(3) == count_broadcasts(1)


def test_joint_effects_are_unchanged_when_hot_user_exceeds_block_size(spark):
    expected = fit_jointly(create_hot_user_ratings_df(spark), max_iterations=2)
    with settings(spark, {ROWS_PER_TASK.key: "100"}):
        actual = fit_jointly(create_hot_user_ratings_df(spark), max_iterations=2)
    assert_tables_equal(actual.effects, expected.effects)


def test_state_partitions_are_capped_unless_explicitly_configured(spark, tmp_path):
    job = RequestOutcomes(spark, str(tmp_path))
    key = "spark.sql.shuffle.partitions"
    for shuffle_partitions, state_partitions, expected in (
        ("12", "0", "12"),
        ("600", "0", "64"),
        ("12", "90", "90"),
    ):
        with settings(
            spark, {key: shuffle_partitions, STATE_PARTITIONS.key: state_partitions}
        ):
            assert job._state_partitions() == {key: expected}


def test_previous_rank_lookup_does_not_shuffle_new_recommendations(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path), k=2)
    ratings = create_ratings_df(spark, [(1, 1, 5), (1, 2, 4), (1, 3, 1), (2, 4, 3)])
    releases.start(
        ratings, create_df(spark, "movies", [(n, "Title", "Drama") for n in range(5)])
    )
    feed = create_df(spark, "rating_feed", [(1, 2, 1, 5), (2, 3, 4, 3)])
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(
            TableStore, "commit", autospec=True, side_effect=TableStore.commit
        ) as commit_spy,
    ):
        recommendations = releases.advance(
            feed, create_df(spark, "movie_updates", [])
        ).lists
        assert get_shuffle_columns(commit_spy.call_args.args[1]["lists"]) == []
    actual = collect_sorted(
        recommendations.where("user_id > 1").select(
            "user_id", "place", "item_id", "old_place"
        )
    )
    assert actual == [(2, 1, 2, 2), (2, 2, 3, None), (3, 1, 1, None), (3, 2, 2, None)]


def test_large_movie_table_is_not_broadcast_per_micro_batch(spark, tmp_path):
    add_parquet_file(tmp_path, "rating_feed", [(n, n, n, 3) for n in range(50)])
    movies = create_df(spark, "movies", [(n, f"Title {n}", "Drama") for n in range(50)])
    with (
        settings(spark, {BROADCAST_LIMIT.key: "10000"}),
        patch.object(
            TableStore, "accumulate", autospec=True, side_effect=TableStore.accumulate
        ) as accumulate_spy,
    ):
        job = FeedIngest(spark, f"{tmp_path}/job", movies)
        job.catch_up(stream_table(spark, str(tmp_path), "rating_feed"))
    assert "SortMergeJoin" in get_physical_plan(
        accumulate_spy.call_args.args[1]["accepted"]
    )
    assert collect_sorted(job.read().select("event_id", "title")) == [
        (n, f"Title {n}") for n in range(50)
    ]
