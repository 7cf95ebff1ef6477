"""Test that streaming results match batch results regardless of arrival order or restarts."""

import re
from datetime import datetime, timedelta
from itertools import count
from unittest.mock import patch

import pytest

from halfstar.operators.lookup import Lookup, ReusableLookup
from halfstar.plans.catalog import QUERIES, get_sql_definition
from halfstar.sources.filesystem import create_marker
from halfstar.sources.store import TableStore
from halfstar.sources.tables import load_table, stream_table
from halfstar.streaming.ingest import FeedIngest
from halfstar.streaming.monitors import TrendingItems
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    stopping_before_commit,
    collect_sorted,
)

TABLES = make_edge_case_tables()

SELF_COMMITTING_STREAMS = [
    "stream_ingest_feed",
    "stream_item_effects",
    "stream_user_effects",
    "stream_daily_rmse",
    "stream_trending_items",
]


@pytest.fixture
def data_dir(tmp_path):
    for name in ("ratings", "movies"):
        add_parquet_file(tmp_path / "data", name, TABLES[name])
    return f"{tmp_path}/data"


def commit_then_stop(spark, location):
    create_marker(spark, location)
    raise InterruptedError("stopped after the commit")


@pytest.mark.parametrize("name", SELF_COMMITTING_STREAMS)
def test_recovers_from_failures_before_and_after_commit(
    spark, data_dir, tmp_path, name
):
    def run_stream():
        return QUERIES[name](spark, data_dir, folder=f"{tmp_path}/out")

    add_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"][0::3])
    assert_tables_equal(run_stream(), run_sql(data_dir, get_sql_definition(name)))

    add_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"][1::3])
    with stopping_before_commit():
        run_stream()
    with patch("halfstar.sources.store.create_marker", commit_then_stop):
        with pytest.raises(Exception, match="stopped after the commit"):
            run_stream()

    add_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"][2::3])
    assert_tables_equal(run_stream(), run_sql(data_dir, get_sql_definition(name)))


def test_stream_join_handles_late_data_on_either_side(spark, data_dir, tmp_path):
    for batch in range(3):
        add_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"][batch::3])
        add_parquet_file(
            data_dir, "score_requests", TABLES["score_requests"][2 - batch :: 3]
        )
        matches = QUERIES["stream_request_outcomes"](
            spark, data_dir, folder=f"{tmp_path}/out"
        )
        assert_tables_equal(
            matches, run_sql(data_dir, get_sql_definition("stream_request_outcomes"))
        )


def test_existing_hot_keys_keep_salts_and_new_hot_keys_are_salted(
    spark, as_if_huge, data_dir, tmp_path
):
    # A time bucket starts on this date. Each batch maps user IDs to hour offsets from it.
    start, ids = datetime(2024, 1, 4), count()
    batches = [
        {1: range(120), 2: range(5)},
        {2: range(5, 125)},
        {1: [130], 2: range(200, 700, 9)},
    ]
    for hours_by_user in batches:
        rows = [
            (next(ids), user, 1, start + timedelta(hours=hour))
            for user, hours in hours_by_user.items()
            for hour in hours
        ]
        add_parquet_file(data_dir, "score_requests", rows)
        add_parquet_file(
            data_dir, "rating_feed", [(*row[:3], 4, row[3], row[3]) for row in rows]
        )
        matches = QUERIES["stream_request_outcomes"](
            spark, data_dir, folder=f"{tmp_path}/out"
        )

    existing_hot_key, new_hot_key = collect_sorted(
        TableStore(spark, f"{tmp_path}/out/hot_pairs").read("rows")
    )
    assert existing_hot_key[2] < 0 and existing_hot_key[3:] == (3, 3)
    assert new_hot_key == (2, 1, (start - datetime(1970, 1, 1)).days // 7 + 2, 3, 3)
    assert_tables_equal(
        matches, run_sql(data_dir, get_sql_definition("stream_request_outcomes"))
    )


def test_micro_batch_does_not_shuffle_cached_lookup_table(spark, as_if_huge, data_dir):
    movies = load_table(spark, data_dir, "movies")
    with ReusableLookup(Lookup.measure(movies, "item_id")) as cached_lookup:
        matches = cached_lookup.matches(
            spark.range(30).selectExpr("id % 10 AS item_id")
        )
        join_plan, _, _ = get_physical_plan(matches).partition("InMemoryTableScan")
        assert not re.search(r"^[ +-]*(Exchange|Sort) ", join_plan, re.MULTILINE)
        assert_tables_equal(matches, movies.where("item_id BETWEEN 0 AND 9"))


def test_rejected_events_are_quarantined_once(spark, data_dir, tmp_path):
    for _ in range(2):
        add_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"])
        job = FeedIngest(
            spark, f"{tmp_path}/out", load_table(spark, data_dir, "movies")
        )
        job.catch_up(stream_table(spark, data_dir, "rating_feed"))
    rejected = job.rejected().collect()
    assert {row.reason for row in rejected} == {
        "no_user",
        "no_item",
        "no_rating",
        "off_scale",
    }
    assert sorted(row.event_id for row in job.read().collect() + rejected) == list(
        range(300)
    )


def test_running_stream_processes_new_files_without_changing_spark_conf(
    spark, data_dir, tmp_path
):
    add_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"][:200])
    job = TrendingItems(spark, f"{tmp_path}/out")
    original_conf = spark.conf.getAll
    query = job.start(stream_table(spark, data_dir, "rating_feed"), every="0 seconds")
    try:
        assert spark.conf.getAll == original_conf
        query.processAllAvailable()
        add_parquet_file(data_dir, "rating_feed", TABLES["rating_feed"][200:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        job.read(), run_sql(data_dir, get_sql_definition("stream_trending_items"))
    )
