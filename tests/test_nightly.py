"""Tests for releases under interruptions, reruns and arbitrary batching of updates."""

import pytest

from halfstar.jobs.nightly import ReleaseStore
from halfstar.plans.loading import MERGE_RATING_FEED_SQL
from halfstar.sources.tables import load_table


def collect_release_tables(release):
    tables = release.ratings, release.movies, release.model.parameters(), release.lists
    return [table.toArrow() for table in tables]


def test_advance_requires_initial_release(spark, odd_data, tmp_path):
    updates = (
        load_table(spark, odd_data, name) for name in ("rating_feed", "movie_updates")
    )
    with pytest.raises(FileNotFoundError):
        ReleaseStore(spark, str(tmp_path)).advance(*updates)
    assert not any(tmp_path.iterdir())
