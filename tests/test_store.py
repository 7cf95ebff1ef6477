"""Test atomic commits, upserts and compaction in the table store."""

import pytest

from halfstar.sources.store import KeyedTable, TableStore
from tests.support import create_df, stopping_before_commit, collect_sorted


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_read_fails_before_first_commit(spark, store):
    with stopping_before_commit():
        store.commit({"rows": spark.range(2)})
    with pytest.raises(FileNotFoundError):
        store.read("rows")


def test_commit_overwrites_or_appends(spark, store):
    store.commit({"rows": spark.range(5)})
    first_snapshot = store.read("rows")
    store.commit({"rows": spark.range(10, 11)})
    store.commit({"rows": spark.range(20, 21)}, append=True)
    assert collect_sorted(TableStore(spark, store.folder).read("rows")) == [
        (10,),
        (20,),
    ]
    assert first_snapshot.count() == 5


def test_interrupted_or_rejected_commit_leaves_tables_unchanged(spark, store):
    def fail_validation(**tables):
        raise ValueError(f"refused {tables['a'].count()} rows")

    store.commit({"a": spark.range(1), "b": spark.range(1)})
    with stopping_before_commit():
        store.commit({"a": spark.range(2), "b": spark.range(2)})
    with pytest.raises(ValueError, match="refused 3 rows"):
        store.commit({"a": spark.range(3), "b": spark.range(3)}, verify=fail_validation)
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)


def test_commit_skips_duplicate_version_and_rejects_version_gap(spark, store):
    for version in (0, 1, 1):
        store.commit({"rows": spark.range(1)}, append=True, version=version)
    assert store.read("rows").count() == 2
    with pytest.raises(ValueError, match="lacks version 2"):
        store.commit({"rows": spark.range(1)}, append=True, version=3)


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["item_id"], fan_in=3)
    expected = {}
    for step, items in enumerate([[1, 2], [2, 3], [3], [], [1, 4], [4]]):
        updates = {item: (item, f"title {step}", None) for item in items}
        table.upsert(create_df(spark, "movies", updates.values()))
        expected |= updates
        assert collect_sorted(table.read()) == sorted(expected.values())
        assert len(table.store.commits()) <= 3


def test_appended_commits_are_compacted_without_data_loss(spark, store):
    for version in range(7):
        tables = {"rows": spark.range(version, version + 1)}
        if version == 5:
            with stopping_before_commit():
                store.accumulate(tables, version, fan_in=2)
        for _ in range(2):
            store.accumulate(tables, version, fan_in=2)
    reopened = TableStore(spark, store.folder)
    assert [(c.first, c.version) for c in reopened.commits()] == [
        (0, 3),
        (4, 5),
        (6, 6),
    ]
    assert collect_sorted(reopened.read("rows")) == [(version,) for version in range(7)]
