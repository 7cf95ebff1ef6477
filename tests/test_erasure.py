"""Tests for erasing users from the stored tables and model."""

import pyarrow.parquet as pq
import pytest

from halfstar.jobs import erasure
from halfstar.operators.lookup import Lookup
from halfstar.sources.tables import load_table
from tests.odd_tables import HOT_USER
from tests.support import assert_tables_equal, stopping_before_commit

USERS_TO_ERASE = {HOT_USER, 100, 500, 10**12}


@pytest.fixture
def tables(spark, odd_data):
    return {name: load_table(spark, odd_data, name) for name in erasure.USER_TABLES}


@pytest.fixture
def user_ids(spark):
    return spark.createDataFrame(
        [(user,) for user in [*USERS_TO_ERASE, 100, None]], "user_id bigint"
    )


def read_user_ids_from_all_files(folder):
    arrow_tables = (pq.read_table(path) for path in folder.rglob("*.parquet"))
    return {
        user for table in arrow_tables for user in table.to_pydict().get("user_id", [])
    }


def test_interrupted_erasure_resumes_and_removes_all_user_data(
    spark, tables, user_ids, tmp_path
):
    folder = str(tmp_path)
    initial_generation = erasure.store_user_data(folder, tables)
    n_ratings = initial_generation.model().n_ratings
    with pytest.raises(erasure.ErasureValidationError, match="listed users are left"):
        erasure._validate_erasure(
            initial_generation, Lookup.build(user_ids, "user_id"), {}
        )
    with stopping_before_commit(to="/model/"):
        erasure.erase_users(folder, user_ids)
    assert erasure.get_current_generation(spark, folder).model().n_ratings == n_ratings
    assert read_user_ids_from_all_files(tmp_path) & USERS_TO_ERASE == {
        HOT_USER,
        100,
        500,
    }

    result = erasure.erase_users(folder, user_ids)
    assert (
        result.is_complete
        and not read_user_ids_from_all_files(tmp_path) & USERS_TO_ERASE
    )
    retained_filter = f"(user_id IN {tuple(USERS_TO_ERASE)}) IS NOT TRUE"
    counts = {
        row.kind: row.n_erased
        for row in result.current.report().where("id IS NULL").collect()
    }
    for name, df in tables.items():
        assert_tables_equal(result.current.table(name), df.where(retained_filter))
        assert counts[name] == df.where(f"NOT ({retained_filter})").count() > 0

    files = set(tmp_path.rglob("*"))
    assert erasure.erase_users(folder, user_ids).is_complete
    assert set(tmp_path.rglob("*")) == files


def test_previous_run_output_is_reported_but_not_deleted(
    tables, user_ids, tmp_path, monkeypatch
):
    initial_generation = erasure.store_user_data(str(tmp_path), tables)
    monkeypatch.setattr(erasure, "_CREATED", {})
    result = erasure.erase_users(str(tmp_path), user_ids)
    assert not result.is_complete and result.left_to_delete == [
        f"file:{initial_generation.location}"
    ]
    assert (
        initial_generation.table("ratings").count()
        > result.current.table("ratings").count()
    )
