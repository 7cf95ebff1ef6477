"""Test table loading, line parsing and staging of intermediate results."""

import re
from datetime import datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.sources.filesystem import glob_paths
from halfstar.sources.lines import parse_movie_lines, parse_rating_lines
from halfstar.sources.scratch import releasing_staged_tables, shared_folder, stage
from halfstar.sources.tables import SchemaError, load_table
from tests.support import create_arrow_table, create_df, collect_sorted

NULL_ROW = (None, None, None, None)


def parse_and_collect(spark, parser, lines):
    return [
        row[2:]
        for row in collect_sorted(
            parser(create_df(spark, "rating_lines", enumerate(lines)))
        )
    ]


def test_load_table_rejects_unknown_table(spark, odd_data):
    with pytest.raises(SchemaError, match="Unknown table 'votes'"):
        load_table(spark, odd_data, "votes")


def test_load_table_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"item_id": ["1"], "title": ["x"]}), tmp_path / "movies.parquet"
    )
    with pytest.raises(
        SchemaError, match="item_id is string, expected bigint.*genres is missing"
    ):
        load_table(spark, str(tmp_path), "movies")


def test_load_table_drops_columns_not_in_schema(spark, tmp_path):
    movies = create_arrow_table("movies", [(1, "x", "y")]).add_column(
        0, "studio", [["z"]]
    )
    pq.write_table(movies, tmp_path / "movies.parquet")
    assert collect_sorted(load_table(spark, str(tmp_path), "movies")) == [(1, "x", "y")]


def test_parses_rating_lines(spark):
    # Synthetic test data with deliberately malformed lines.
    cases = {
        "17::731::4.5::1500000000": (17, 731, 4.5, datetime(2017, 7, 14, 2, 40)),
        " 007 :: 1 :: 45.00 :: 0 ": (7, 1, 45.0, datetime(1970, 1, 1)),
        "1::2::3::1615689000": (1, 2, 3.0, datetime(2021, 3, 14, 2, 30)),
        "-1::７::3,5::1500000000000": NULL_ROW,
        "1:::2::NaN::5\n": (1, None, None, None),
        f"{'9' * 18}::{'9' * 19}::.5::": (10**18 - 1, None, None, None),
        "1::2::3": NULL_ROW,
        "1::2::3::4::": NULL_ROW,
        "": NULL_ROW,
        None: NULL_ROW,
    }
    assert parse_and_collect(spark, parse_rating_lines, cases) == list(cases.values())


def test_parses_movie_lines(spark):
    # Synthetic test data with deliberately malformed lines.
    cases = {
        '1::"Q" A, The (1999)::Drama': (1, '"Q" A, The (1999)', "Drama"),
        "2::x::y::z": (2, "x", "y::z"),
        "3::short": (3, "short", ""),
        " 04 ::x:::y": (4, "x", ":y"),
        "abc:: t\\\t::g ": (None, " t\\\t", "g "),
        None: (None, "", ""),
    }
    assert parse_and_collect(spark, parse_movie_lines, cases) == list(cases.values())


FIELD_STRATEGY = st.text("0123456789", max_size=12) | st.text(
    "019 .:-e\n７", max_size=4
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=3, max_size=5).map("::".join), min_size=20
    )
)
def test_rating_parser_matches_python_reference(spark, lines):
    field_parsers = [
        ("[0-9]{1,18}", int),
        ("[0-9]{1,18}", int),
        (r"[0-9]+(\.[0-9]+)?", float),
        (
            "[0-9]{1,10}",
            lambda text: datetime(1970, 1, 1) + timedelta(seconds=int(text)),
        ),
    ]

    def parse_line(line):
        fields = [field.strip(" ") for field in line.split("::")]
        if len(fields) != 4:
            return NULL_ROW
        return tuple(
            convert(field) if re.fullmatch(pattern, field) else None
            for field, (pattern, convert) in zip(fields, field_parsers)
        )

    assert parse_and_collect(spark, parse_rating_lines, lines) == [
        parse_line(line) for line in lines
    ]


def test_cleanup_deletes_only_tables_staged_in_scope(spark):
    staged_before = stage(spark.range(1))
    with releasing_staged_tables():
        scoped_files = stage(spark.range(2)).inputFiles()
    staged_after = stage(spark.range(3))
    assert scoped_files and not any(glob_paths(spark, file) for file in scoped_files)
    assert (staged_before.count(), staged_after.count()) == (1, 3)


def test_staged_tables_are_written_to_shared_directory(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_warns_on_cluster_when_directory_may_not_be_shared(spark, monkeypatch):
    shared_folder(spark)
    monkeypatch.setattr("halfstar.sources.scratch.is_local", lambda session: False)
    with pytest.warns(UserWarning, match="every machine must mount"):
        shared_folder(spark)
