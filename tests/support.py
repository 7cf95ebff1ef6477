"""Helpers for building small tables and comparing results."""

import io
import os
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from halfstar.session import BROADCAST_LIMIT, ROWS_PER_TASK
from halfstar.sources.filesystem import create_marker
from halfstar.sources.tables import SCHEMAS

# Force large-table code paths on small data: disable broadcasts and treat frequent keys as skewed.
LARGE_TABLE_CONF = {
    BROADCAST_LIMIT.key: "0",
    ROWS_PER_TASK.key: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.001``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from ``rows`` with the declared schema of ``table_name``."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_parquet_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Write ``rows`` to a new Parquet file in the table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(os.listdir(table_dir))}.parquet",
    )


def create_ratings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create ratings from ``(user_id, item_id, rating[, rated_at])`` rows, with IDs starting at 1."""
    rows_with_ids = [(rating_id, *row) for rating_id, row in enumerate(rows, start=1)]
    return create_df(spark, "ratings", rows_with_ids)


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the declared schema of ``table_name``."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(c, 7) for c in table.columns if pa.types.is_floating(c.type)
    ]
    sort_keys = pa.table(
        exact_columns + rounded_columns,
        names=[str(i) for i in range(table.num_columns)],
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def mounted(spark: SparkSession, folder: Path) -> Iterator[str]:
    """Yield a ViewFS URI for a local folder, resolvable only by Hadoop with this session's config."""
    mount_table = uuid.uuid4().hex
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": folder.as_uri()}
    ):
        yield f"viewfs://{mount_table}/data"


def create_zip_archive(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Create an in-memory zip archive from ``members``, preserving their order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def reference_archive_lines(archive_id: int, content: bytes | None) -> Iterator[tuple]:
    """Yield the lines of ``ratings.dat`` and ``movies.dat``, reading each in full without Spark."""
    for member in ("ratings.dat", "movies.dat"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            eocd_offset = content.rindex(b"PK\x05\x06")
            assert len(content) >= eocd_offset + 22 + int.from_bytes(
                content[eocd_offset + 20 : eocd_offset + 22], "little"
            )
            entry = next(
                e for e in archive.infolist() if e.filename.split("/")[-1] == member
            )
            lines = re.split("\r\n|\r|\n", archive.read(entry).decode(errors="replace"))
        except Exception:
            continue
        for line_no, line in enumerate(
            lines[:-1] if lines[-1] == "" else lines, start=1
        ):
            yield archive_id, member, line_no, line


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stopping_before_commit(to: str = "") -> Iterator[None]:
    """Inject a failure between the enclosed job's write and commit to a path containing ``to``."""

    def create_marker_or_fail(spark: SparkSession, location: str) -> None:
        if to in location:
            raise InterruptedError("stopped before the commit")
        create_marker(spark, location)

    with patch("halfstar.sources.store.create_marker", create_marker_or_fail):
        with pytest.raises(Exception, match="stopped before the commit"):
            yield
