"""Load tables from a data folder, where each is a Parquet file or folder named ``<name>.parquet``.

A folder written by an import is a ``TableStore`` instead, with the tables in its latest commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.filesystem import glob_paths
from halfstar.sources.store import TableStore

_RATING_COLUMNS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "rated_at": "timestamp_ntz",
}
_MOVIE_COLUMNS = {"item_id": "bigint", "title": "string", "genres": "string"}

SCHEMAS = {
    "ratings": {"rating_id": "bigint", **_RATING_COLUMNS},
    "movies": _MOVIE_COLUMNS,
    "rating_feed": {
        "event_id": "bigint",
        **_RATING_COLUMNS,
        "arrived_at": "timestamp_ntz",
    },
    "score_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "item_id": "bigint",
        "requested_at": "timestamp_ntz",
    },
    "movie_updates": {
        "update_id": "bigint",
        **_MOVIE_COLUMNS,
        "updated_at": "timestamp_ntz",
    },
    "rating_lines": {"line_id": "bigint", "line": "string"},
    "movie_lines": {"line_id": "bigint", "line": "string"},
    "archives": {"archive_id": "bigint", "file_name": "string", "content": "binary"},
}

# Limit micro-batch size so that an interruption loses little work when processing a backlog.
_BATCH_BYTES_PER_CORE = 32 * 1024 * 1024

_IDS_PER_RUN = 1024


class SchemaError(ValueError):
    """Raised when a table is unknown or its files do not match the declared schema."""


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table's declared columns, validating their presence and data types."""
    expected_schema = _get_declared_schema(name)
    path = f"{data_dir}/{name}.parquet"
    store = TableStore(spark, data_dir)
    is_imported = not glob_paths(spark, path) and store.has(name)
    df = store.read(name) if is_imported else spark.read.parquet(path)
    actual_schema = dict(df.dtypes)
    mismatches = [
        f"column {column} is {actual_schema.get(column, 'missing')}, expected {data_type}"
        for column, data_type in expected_schema.items()
        if actual_schema.get(column) != data_type
    ]
    if mismatches:
        raise SchemaError(f"Table {name} at {path}: {'; '.join(mismatches)}")
    return df.select(*expected_schema)


def compute_files_fingerprint(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a freshly loaded table's files."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes_df = df.select(
        F.xxhash64(*metadata_columns).alias("identity")
    ).distinct()
    return file_hashes_df.selectExpr("hex(coalesce(bit_xor(identity), 0))").first()[0]


def repartition_if_small(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a freshly loaded table if it has at most half as many partitions as cores.

    Consecutive IDs stay together because they tend to belong to the same user.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > n_cores:
        return df
    return df.repartition(F.expr(f"{id_column} DIV {_IDS_PER_RUN}"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing files, followed by new files as they arrive."""
    schema = ", ".join(
        f"{column} {data_type}"
        for column, data_type in _get_declared_schema(name).items()
    )
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # File streams require a folder or glob. The braces make a glob that matches a file or folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def _get_declared_schema(name: str) -> dict[str, str]:
    if name not in SCHEMAS:
        raise SchemaError(
            f"Unknown table {name!r}; the tables are {', '.join(SCHEMAS)}"
        )
    return SCHEMAS[name]
