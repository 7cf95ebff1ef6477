"""Read text members from zip archives.

Zip members are not splittable, so the Python step only handles sequential decompression. It emits
small text blocks that are staged as Parquet. Lines are then split, reassembled and parsed in
parallel in the JVM, even for a single very large archive.

Large archives are never fully loaded into memory. The central directory is fetched first, then
the byte range of each requested member is streamed through its own task.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.folders import (
    FILE_VERSION_COLUMNS,
    InputFolder,
    build_file_pushdown_filter,
)
from halfstar.sources.ranges import ByteRanges
from halfstar.sources.scratch import checkpoint, checkpoint_with_metrics, stage
from halfstar.sources.zip_members import (
    TAIL_BYTES,
    ZipArchive,
    Chunk,
    ChunkedFile,
    MissingBytesError,
)

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

# Spark rows are limited to 2 GiB. Leave headroom for the sequence numbers of a line's fragments.
MAX_LINE_BYTES = 2**31 - 2**23

_IS_ZIP = "endswith(lower(file), '.zip')"

# Target archive bytes to decompress per task. A larger member still goes to a single task.
_BYTES_PER_TASK = 32 * 1024 * 1024

# Blocks are sent to the JVM in batches, and staged in small row groups.
_BLOCKS_PER_BATCH = 256
_ROW_GROUP_BYTES = 2 * 1024 * 1024

# ``reading`` is a surrogate key per (archive, member), unique even if archives share IDs or names.
_BLOCK_SCHEMA = pa.schema(
    {
        "reading": pa.int64(),
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "member": pa.string(),
        "first_line_no": pa.int64(),
        "piece_no": pa.int64(),
        "text": pa.string(),
        "problem": pa.string(),
        "retracts": pa.bool_(),
    }
)
_RANGE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)

# Files named "<number>.zip" use that number as their ID. Others use a hash of the file name.
_ARCHIVE_ID_EXPR = r"""coalesce(
    try_cast(regexp_extract(file, r'\A(0|-?[1-9][0-9]*)\.zip\z', 1) AS BIGINT), xxhash64(file))"""


@dataclass(frozen=True)
class UnpackedArchives:
    """Text extracted from the requested members, along with any read errors.

    ``blocks`` holds complete lines. ``long_lines`` holds any lines reassembled from fragments.
    """

    blocks: DataFrame
    long_lines: DataFrame | None
    problems: DataFrame

    def lines(self, member: str | None = None) -> DataFrame:
        """Return ``(archive_id, member, line_no, line)``, optionally filtered by member name."""
        lines = self.blocks.selectExpr(
            "archive_id",
            "member",
            "first_line_no",
            r"posexplode(split(text, '\n')) AS (pos, line)",
        ).selectExpr("archive_id", "member", "first_line_no + pos AS line_no", "line")
        if self.long_lines is not None:
            lines = lines.unionByName(self.long_lines)
        return lines if member is None else lines.where(F.col("member") == member)


@dataclass(frozen=True)
class UnpackedFolder(UnpackedArchives):
    """A folder's unpacked archives, plus a ``(file, reason)`` row for each skipped file.

    ``archives`` lists ``(archive_id, file, size, modified)`` for every zip, including known ones.
    """

    archives: DataFrame
    skipped_files: DataFrame


def unpack_archives(
    archives: DataFrame, members: Sequence[str] = (RATINGS_MEMBER, MOVIES_MEMBER)
) -> UnpackedArchives:
    """Extract the named members from ``(archive_id, file_name, content)`` rows.

    The first member matching each name is used, in any folder. Lines end at LF, CRLF or CR, and
    invalid UTF-8 is replaced with U+FFFD. A member that cannot be read in full yields no lines and
    one ``(archive_id, file_name, member, reason)`` row in ``problems``, with reason
    'empty_archive', 'unreadable_archive', 'missing_member' or 'damaged_member'. A line too large
    for a Spark row is reported there as 'oversized_line' and still counts toward line numbering.
    """
    return _assemble_blocks(_decompress_loaded_archives(archives, members))


def unpack_folder(
    spark: SparkSession,
    folder: str,
    members: Sequence[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
    max_loaded_bytes: int = 64 * 1024 * 1024,
    known: DataFrame | None = None,
) -> UnpackedFolder:
    """Unpack the ``*.zip`` files in a folder and its subfolders, as in ``unpack_archives``.

    Executors read the archives through the session's file systems: in full up to
    ``max_loaded_bytes``, and by byte range above that. Both produce the same lines and problems.

    For incremental loads, pass the ``archives`` of a previous call as ``known``. Archives with an
    unchanged name, size and modification time are skipped. When there are few new archives, known
    ones are rarely even opened, even if a new upload retains an old modification time.
    """
    source = InputFolder(spark, folder)
    files = source.files()
    zips = new_zips = files.where(_IS_ZIP)
    if known is not None:
        new_zips = checkpoint(zips.join(known, FILE_VERSION_COLUMNS, "left_anti"))
    size_filters = f"size <= {int(max_loaded_bytes)}", f"size > {int(max_loaded_bytes)}"
    small_bytes, large_bytes, n_empty, min_modified = new_zips.selectExpr(
        *(
            f"coalesce(sum(size) FILTER (WHERE {size_filter}), 0)"
            for size_filter in size_filters
        ),
        "count_if(size = 0)",
        "min(modified) FILTER (WHERE size > 0)",
    ).first()
    # Unlike a join, filters on name, size or modification time are pushed down to the file listing.
    is_recent = (
        "false" if min_modified is None else f"{_IS_ZIP} AND modified >= {min_modified}"
    )
    is_candidate = (
        is_recent
        if known is None
        else f"{is_recent} AND {build_file_pushdown_filter(new_zips, 'file')}"
    )
    is_small, is_large = (
        f"{is_candidate} AND {size_filter}" for size_filter in size_filters
    )

    def estimate_task_count(n_bytes: int) -> int:
        return max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)

    def add_archive_identifiers(df: DataFrame) -> DataFrame:
        return df.select(
            "*", *aliased_columns(archive_id=_ARCHIVE_ID_EXPR, file_name="file")
        )

    small_zips = (
        source.read("binaryFile", "content")
        .where(is_small)
        .coalesce(estimate_task_count(small_bytes))
    )
    if known is not None:
        known_lookup = Lookup.measure(known.where(is_small), *FILE_VERSION_COLUMNS)
        small_zips = attach(small_zips, known_lookup, how="left_anti")
    if n_empty:
        small_zips = small_zips.unionByName(
            new_zips.where("size = 0"), allowMissingColumns=True
        )
    blocks = _decompress_loaded_archives(add_archive_identifiers(small_zips), members)
    if large_bytes:
        range_reader = ByteRanges.of(source, new_zips, is_large)
        large_zips = add_archive_identifiers(new_zips.where(is_large))
        blocks = blocks.union(
            _decompress_ranges(
                range_reader, large_zips, members, estimate_task_count(large_bytes)
            )
        )

    unpacked = _assemble_blocks(blocks)
    non_zip_files = files.where(f"NOT {_IS_ZIP}").selectExpr(
        "file", "'not_a_zip' AS reason"
    )
    skipped = non_zip_files.union(source.skipped())
    archives = add_archive_identifiers(zips).select("archive_id", *FILE_VERSION_COLUMNS)
    return UnpackedFolder(
        unpacked.blocks, unpacked.long_lines, unpacked.problems, archives, skipped
    )


def _decompress_loaded_archives(
    archives: DataFrame, members: Sequence[str]
) -> DataFrame:
    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, ZipArchive]]:
        for row in _iter_rows(batches):
            data = row.pop("content") or b""
            archive = ZipArchive(ChunkedFile(len(data), [Chunk(0, data)]))
            yield from ((row | {"member": member}, archive) for member in members)

    return archives.select("archive_id", "file_name", "content").mapInArrow(
        lambda batches: _to_block_batches(iter_members(batches)),
        from_arrow_schema(_BLOCK_SCHEMA),
    )


def _decompress_ranges(
    range_reader: ByteRanges, archives: DataFrame, members: Sequence[str], n_tasks: int
) -> DataFrame:
    """Decompress each member from ordered rows: central directory, metadata, then member data."""

    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, ZipArchive]]:
        for _, rows in groupby(
            _iter_rows(batches), lambda row: (row["path"], row["member"])
        ):
            directory_chunks = []
            while (row := next(rows))["data"] is not None:
                directory_chunks.append(_row_to_chunk(row))
            yield row, ZipArchive(
                ChunkedFile(row["size"], directory_chunks, map(_row_to_chunk, rows))
            )

    directory_ranges, member_ranges = _locate_byte_ranges(
        range_reader, archives, members
    )
    member_col = F.explode(F.lit(list(members))).alias("member")
    range_requests = directory_ranges.select(
        "*", member_col, F.lit(0).alias("turn")
    ).unionByName(member_ranges.withColumn("turn", F.lit(2)))
    metadata_rows = archives.select("*", member_col, F.lit(1).alias("turn"))
    return (
        range_reader.fetch(range_requests)
        .unionByName(metadata_rows, allowMissingColumns=True)
        .repartition(n_tasks, "path", "member")
        .sortWithinPartitions("path", "member", "turn", "offset")
        .mapInArrow(
            lambda batches: _to_block_batches(iter_members(batches)),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
    )


def _locate_byte_ranges(
    range_reader: ByteRanges, archives: DataFrame, members: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the byte ranges of the archives' central directories and of the requested members.

    Most central directories fit in the file tail. For a larger one, the task reports the missing
    range, which is fetched in an additional pass. At most two such passes are needed.
    """

    def read_central_directory(chunks: pa.Table) -> pa.Table:
        rows = chunks.to_pylist()
        try:
            archive = ZipArchive(ChunkedFile(rows[0]["size"], map(_row_to_chunk, rows)))
            entries = [
                (member, *span) for member in members for span in archive.ranges(member)
            ]
        except MissingBytesError as exc:
            entries = [(None, *exc.args)]
        records = [
            dict(zip(_RANGE_SCHEMA.names, (rows[0]["path"], *entry)))
            for entry in entries
        ]
        return pa.Table.from_pylist(records, _RANGE_SCHEMA)

    file_sizes = archives.select("path", "size")
    directory_ranges = file_sizes.select(
        "path", *aliased_columns(start=f"size - {TAIL_BYTES}", stop="size")
    )
    while True:
        by_archive = range_reader.fetch(
            directory_ranges.join(file_sizes, "path")
        ).groupBy("path")
        located_ranges, missing_range_metrics = checkpoint_with_metrics(
            by_archive.applyInArrow(
                read_central_directory, from_arrow_schema(_RANGE_SCHEMA)
            ),
            n="count_if(member IS NULL)",
        )
        if not missing_range_metrics["n"]:
            return directory_ranges, located_ranges
        directory_ranges = directory_ranges.union(
            located_ranges.where("member IS NULL").drop("member")
        )


def _assemble_blocks(raw_blocks: DataFrame) -> UnpackedArchives:
    """Stage the blocks, drop those of damaged members, and reassemble fragmented long lines."""
    observation = Observation()
    metric_cols = aliased_columns(
        n_retracted="count_if(retracts)", n_pieces="count(piece_no)"
    )
    blocks_with_size = raw_blocks.observe(observation, *metric_cols).select(
        "*", *aliased_columns(n_bytes="octet_length(text)")
    )
    staged = stage(blocks_with_size, _ROW_GROUP_BYTES)
    source_cols = "archive_id", "file_name", "member"
    problems = staged.where("problem IS NOT NULL").selectExpr(
        *source_cols, "problem AS reason"
    )

    blocks = staged.where("problem IS NULL")
    if observation.get["n_retracted"]:
        damaged_members = Lookup.build(
            staged.where("retracts").select("reading"), "reading"
        )
        blocks = attach(blocks, damaged_members, how="left_anti")
    if not observation.get["n_pieces"]:
        return UnpackedArchives(blocks, None, problems)

    line_keys = "reading", "first_line_no"
    fragments = blocks.where("piece_no IS NOT NULL")
    line_sizes = fragments.groupBy(*line_keys, *source_cols).agg(
        *aliased_columns(n_bytes="sum(n_bytes)")
    )
    oversized = Lookup.build(
        line_sizes.where(f"n_bytes > {MAX_LINE_BYTES}"), *line_keys
    )
    long_lines = (
        attach(fragments, oversized.select(), how="left_anti")
        .repartition(*line_keys)
        .groupBy(*line_keys, "archive_id", "member")
        .agg(
            *aliased_columns(
                line="array_join(sort_array(collect_list(struct(piece_no, text))).text, '')"
            )
        )
        .selectExpr("archive_id", "member", "first_line_no AS line_no", "line")
    )
    problems = problems.union(
        oversized.rows.selectExpr(*source_cols, "'oversized_line'")
    )
    return UnpackedArchives(blocks.where("piece_no IS NULL"), long_lines, problems)


def _to_block_batches(
    archive_members: Iterable[tuple[dict, ZipArchive]],
) -> Iterator[pa.RecordBatch]:
    indexed_members = enumerate(
        archive_members, start=TaskContext.get().partitionId() << 33
    )
    blocks = (
        metadata | block._asdict() | {"reading": member_id}
        for member_id, (metadata, archive) in indexed_members
        for block in archive.blocks(metadata["member"])
    )
    for batch in batched(blocks, _BLOCKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch, _BLOCK_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert Arrow rows to dicts one at a time to limit memory use, since rows are large."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _row_to_chunk(row: dict) -> Chunk:
    return Chunk(row["offset"], row["data"])
