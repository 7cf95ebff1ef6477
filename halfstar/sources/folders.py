"""Read upload folders so that every file is either read or reported as skipped.

Spark's readers silently ignore names that start with ``_`` or ``.``. This module aliases those
files in a Hadoop ViewFS mount table, so the same readers can open them on executors with the
session's file systems and credentials. The driver only lists files and never opens them.
"""

import re
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.sql import is_in, aliased_columns
from halfstar.sources import filesystem
from halfstar.sources.filesystem import PathEntry
from halfstar.sources.scratch import checkpoint, checkpoint_with_metrics

# Columns used to detect whether a file has changed since an earlier listing.
FILE_VERSION_COLUMNS = ["file", "size", "modified"]

_HIDDEN_PATH_PATTERN = r"(^|/)[_.]"
_IN_PROGRESS_SUFFIX = "._COPYING_"

# Marker and checksum files that Hadoop and Spark write alongside their data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_COMMITTED|_(started|committed)_\w+|\..+\.crc"
)

# Hex-encoded magic bytes by file format.
_FILE_SIGNATURES = {
    "zip": "504B0304|504B0506|504B0708",
    "gzip": "1F8B",
    "bzip2": "425A68",
    "zstd": "28B52FFD",
    "parquet": "50415231",
    "utf8_with_mark": "EFBBBF",
    "utf16": "FFFE|FEFF",
    "markup": "3C",
}
_SIGNATURE_BYTES = 4

# Hex-encoded output of gzip, bzip2, zlib and Hadoop's block codecs for empty input. Only gzip's
# varies in length, because its header can include a file name.
_EMPTY_COMPRESSED_PATTERN = (
    "^(1F8B.*0{16}|425A683.1772453850900{8}|78..030000000001|0{8})$"
)
_MAX_EMPTY_COMPRESSED_BYTES = 1024

_NAME_BUCKETS = 65_536


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in an upload folder with its size and the format detected from magic bytes.

    Run this before a long ingestion to catch error pages saved as zips, UTF-16 exports and archives
    with no extension. ``format`` is 'empty', 'plain' or a known signature, detected after any
    decompression implied by the extension, or 'unreadable' if the first bytes cannot be read.
    Files that no job would read have no size or format, and ``skipped`` gives the reason.
    """
    input_folder = InputFolder(spark, folder)
    skipped_df = input_folder.skipped().withColumnRenamed("reason", "skipped")
    return input_folder.formats().unionByName(skipped_df, allowMissingColumns=True)


def build_file_pushdown_filter(files_df: DataFrame, column: str) -> str:
    """Build a SQL predicate on ``column`` ('path' or 'file') that matches at least the given files.

    Unlike a join, the predicate is pushed down to Spark's file listing, so pruned files are never
    opened. Matching on hash buckets bounds its size for any number of files, but admits false
    positives (about 1 in 66 other files, given 1,000 files) that the caller must still handle.
    """
    bucket_expr = f"pmod(xxhash64({column}), {_NAME_BUCKETS})"
    return is_in(
        bucket_expr,
        (bucket for (bucket,) in files_df.selectExpr(bucket_expr).distinct().collect()),
    )


class InputFolder:
    """A recursive reader for the files under a folder or under the matches of a glob pattern.

    In the returned DataFrames, ``path`` is the location Spark reads and ``modified`` is in epoch
    milliseconds. ``file`` is relative to the folder, or to the last folder before any wildcard.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = filesystem.qualify_path(spark, location)
        self._root = re.split(r"/[^/]*[*?\[{]", self._location)[0].rstrip("/")
        self._depth = self._root.count("/") + 1
        self._pattern = self._location.rstrip("/").split("/")[self._depth :]
        self._mount_table = f"halfstar-{uuid.uuid4().hex}"
        self._mounts: dict[str, str] = {}
        self._aliases: list[str] = []
        self._skipped: list[dict[str, str]] = []
        # Spark does read some hidden paths: folders matched by a wildcard, and names like _day=1.
        self._scans_hidden = bool(self._pattern)
        self._listed: dict[tuple, list[DataFrame]] = {}
        for entry in self._unusual_entries():
            self._account_for(entry)

    def read(self, file_format: str, *columns: str, **options: str) -> DataFrame:
        """Read the files as ``file_format`` and return ``(path, file, size, modified, *columns)``."""
        metadata_columns = aliased_columns(
            path=_decode_uri_expr("_metadata.file_path"),
            size="_metadata.file_size",
            modified="unix_millis(_metadata.file_modification_time)",
        )
        scans = self._scans(file_format, **options)
        return self._named(
            [scan.select(*metadata_columns, *map(F.expr, columns)) for scan in scans]
        )

    def files(self) -> DataFrame:
        """Return checkpointed ``(path, file, size, modified)`` per file read, plus empty files."""
        files_df, metrics = checkpoint_with_metrics(
            self.read("binaryFile").hint("rebalance"), n="count(*)"
        )
        scans = self._scans("binaryFile")
        if metrics["n"] == sum(map(filesystem.count_input_files, scans)):
            return files_df
        # Spark lists zero-length files but returns no rows for them.
        metadata_columns = aliased_columns(
            path=_decode_uri_expr("replace(uri, ':///', ':/')"),
            size="0L",
            modified="0L",
        )
        listed_df = self._named(
            [
                filesystem.list_input_files(scan).select(*metadata_columns)
                for scan in scans
            ]
        )
        return files_df.union(listed_df.join(files_df, "path", "left_anti"))

    def formats(self) -> DataFrame:
        """Return ``(file, size, format)`` for all ``files``. See ``inventory`` for the formats."""
        headers_df = self.openings(_SIGNATURE_BYTES, ignore_corrupt=True)
        probed_df = checkpoint(self.files().join(headers_df, "path", "left"))
        no_header_filter = build_file_pushdown_filter(
            probed_df.where("size > 0 AND opening IS NULL"), "path"
        )
        empty_check_df = (
            self.read("binaryFile", "content")
            .where(f"size <= {_MAX_EMPTY_COMPRESSED_BYTES} AND {no_header_filter}")
            .select(
                "path",
                *aliased_columns(
                    holds_nothing=f"hex(content) RLIKE '{_EMPTY_COMPRESSED_PATTERN}'"
                ),
            )
        )
        signature_cases = (
            f"WHEN hex(opening) RLIKE '^({magic})' THEN '{name}'"
            for name, magic in _FILE_SIGNATURES.items()
        )
        format_expr = f"""CASE WHEN size = 0 OR holds_nothing THEN 'empty'
            WHEN opening IS NULL THEN 'unreadable' {" ".join(signature_cases)} ELSE 'plain' END"""
        return probed_df.join(empty_check_df, "path", "left").select(
            "file", "size", *aliased_columns(format=format_expr)
        )

    def openings(self, n_bytes: int, ignore_corrupt: bool = False) -> DataFrame:
        """Return ``(path, opening)`` with the first decompressed bytes of each non-empty file."""
        root = self._location
        is_local_folder = root.startswith("file:") and not self._pattern
        # Without its native library, Hadoop spawns a process per local file not matched by a glob.
        if is_local_folder and filesystem.has_glob_match(self.spark, f"{root}/[^_.]*"):
            root += "/*"
        roots = [root, *self._aliases]
        return (
            filesystem.read_first_bytes(
                self.spark, roots, n_bytes, self._mounts, ignore_corrupt
            )
            .groupBy("path")
            .agg(
                *aliased_columns(
                    placed="sort_array(collect_list(struct(place, hex(byte) AS digits)))"
                )
            )
            .select(
                "path", *aliased_columns(opening="unhex(array_join(placed.digits, ''))")
            )
        )

    def skipped(self) -> DataFrame:
        """Return ``(file, reason)`` for each skipped path, excluding marker and checksum files.

        The reason is 'hidden_folder' (where writers keep uncommitted output) or 'still_copying'
        (a partially copied file).
        """
        schema = pa.schema({"file": pa.string(), "reason": pa.string()})
        return self.spark.createDataFrame(pa.Table.from_pylist(self._skipped, schema))

    def _unusual_entries(self) -> Iterator[PathEntry]:
        parent_glob = self._root
        hidden_or_partial_glob = f"{{[_.]*,*{_IN_PROGRESS_SUFFIX}}}"
        for depth, name_pattern in enumerate(
            chain(self._pattern, repeat("*")), start=1
        ):
            if not filesystem.has_glob_match(
                self.spark, f"{parent_glob}/{name_pattern}"
            ):
                return
            entries = set(
                filesystem.glob_entries(
                    self.spark, f"{parent_glob}/{hidden_or_partial_glob}", name_pattern
                )
            )
            include_files = depth >= len(self._pattern)
            yield from sorted(
                entry for entry in entries if include_files or not entry.is_file
            )
            parent_glob += f"/{name_pattern}"

    def _account_for(self, entry: PathEntry) -> None:
        relative_path = entry.path.split("/", self._depth)[-1]
        parent, _, name = relative_path.rpartition("/")
        if re.search(_HIDDEN_PATH_PATTERN, parent) or (
            entry.is_file and _METADATA_FILE_PATTERN.fullmatch(name)
        ):
            return
        self._scans_hidden |= "=" in name
        if name.endswith(_IN_PROGRESS_SUFFIX):
            self._skipped.append({"file": relative_path, "reason": "still_copying"})
        elif not entry.is_file:
            self._skipped.append({"file": relative_path, "reason": "hidden_folder"})
        else:
            # The alias hex-encodes the relative path and keeps the extension for codec detection.
            extension = "".join(re.findall(r"\.[A-Za-z0-9]+\Z", name))
            alias = f"/{len(self._aliases)}-{relative_path.encode().hex()}{extension}"
            self._mounts[f"fs.viewfs.mounttable.{self._mount_table}.link.{alias}"] = (
                entry.uri
            )
            self._aliases.append(f"viewfs://{self._mount_table}{alias}")

    def _scans(self, file_format: str, **options: str) -> list[DataFrame]:
        """Return a scan of the folder, plus a scan of its aliased hidden files if there are any.

        Scans are cached by format and options, so repeated reads see the same file listing.
        """
        cache_key = (file_format, *options.items())
        if cache_key not in self._listed:
            reader = self.spark.read.format(file_format).options(**options)
            self._listed[cache_key] = [
                reader.load(self._location, recursiveFileLookup=True)
            ]
            if self._aliases:
                self._listed[cache_key].append(
                    reader.options(**self._mounts).load(self._aliases)
                )
        return self._listed[cache_key]

    def _named(self, scans: list[DataFrame]) -> DataFrame:
        """Union the results of ``_scans``, adding a ``file`` column derived from ``path``."""
        relative_path_expr = (
            f"substring(path, length(substring_index(path, '/', {self._depth})) + 2)"
        )
        file_exprs = (
            f"coalesce(nullif({relative_path_expr}, ''), substring_index(path, '/', -1))",
            "string(unhex(substring_index(substring_index(path, '-', -1), '.', 1)))",
        )
        visible_df, *aliased_dfs = (
            scan.select("path", *aliased_columns(file=file_expr), *scan.columns[1:])
            for scan, file_expr in zip(scans, file_exprs)
        )
        if self._scans_hidden:
            visible_df = visible_df.where(~F.col("file").rlike(_HIDDEN_PATH_PATTERN))
        return reduce(DataFrame.union, aliased_dfs, visible_df)


def _decode_uri_expr(uri_expr: str) -> str:
    return f"IF(contains({uri_expr}, '%'), url_decode(replace({uri_expr}, '+', '%2B')), {uri_expr})"
