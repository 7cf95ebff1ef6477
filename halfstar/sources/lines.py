"""Read and parse ``::``-delimited rating and movie files with no header, quoting or escaping."""

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.functions.text import decimal_number, whole_number
from halfstar.functions.times import from_epoch_seconds
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.folders import InputFolder, build_file_pushdown_filter


class UnreadableFilesError(OSError):
    """Raised when text files cannot be opened or their format does not match their extension."""


def read_lines(folder: InputFolder) -> DataFrame:
    """Return ``(file, line)`` for every line of a folder's UTF-8 text files, compressed or not.

    Invalid UTF-8 is replaced with U+FFFD, as in archives. Spark would otherwise pass it through
    and write Parquet files that other tools reject.

    A byte order mark (BOM) is preserved on any line. Spark strips a file's leading BOM, so tasks
    first probe three bytes of each file and any BOMs found are joined back. The file listing is
    split in two, so each file is read once and files without a BOM normally stay in the JVM.

    An unreadable file raises an error, because a partial export would otherwise look complete.
    """
    split_start_expr = "_metadata.file_block_start AS start"
    lines = folder.read("text", "make_valid_utf8(value) AS line", split_start_expr)
    bom_files_df = folder.openings(len(BOM_UTF8)).where(
        F.col("opening") == F.lit(BOM_UTF8)
    )
    boms = bom_files_df.select(
        "path", *aliased_columns(split="xxhash64(path, 0L)", mark="string(opening)")
    )
    try:
        boms = Lookup.build(boms, "split")
    except Py4JJavaError as error:
        unreadable_df = folder.formats().where("format = 'unreadable'")
        n_files, first_file = unreadable_df.selectExpr("count(*)", "min(file)").first()
        if not n_files:
            raise
        message = f"Cannot read {n_files} file(s), first {first_file!r}; the inventory lists them all"
        raise UnreadableFilesError(message) from error
    if boms.n_rows == 0:
        return lines.select("file", "line")
    bom_filter = build_file_pushdown_filter(boms.rows, "path")
    keyed_df = (
        lines.where(bom_filter)
        .select("file", "line", *aliased_columns(split="xxhash64(path, start)"))
        .mapInArrow(_key_first_lines, "file string, line string, split bigint")
    )
    line_with_bom = aliased_columns(line="concat(coalesce(mark, ''), line)")
    restored_df = attach(keyed_df, boms.select("mark")).select("file", *line_with_bom)
    return lines.where(f"NOT {bom_filter}").select("file", "line").union(restored_df)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as ``user::movie::rating::epoch seconds`` and add the fields as columns.

    Malformed fields are null. All four are null unless the line has exactly four fields.
    """
    return (
        lines.selectExpr("*", "split(line, '::', 5) AS pieces")
        .selectExpr("*", "IF(size(pieces) = 4, pieces, NULL) AS fields")
        .select(
            *lines.columns,
            *aliased_columns(
                user_id=whole_number("fields[0]"),
                item_id=whole_number("fields[1]"),
                rating=decimal_number("fields[2]"),
                rated_at=from_epoch_seconds(whole_number("fields[3]", max_digits=10)),
            ),
        )
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as ``movie::title::genres`` and add the fields as columns.

    Text is preserved verbatim: extra delimiters stay in ``genres``, and missing fields become
    empty strings. ``item_id`` is null unless the first field is a number.
    """
    return lines.selectExpr("*", "split(line, '::', 3) AS fields").select(
        *lines.columns,
        *aliased_columns(
            item_id=whole_number("fields[0]"),
            title="coalesce(get(fields, 1), '')",
            genres="coalesce(get(fields, 2), '')",
        ),
    )


def _key_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set ``split`` to null on all but the first line of each split. Rows must be in read order."""
    previous_split = None
    for batch in filter(len, batches):
        splits = batch["split"].to_numpy()
        is_same_split = np.append(
            splits[0] == previous_split, splits[1:] == splits[:-1]
        )
        previous_split = splits[-1]
        yield batch.drop_columns("split").append_column(
            "split", pa.array(splits, mask=is_same_split)
        )
