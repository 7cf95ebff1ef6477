"""Read byte ranges of large binary files on executors, using the session's file systems.

Spark's binary reader loads an entire file at once, but its text reader processes any file by split
and returns the bytes between line feeds unchanged. Restoring the line feeds lets a file of any size
be copied into small chunks, with one task per split. A join then delivers each requested range to
the task that needs it.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.folders import InputFolder
from halfstar.sources.scratch import checkpoint, stage

_CHUNK_BYTES = 256 * 1024

# ``position`` is the chunk's offset from the first byte read from its split.
_CHUNK_SCHEMA = pa.schema(
    {
        "file_key": pa.int64(),
        "size": pa.int64(),
        "split": pa.int64(),
        "position": pa.int64(),
        "data": pa.binary(),
    }
)

# Compared with the file, the bytes read may lack a leading BOM and have an extra final line feed.
_LOST_BYTES_EXPR = f"""CASE
    WHEN size - n_read IN (-1, 0) THEN 0
    WHEN size - n_read - {len(BOM_UTF8)} IN (-1, 0) THEN {len(BOM_UTF8)}
    ELSE raise_error(concat(path, ' changed while it was being read'))
END"""


@dataclass(frozen=True)
class ByteRanges:
    """Staged file chunks, with an index of each chunk's ``offset`` in its file."""

    _chunks: DataFrame
    _index: DataFrame

    @classmethod
    def of(
        cls, folder: InputFolder, files_df: DataFrame, condition: str
    ) -> "ByteRanges":
        """Chunk and index the files in ``files_df`` that match the SQL ``condition``."""
        records_df = folder.read(
            "text", "_metadata.file_block_start AS split", "value", lineSep="\n"
        )
        chunks_df = stage(
            records_df.where(condition)
            .selectExpr(
                "xxhash64(path) AS file_key", "size", "split", "binary(value) AS record"
            )
            .mapInArrow(_reassemble_chunks, from_arrow_schema(_CHUNK_SCHEMA))
            .select(
                "*",
                *aliased_columns(
                    n_bytes="length(data)", to_end="size - split - position"
                ),
            )
            .withColumn("chunk_no", F.monotonically_increasing_id())
        )
        splits_df = chunks_df.groupBy("file_key", "split").agg(
            *aliased_columns(n="sum(n_bytes)")
        )
        splits_df = checkpoint(
            files_df.where(condition)
            .select("path", "size", *aliased_columns(file_key="xxhash64(path)"))
            .join(splits_df, "file_key", "left")
            .select(
                "*",
                *aliased_columns(
                    n_read="coalesce(sum(n) OVER (PARTITION BY file_key), 0)"
                ),
            )
            .select(
                "*",
                *aliased_columns(
                    before="sum(n) OVER (PARTITION BY file_key ORDER BY split) - n"
                ),
            )
            .select(
                "file_key",
                "split",
                "path",
                "before",
                *aliased_columns(n_lost=_LOST_BYTES_EXPR),
            )
        )
        index_df = attach(
            chunks_df.drop("data"), Lookup.measure(splits_df, "file_key", "split")
        ).selectExpr(
            "path",
            "chunk_no",
            "to_end",
            "n_lost + before + position AS offset",
            "n_bytes",
        )
        # The text reader strips a leading BOM, so restore it with one chunk shared by those files.
        bom_index_df = splits_df.where("n_lost > 0").selectExpr(
            "path", "-1L", "0L", "0L AS offset", "n_lost"
        )
        bom_chunk_df = folder.spark.range(-1, 0, numPartitions=1).select(
            "id", F.lit(0), F.lit(BOM_UTF8)
        )
        chunk_data_df = chunks_df.select("chunk_no", "to_end", "data")
        return cls(
            chunk_data_df.union(bom_chunk_df),
            checkpoint(index_df.union(bom_index_df.distinct())),
        )

    def fetch(self, ranges_df: DataFrame) -> DataFrame:
        """Join each ``(path, start, stop, ...)`` row to the ``offset`` and ``data`` of its chunks.

        The chunks cover ``[start, stop)`` and may extend beyond it, even past the end of the file.
        """
        overlapping_df = attach(
            self._index, Lookup.build(ranges_df, "path"), how="inner"
        )
        overlapping_df = overlapping_df.where(
            "offset < stop AND offset + n_bytes > start"
        )
        chunk_lookup = Lookup.build(overlapping_df, "chunk_no")
        # Parquet statistics on to_end prune most row groups for ranges near the end of a file.
        max_to_end = chunk_lookup.rows.selectExpr("coalesce(max(to_end), 0)").first()[0]
        candidates_df = self._chunks.where(f"to_end <= {max_to_end}").drop("to_end")
        return attach(candidates_df, chunk_lookup, how="inner").select(
            *ranges_df.columns, "offset", "data"
        )


def _reassemble_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble each split's records into byte chunks. Records must be in read order."""
    current_split, position = None, 0
    for batch in batches:
        keys = np.stack([batch["file_key"].to_numpy(), batch["split"].to_numpy()])
        split_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0)).tolist()
        for start, stop in pairwise([*split_starts, len(batch)]):
            (split_info,) = batch.drop_columns("record").slice(start, 1).to_pylist()
            if split_info != current_split:
                current_split, position = split_info, 0
            records = pa.concat_arrays([batch["record"][start:stop], pa.array([b""])])
            record_list = pa.ListArray.from_arrays([0, len(records)], records)
            data = pc.binary_join(record_list, b"\n")[0].as_buffer()
            for offset in range(0, len(data), _CHUNK_BYTES):
                chunk = {
                    "position": position,
                    "data": data[offset : offset + _CHUNK_BYTES].to_pybytes(),
                }
                position += len(chunk["data"])
                yield pa.RecordBatch.from_pylist([split_info | chunk], _CHUNK_SCHEMA)
