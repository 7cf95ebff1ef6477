"""Exact pairwise distances between the sparse term-share vectors of sources.

A source assigns the same default share to every absent term. The distance between two sources
therefore starts from a baseline where all terms are absent from both, with one correction per
distinct share in either source and one per term they have in common. This avoids pairing a term
with any source that does not contain it.

The work is partitioned into tiles, each covering two blocks of sources and one shard of the terms.
Large sources are split across as many shards as needed, and each tile emits one partial sum per
source pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.operators.cooccurrence import expand_ranges
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import ROWS_PER_TASK

_TILE_KEY = ("lang", "low", "high", "shard")


def compute_pairwise_distances(
    shares: DataFrame, groups: Lookup, block_size: int
) -> DataFrame:
    """Return ``(lang, source, item, value)`` for each ordered pair of distinct sources in a language.

    ``item`` is the other source and ``value`` is the distance. ``shares`` and ``groups`` are the
    two tables of ``SourceProfiles``.
    """
    block_counts_df = groups.rows.groupBy("lang").agg(
        *aliased_columns(n_blocks=f"ceil(count(*) / {block_size})")
    )
    assignments_df = attach(groups.rows, Lookup.build(block_counts_df, "lang")).select(
        *groups.rows.columns,
        *aliased_columns(block="int(pmod(hash(source), n_blocks))"),
        *aliased_columns(source_no="monotonically_increasing_id()"),
    )
    sources = Lookup.build(assignments_df, "lang", "source")

    blocks_df = (
        sources.rows.groupBy("lang", "block")
        .agg(*aliased_columns(n_shards=_shard_count_expr(sources.rows)))
        .groupBy("lang")
        .agg(*aliased_columns(listed="collect_list(struct(block, n_shards))"))
        .select(
            "lang",
            *aliased_columns(blocks="listed.block", shard_counts="listed.n_shards"),
        )
    )
    block_layout = Lookup.build(blocks_df, "lang")

    def replicate_to_tiles(
        rows: DataFrame, shard_expr: str, *columns: str
    ) -> DataFrame:
        own_shards_expr = "element_at(shard_counts, int(array_position(blocks, block)))"
        other_blocks_expr = (
            "inline(arrays_zip(blocks, shard_counts)) AS (other, theirs)"
        )
        paired_df = (
            attach(rows, block_layout)
            .select("*", *aliased_columns(own=own_shards_expr))
            .selectExpr("*", other_blocks_expr)
        )
        tile_cols = aliased_columns(
            low="least(block, other)", high="greatest(block, other)", shard=shard_expr
        )
        return paired_df.select("lang", *tile_cols, "block", "source_no", *columns)

    block_shares_df = attach(shares, sources.select("block", "source_no"), how="inner")
    entries_df = replicate_to_tiles(
        block_shares_df, "pmod(hash(term), greatest(own, theirs))", "term", "share"
    )
    # Add a null-term header row per source to every shard: a source affects the sums even in
    # shards where it has no terms.
    all_shards_expr = "explode(sequence(0, greatest(own, theirs) - 1))"
    absent_shares_df = sources.rows.withColumnRenamed("absent_share", "share")
    headers_df = replicate_to_tiles(
        absent_shares_df, all_shards_expr, "source", "n_terms", "share"
    )
    return (
        entries_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            _compute_tile_sums, "lang string, source string, item string, value bigint"
        )
        .groupBy("lang", "source", "item")
        .agg(*aliased_columns(value="sum(value)"))
    )


def _shard_count_expr(sources_df: DataFrame) -> str:
    """Build the SQL expression for a block's shard count.

    Shards are sized to fit in a task and to spread work over all shuffle partitions. Within the
    task limit, a shard gets at least as many entries as its block has source pairs; otherwise its
    partial sums would be larger than its input.
    """
    spark = sources_df.sparkSession
    (n_entries,) = sources_df.selectExpr("coalesce(sum(n_held), 0)").first()
    entries_per_partition = n_entries // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    max_shard_size = max(ROWS_PER_TASK.of(spark) // 4, 1)
    shard_size_expr = f"least(greatest({entries_per_partition}L, count(*) * count(*)), {max_shard_size})"
    return f"int(greatest(ceil(sum(n_held) / {shard_size_expr}), 1))"


@dataclass(frozen=True)
class _Block:
    """The sources on one side of a tile, with their sparse entries sorted by term."""

    names: pa.ChunkedArray
    absent: np.ndarray
    source: np.ndarray
    term: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        headers = rows.filter(rows["term"].is_null()).sort_by("source_no")
        entries = (
            rows.select(["source_no", "term", "share"]).drop_null().sort_by("term")
        )
        source_ids, term, share = (column.to_numpy() for column in entries.columns)
        source_idx = np.searchsorted(headers["source_no"].to_numpy(), source_ids)
        return cls(
            headers["source"], headers["share"].to_numpy(), source_idx, term, share
        )

    def by_source(self) -> list[np.ndarray]:
        """Return the entry indices for each source."""
        sizes = np.bincount(self.source, minlength=len(self.absent))
        return np.split(np.argsort(self.source, kind="stable"), sizes.cumsum()[:-1])

    def against_absence(self, other_absent: np.ndarray) -> np.ndarray:
        """Return the baseline correction for each source and each share in ``other_absent``.

        Assumes that the other source contains none of this source's terms.
        """
        corrections = np.zeros((len(self.absent), len(other_absent)), np.int64)
        for row, absent_share, entry_idx in zip(
            corrections, self.absent, self.by_source()
        ):
            shares, n_terms = np.unique(self.share[entry_idx], return_counts=True)
            row += n_terms @ (
                _distance_term(shares[:, None], other_absent)
                - _distance_term(absent_share, other_absent)
            )
        return corrections


def _compute_tile_sums(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    lang, low, high, shard = (scalar.as_py() for scalar in key)
    terms = rows["term"].combine_chunks().dictionary_encode()
    rows = rows.drop_columns([*_TILE_KEY, "term"]).append_column("term", terms.indices)
    left = _Block.of(rows.filter(pc.field("block") == low))
    right = left if low == high else _Block.of(rows.filter(pc.field("block") == high))

    sums = left.against_absence(right.absent) + right.against_absence(left.absent).T
    baseline = _distance_term(left.absent[:, None], right.absent)
    if shard == 0:
        sums += pc.max(rows["n_terms"]).as_py() * baseline
    term_offsets = np.searchsorted(right.term, np.arange(len(terms.dictionary) + 1))
    for left_source, entry_idx in enumerate(left.by_source()):
        left_idx, right_idx = expand_ranges(
            term_offsets[left.term[entry_idx]], term_offsets[left.term[entry_idx] + 1]
        )
        p = left.share[entry_idx][left_idx]
        q = right.share[right_idx]
        right_sources = right.source[right_idx]
        already_counted = _distance_term(
            p, right.absent[right_sources]
        ) + _distance_term(left.absent[left_source], q)
        np.add.at(
            sums[left_source],
            right_sources,
            _distance_term(p, q)
            - already_counted
            + baseline[left_source, right_sources],
        )

    pair_mask = np.ones(sums.shape, bool)
    i, j = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
    columns = [
        pa.repeat(lang, len(i)),
        left.names.take(i),
        right.names.take(j),
        sums[i, j],
    ]
    pairs = pa.table(columns, ["lang", "source", "item", "value"])
    reversed_pairs = pairs.select(["lang", "item", "source", "value"]).rename_columns(
        pairs.column_names
    )
    return pa.concat_tables([pairs, reversed_pairs]).combine_chunks()


def _distance_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the per-term distance. Shares are at most 1e9 + 1, so the square fits in 64 bits."""
    return (p - q) ** 2 // (p + q)
