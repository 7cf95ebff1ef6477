"""Split candidate groups (families) into clusters by the exact overlap of their shingle multisets."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.sql import double, aliased_columns
from halfstar.llm.bag_minhash import ShingleBags
from halfstar.llm.batches import SLICE_BYTES, groups, slice_by_sizes, slice_array
from halfstar.operators.connected import (
    label_connected_components,
    find_component_roots,
)
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import compute_task_count
from halfstar.sources.scratch import stage

# A text with more shingles than this counts as multiple texts towards the tile size.
_SHINGLES_PER_PLACE = 2048
_MATRIX_CELLS = 4_000_000
_TILING_SLICE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class OverlapVerifier:
    """Compares texts pairwise in tiles of about ``tile_size``, emitting at most one edge per text per tile."""

    threshold: float
    shingle_words: int
    tile_size: int

    def classes(self, texts: DataFrame) -> DataFrame:
        """Return ``(node, label)`` for materialised ``(node, family, crowd, size, text)`` rows.

        Two texts in a group share a label if and only if a path of similar pairs connects them. A
        group that fits in one tile is resolved there. Larger groups are hash-partitioned into
        blocks, and the group's most representative text (the anchor) is replicated to each block.
        Texts connected to the anchor need no further comparison with each other, so only the
        remaining texts are compared across blocks.
        """
        group_stats = texts.groupBy("family").agg(
            *aliased_columns(
                n_blocks=self._n_tiles, anchor="max_by(node, struct(crowd, node))"
            )
        )
        large_groups = Lookup.build(group_stats.where("n_blocks > 1"), "family")
        small_group_texts = attach(texts, large_groups.select(), how="left_anti")
        small_group_tiles = small_group_texts.selectExpr(
            "family AS tile", "false AS leads", "node", "text"
        )
        small_group_labels = self._compare(small_group_tiles)
        if large_groups.n_rows == 0:
            return small_group_labels

        members = attach(texts, large_groups, how="inner")
        members = stage(
            members.select(
                "*", *aliased_columns(block="pmod(xxhash64(node), n_blocks)")
            )
        )
        blocks_expr = (
            "explode(IF(node = anchor, sequence(0, n_blocks - 1), array(block)))"
        )
        block_tiles = members.select(
            "*", *aliased_columns(host=blocks_expr)
        ).selectExpr(
            "xxhash64(family, host) AS tile", "node = anchor AS leads", "node", "text"
        )
        block_labels = stage(self._compare(block_tiles))
        anchored = block_labels.selectExpr("node", "label AS anchor").distinct()
        unanchored = members.drop("text").join(
            anchored, ["node", "anchor"], "left_anti"
        )
        cross_block_labels = self._compare(self._visits(members, unanchored))
        edges = (
            block_labels.unionByName(cross_block_labels)
            .where("node <> label")
            .toDF("a", "b")
        )
        return small_group_labels.unionByName(
            label_connected_components(stage(edges)).rows
        )

    @property
    def _n_tiles(self) -> str:
        weight_expr = f"least(ceil(size / {_SHINGLES_PER_PLACE}), {self.tile_size})"
        return f"ceil(sum({weight_expr}) / {self.tile_size})"

    def _visits(self, members: DataFrame, unanchored: DataFrame) -> DataFrame:
        """Build tiles that pair each unanchored text with every other block that could hold a match.

        Shingles unique to one member cannot overlap. This gives an upper bound on the size of a
        match, which prunes most blocks for texts that only share a passage or are heavily edited.
        """
        max_size_expr = f"(size - coalesce(n_own, 0)) * {double(1 + 1 / self.threshold)} - size + 1e-6"
        block_min_sizes = members.groupBy("family", "block").agg(
            *aliased_columns(smallest="min(size)")
        )
        candidate_probes = (
            unanchored.join(self._own_shingles(members), "node", "left")
            .select("*", *aliased_columns(reach=max_size_expr))
            .where(f"reach >= {double(self.threshold)} * size")
            .select("*", *aliased_columns(host="explode(sequence(0, n_blocks - 1))"))
            .where("host <> block")
            .selectExpr("family", "host AS block", "node", "size", "reach")
        )
        probes = attach(
            candidate_probes, Lookup.build(block_min_sizes, "family", "block")
        )
        probes = stage(
            probes.where("smallest <= reach").select("family", "block", "node", "size")
        )

        salt_counts = probes.groupBy("family", "block").agg(
            *aliased_columns(n_shifts=self._n_tiles)
        )
        salt_counts = Lookup.build(salt_counts, "family", "block")
        salted_probes = attach(probes, salt_counts).select(
            "*", *aliased_columns(shift="pmod(hash(node), n_shifts)")
        )
        salted_probes = salted_probes.join(members.select("node", "text"), "node")
        block_replicas = attach(members, salt_counts, how="inner")
        block_replicas = block_replicas.select(
            "*", *aliased_columns(shift="explode(sequence(0, n_shifts - 1))")
        )
        columns = (
            "xxhash64(family, block, shift) AS tile",
            "false AS leads",
            "node",
            "text",
        )
        return salted_probes.selectExpr(*columns).unionByName(
            block_replicas.selectExpr(*columns)
        )

    def _own_shingles(self, members: DataFrame) -> DataFrame:
        """Return ``(node, n_own)``, the number of shingles unique to each member within its group.

        Each batch is deduplicated before the shuffle, so a shingle shared by all members does not
        become a hot key. The batch then emits one list of shingles per hash partition.
        """
        n_shingles = members.selectExpr("sum(size)").first()[0]
        n_partitions = compute_task_count(members.sparkSession, n_shingles)

        def emit_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[rows]
                    for rows in slice_array(batch["text"], _TILING_SLICE_BYTES)
                ):
                    salts = chunk["salt"].to_numpy()
                    nodes = chunk["node"].to_numpy()
                    for text_indices, tokens in ShingleBags(
                        chunk["text"], self.shingle_words
                    ).tokens():
                        yield partition_keys(
                            *_find_unique_owners(
                                tokens ^ salts[text_indices], nodes[text_indices]
                            )
                        )

        def partition_keys(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(keys % n_partitions)
            partition_ids, starts = np.unique(
                keys[order] % n_partitions, return_index=True
            )
            offsets = np.append(starts, len(keys))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[order])
                for values in (keys, owners)
            ]
            return pa.record_batch(
                [partition_ids, *list_arrays], ["part", "keys", "holders"]
            )

        def count_unique_shingles(partition: pa.Table) -> pa.Table:
            flattened = (
                pc.list_flatten(partition[name]).to_numpy()
                for name in ("keys", "holders")
            )
            _, owners = _find_unique_owners(*flattened)
            return pa.table(
                np.unique(owners[owners >= 0], return_counts=True), ["node", "n_own"]
            )

        return (
            members.select("node", "text", *aliased_columns(salt="xxhash64(family)"))
            .mapInArrow(
                emit_shingles, "part bigint, keys array<bigint>, holders array<bigint>"
            )
            .groupBy("part")
            .applyInArrow(count_unique_shingles, "node bigint, n_own bigint")
            .groupBy("node")
            .agg(*aliased_columns(n_own="sum(n_own)"))
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Return ``(node, label)``, labelling each text with the first node of its component in the tile."""

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in groups(batches, "tile"):
                tile_starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1]
                tile_bytes = np.add.reduceat(
                    pc.binary_length(batch["text"]).to_numpy(), tile_starts
                )
                tile_offsets = np.append(tile_starts, len(batch))
                roots = []
                for tile_slice in slice_by_sizes(tile_bytes, SLICE_BYTES):
                    offsets = tile_offsets[tile_slice.start : tile_slice.stop + 1]
                    texts = batch["text"][offsets[0] : offsets[-1]]
                    roots.append(offsets[0] + self._roots(texts, offsets - offsets[0]))
                labels = batch["node"].take(np.concatenate(roots))
                yield pa.record_batch({"node": batch["node"], "label": labels})

        return (
            tiles.repartition("tile")
            .sortWithinPartitions(
                ["tile", "leads", "node"], ascending=[True, False, True]
            )
            .mapInArrow(compare_tiles, "node bigint, label bigint")
        )

    def _roots(self, texts: pa.Array, tile_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first text in each text's connected component, computed per tile."""
        tile_ranges = list(pairwise(tile_offsets))
        sizes = np.zeros(len(texts))
        overlaps = [
            np.zeros((stop - start, stop - start)) for start, stop in tile_ranges
        ]
        for text_indices, tokens in ShingleBags(texts, self.shingle_words).tokens():
            sizes += np.bincount(text_indices, minlength=len(texts))
            token_ranges = pairwise(np.searchsorted(text_indices, tile_offsets))
            for tile_overlaps, start, (first, stop) in zip(
                overlaps, tile_offsets, token_ranges
            ):
                _accumulate_overlaps(
                    tile_overlaps, text_indices[first:stop] - start, tokens[first:stop]
                )
        roots = []
        for intersections, (start, stop) in zip(overlaps, tile_ranges):
            unions = sizes[start:stop, None] + sizes[start:stop] - intersections
            similar_pairs = np.nonzero(intersections / unions >= self.threshold)
            roots.append(start + find_component_roots(stop - start, *similar_pairs))
        return np.concatenate(roots)


def _accumulate_overlaps(
    overlaps: np.ndarray, text_indices: np.ndarray, tokens: np.ndarray
) -> None:
    """Add ``M @ M.T`` to ``overlaps`` in place, where ``M`` is the text-by-shared-token incidence matrix."""
    token_ids = pd.factorize(tokens)[0]
    is_shared = np.bincount(token_ids) > 1
    rows = text_indices[is_shared[token_ids]]
    columns = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]
    n_columns = int(is_shared.sum())
    chunk_width = _MATRIX_CELLS // len(overlaps)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix = np.zeros(
            (len(overlaps), min(chunk_width, n_columns - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += matrix @ matrix.T


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their owners, using -1 for keys that occur more than once."""
    key_ids, distinct_keys = pd.factorize(keys)
    owner_by_key = np.empty(len(distinct_keys), np.int64)
    owner_by_key[key_ids] = owners
    return distinct_keys, np.where(np.bincount(key_ids) > 1, -1, owner_by_key)
