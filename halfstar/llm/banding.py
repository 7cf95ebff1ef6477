"""LSH banding: group texts by signature into candidate groups for near-duplicate detection.

Two texts are candidates if their signatures share a band and match in enough slots to plausibly
reach the similarity threshold. A candidate group (``family``) contains whole connected components
of the candidate graph. Candidate pairs are never written out, and the cost is linear in the number
of texts, however many share a band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import groups
from halfstar.operators.connected import (
    label_connected_components,
    find_component_roots,
)
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import checkpoint, stage

_SLOT_BYTES = 4

# A pair at the threshold falls this many standard deviations short about once in a million times.
_NUM_STD_DEVS = 5


@dataclass(frozen=True)
class BandingConfig:
    """LSH band layout. The default false negative rate at similarity 0.8 is one in 20 million."""

    n_bands: int = 32
    slots_per_band: int = 4

    @property
    def n_slots(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.slots_per_band

    def plausible_agreement(self, threshold: float) -> int:
        """Return a lower confidence bound on matching slots at a similarity of ``threshold``."""
        margin = _NUM_STD_DEVS * math.sqrt(self.n_slots * threshold * (1 - threshold))
        return max(1, math.floor(self.n_slots * threshold - margin))


def find_candidate_groups(
    signatures_df: DataFrame,
    config: BandingConfig,
    threshold: float,
    max_bucket_size: int,
) -> DataFrame:
    """Return ``(node, family, crowd)`` for each text that has a candidate match.

    ``signatures_df`` must be materialised and have the columns ``node``, ``signature`` and
    ``sketch`` (one byte per slot). ``crowd`` is the total size of a text's oversized band buckets,
    so it is higher for texts that are more representative of a large group.

    Buckets of up to ``max_bucket_size`` texts are compared pairwise within a task. In an oversized
    bucket, two candidates match either only on frequent slot values or on at least one rare value.
    Texts with enough frequent values therefore join the bucket's group without comparison, and each
    rare value forms its own small bucket.
    """
    min_matches = config.plausible_agreement(threshold)
    band_buckets, n_oversized = _assign_buckets(
        signatures_df, config.n_bands, config.slots_per_band, max_bucket_size
    )
    if n_oversized == 0:
        labels = label_connected_components(
            stage(
                _build_candidate_edges(
                    band_buckets, signatures_df, min_matches
                ).distinct()
            )
        )
        return labels.rows.selectExpr("node", "label AS family", "0L AS crowd")

    oversized_df = stage(band_buckets.where("crowd IS NOT NULL"))
    size_by_node = Lookup.build(
        oversized_df.groupBy("node").agg(*aliased_columns(crowd="sum(crowd)")), "node"
    )
    skewed_df = signatures_df.select("node", "signature").join(
        size_by_node.select().hinted(), "node", "left_semi"
    )
    slot_buckets, _ = _assign_buckets(
        checkpoint(skewed_df.repartition("node")), config.n_slots, 1, max_bucket_size
    )
    slot_buckets = stage(slot_buckets)
    frequent_slot_nodes = (
        slot_buckets.groupBy("node")
        .agg(*aliased_columns(n="count(crowd)"))
        .where(f"n >= {min_matches}")
    )
    members_df = stage(oversized_df.join(frequent_slot_nodes, "node", "left_semi"))
    # A bucket's minimum node is usually the minimum in other bands too, so most edges are duplicates.
    hubs = Lookup.build(
        members_df.groupBy("bucket").agg(*aliased_columns(hub="min(node)")), "bucket"
    )
    hub_edges = attach(members_df, hubs).selectExpr("node AS a", "hub AS b")
    edges = _build_candidate_edges(
        band_buckets.unionByName(slot_buckets), signatures_df, min_matches
    ).unionByName(hub_edges)
    return (
        label_connected_components(stage(edges.distinct()))
        .rows.join(size_by_node.hinted(), "node", "left")
        .selectExpr("node", "label AS family", "coalesce(crowd, 0) AS crowd")
    )


def _assign_buckets(
    signatures_df: DataFrame, n_bands: int, slots_per_band: int, max_bucket_size: int
) -> tuple[DataFrame, int]:
    """Return ``(node, bucket, crowd)`` per signature band, and the number of oversized buckets.

    ``crowd`` is the bucket size if it exceeds ``max_bucket_size``, and null otherwise.
    """
    band_bytes = slots_per_band * _SLOT_BYTES
    bands_df = signatures_df.select(
        "node",
        "signature",
        *aliased_columns(part=f"explode(sequence(0, {n_bands - 1}))"),
    )
    bands_df = bands_df.select(
        "node",
        *aliased_columns(
            bucket=f"xxhash64(part, substring(signature, part * {band_bytes} + 1, {band_bytes}))"
        ),
    )
    bucket_sizes = bands_df.groupBy("bucket").agg(*aliased_columns(crowd="count(*)"))
    oversized = Lookup.build(bucket_sizes.where(f"crowd > {max_bucket_size}"), "bucket")
    return attach(bands_df, oversized), oversized.n_rows


def _build_candidate_edges(
    buckets_df: DataFrame, signatures_df: DataFrame, min_matches: int
) -> DataFrame:
    """Return spanning edges ``(a, b)``, at most one per row, skipping oversized buckets."""

    def compare_within_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "bucket"):
            bucket_ids = batch["bucket"].to_numpy()
            nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
            sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
            sketches = sketches.reshape(len(bucket_ids), -1)
            n_following = (
                np.searchsorted(bucket_ids, bucket_ids, "right")
                - 1
                - np.arange(len(bucket_ids))
            )
            pairs = []
            for offset in range(1, n_following.max() + 1):
                rows = np.flatnonzero(n_following >= offset)
                rows = rows[
                    (sketches[rows] == sketches[rows + offset]).sum(axis=1)
                    >= min_matches
                ]
                pairs.append(node_idx[np.stack([rows, rows + offset])])
            roots = nodes[find_component_roots(len(nodes), *np.hstack(pairs))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    return (
        buckets_df.where("crowd IS NULL")
        .selectExpr("bucket", "node", "count(*) OVER (PARTITION BY bucket) AS n_texts")
        .where("n_texts > 1")
        .join(signatures_df.select("node", "sketch"), "node")
        .select("bucket", "node", "sketch")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare_within_buckets, "a bigint, b bigint")
    )
