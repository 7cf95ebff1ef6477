"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Exact duplicates are merged first, so only one signature is stored per distinct text. There are then
three stages: ``bag_minhash`` computes signatures, ``banding`` builds candidate groups (families),
and ``overlap`` verifies similarity within each group. Texts without a candidate are not shuffled:
when the candidate or cluster table is too large to broadcast, a Bloom filter is used instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.llm.bag_minhash import ShingleBags
from halfstar.llm.banding import BandingConfig, find_candidate_groups
from halfstar.llm.batches import struct_udf
from halfstar.llm.bloom import attach_with_bloom_filter
from halfstar.llm.columns import restore_columns, alias_by_position, expand_struct
from halfstar.llm.overlap import OverlapVerifier
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import stage

_DIGEST = "substring(unhex(sha2(text, 256)), 1, 16)"


@dataclass(frozen=True)
class NearDeduplicator:
    """Finds and removes near duplicates in a DataFrame with ``doc_id`` and ``text`` columns.

    Similarity is weighted Jaccard: the sum of per-shingle minimum counts divided by the sum of
    maximum counts. A cluster is a connected component of the pairs at or above ``threshold``. Case
    and whitespace type are ignored, and a text shorter than ``shingle_words`` is a single shingle.
    A text without words matches only exact duplicates, and a null text never matches. ``tile_size``
    is the number of texts that one task compares pairwise.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: BandingConfig = BandingConfig()
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.tile_size < 2:
            raise ValueError(
                "Expected a threshold in (0, 1], a word per shingle and tiles of two"
            )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``class_id``, the smallest ``doc_id`` in each row's cluster.

        Identical rows are treated like any other duplicates. A cluster with only null IDs gets a
        null ``class_id``. Texts are never truncated, and empty input gives empty output.
        """
        classified = attach_with_bloom_filter(
            _add_digest(docs), self._classes(docs).select("class_id")
        )
        return restore_columns(classified, docs, class_id="coalesce(class_id, doc_id)")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` per cluster unchanged.

        Null IDs sort last and ties are broken by row content, so identical rows are kept once. Rows
        go through a single join; only tied rows also need an aggregation.
        """
        hashed_docs = _add_digest(docs)
        clusters = _flag_ties(self._classes(docs), docs)
        keep_condition = "stays IS NULL OR (stays AND NOT tied AND doc_id <=> class_id)"
        deduped = (
            attach_with_bloom_filter(hashed_docs, clusters)
            .where(keep_condition)
            .select(*hashed_docs.columns)
        )
        ties = Lookup.measure(
            clusters.rows.where("tied").select("digest", "class_id"), "digest"
        )
        if ties.n_rows:
            row_struct = f"struct({', '.join(hashed_docs.columns)})"
            resolved_ties = (
                attach_with_bloom_filter(hashed_docs, ties, how="inner")
                .where("doc_id <=> class_id")
                .groupBy("digest")
                .agg(
                    *aliased_columns(
                        row=f"min_by({row_struct}, md5(to_json({row_struct})))"
                    )
                )
            )
            deduped = deduped.unionByName(resolved_ties.select("row.*"))
        return restore_columns(deduped, docs)

    def _classes(self, docs: DataFrame) -> Lookup:
        """Return ``(digest, class_id, stays)`` for each distinct text in a multi-row cluster."""
        hashed_docs = docs.where("text IS NOT NULL").select(
            "doc_id", "text", *aliased_columns(digest=_DIGEST)
        )
        signatures = self._signed(hashed_docs)

        candidates = find_candidate_groups(
            signatures.where("size > 0"), self.bands, self.threshold, self.tile_size
        )
        # Among a candidate's exact duplicates, fetch only the one with the smallest ID.
        join_keys = aliased_columns(digest="digest", id_hash="xxhash64(doc_id)")
        candidate_lookup = signatures.select(*join_keys, "node", "size").join(
            candidates, "node"
        )
        candidate_lookup = Lookup.build(candidate_lookup, "digest", "id_hash")
        texts = attach_with_bloom_filter(
            hashed_docs.select(*join_keys, "text"), candidate_lookup, how="inner"
        )
        texts = stage(texts.drop(*candidate_lookup.keys).dropDuplicates(["node"]))
        labels = OverlapVerifier(
            self.threshold, self.shingle_words, self.tile_size
        ).classes(texts)

        members = stage(
            signatures.select("node", "digest", "doc_id", "n_rows")
            .join(labels, "node", "left")
            .where("label IS NOT NULL OR n_rows > 1")
            .selectExpr("digest", "doc_id", "n_rows", "coalesce(label, node) AS label")
        )
        cluster_stats = members.groupBy("label").agg(
            *aliased_columns(
                class_id="min(doc_id)",
                keeper="min_by(digest, struct(doc_id IS NULL, doc_id, digest))",
                class_size="sum(n_rows)",
            )
        )
        duplicate_clusters = Lookup.build(
            cluster_stats.where("class_size > 1"), "label"
        )
        assignments = attach(members, duplicate_clusters, how="inner")
        assignments = assignments.select(
            "digest", "class_id", *aliased_columns(stays="digest = keeper")
        )
        return Lookup.build(assignments, "digest")

    def _signed(self, hashed_docs: DataFrame) -> DataFrame:
        """Return one signature row per distinct text, materialised so that ``node`` IDs are stable."""
        signature_udf = struct_udf(
            self._sign, "size bigint, signature binary, sketch binary"
        )
        signature_aggs = {
            name: f"any_value({name})" for name in ("size", "signature", "sketch")
        }
        return stage(
            expand_struct(hashed_docs, signature_udf("text"))
            .groupBy("digest")
            .agg(
                *aliased_columns(
                    doc_id="min(doc_id)", n_rows="count(*)", **signature_aggs
                )
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _sign(self, texts: pa.Array) -> dict:
        sizes, signatures = ShingleBags(texts, self.shingle_words).sketch(
            self.bands.n_slots
        )
        return {
            "size": sizes,
            "signature": [row.tobytes() for row in signatures],
            "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
        }


def _add_digest(docs: DataFrame) -> DataFrame:
    return docs.select(
        *alias_by_position(docs), "doc_id", *aliased_columns(digest=_DIGEST)
    )


def _flag_ties(clusters: Lookup, docs: DataFrame) -> Lookup:
    """Add ``tied``, true for a retained text whose retained ``doc_id`` may occur in several rows."""
    # Use the ID's hash as the join key so that null IDs also match.
    id_counts = docs.groupBy(*aliased_columns(id_hash="xxhash64(doc_id)")).agg(
        *aliased_columns(n_rows="count(*)")
    )
    duplicate_ids = Lookup.build(id_counts.where("n_rows > 1"), "id_hash")
    if duplicate_ids.n_rows == 0:
        return clusters.select("class_id", "stays", tied="false")
    joined = attach(
        clusters.rows.select("*", *aliased_columns(id_hash="xxhash64(class_id)")),
        duplicate_ids,
    )
    tied_column = aliased_columns(tied="stays AND n_rows IS NOT NULL")
    return Lookup.build(joined.select(*clusters.rows.columns, *tied_column), "digest")
