"""Exact deduplication by language and text, without shuffling the corpus.

Only digests are aggregated. They identify the duplicated texts and the row to keep for each, so
even a text that makes up a third of the corpus is neither shuffled nor collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.llm.bloom import attach_with_bloom_filter
from halfstar.operators.lookup import Lookup

_DIGEST = (
    "substring(unhex(sha2(concat(coalesce(hex(lang), '-'), ':', text), 256)), 1, 16)"
)


def add_dedup_keys(docs: DataFrame, **columns: str) -> DataFrame:
    """Select ``columns`` and add a ``digest`` of ``lang`` and ``text``, plus a tiebreaker ``tag``.

    ``columns`` must include ``lang`` and a non-null ``text``. ``tag`` hashes ``doc_id``, if present.
    """
    has_doc_id = "doc_id" in map(str.lower, docs.columns)
    tag = F.xxhash64("doc_id") if has_doc_id else F.lit(0)
    return docs.select(*aliased_columns(**columns), tag.alias("tag")).select(
        "*", *aliased_columns(digest=_DIGEST)
    )


def find_duplicate_texts(keyed_df: DataFrame) -> DataFrame:
    """Return each duplicated ``digest``, its minimum tag (``keeper``) and whether it is ``tied``."""
    tag_counts = keyed_df.groupBy("digest", "tag").agg(*aliased_columns(n="count(*)"))
    digest_stats = tag_counts.groupBy("digest").agg(
        *aliased_columns(n_rows="sum(n)", keeper="min(tag)", tied="min_by(n, tag) > 1")
    )
    return digest_stats.where("n_rows > 1").drop("n_rows")


def deduplicate_texts(keyed_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Keep one row per digest of the ``add_dedup_keys`` output, left-joined to ``duplicates_df``.

    This takes a single scan unless duplicates share an id, in which case only those are grouped.
    """
    lookup = Lookup.build(duplicates_df, "digest")
    deduped_df = attach_with_bloom_filter(keyed_df, lookup).where(
        "keeper IS NULL OR (tag = keeper AND NOT tied)"
    )
    tied_lookup = Lookup.measure(lookup.rows.where("tied"), "digest")
    if tied_lookup.n_rows:
        tied_df = attach_with_bloom_filter(keyed_df, tied_lookup, how="inner").where(
            "tag = keeper"
        )
        deduped_df = deduped_df.unionByName(
            tied_df.dropDuplicates(duplicates_df.columns)
        )
    return deduped_df.drop("digest", "tag", "keeper", "tied")
