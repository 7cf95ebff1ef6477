"""Tests for Bloom filter pruning before large joins and for text deduplication."""

import pytest

from halfstar.llm.bloom import FILTER_LIMIT, BloomFilter, attach_with_bloom_filter
from halfstar.llm.copies import add_dedup_keys, deduplicate_texts, find_duplicate_texts
from halfstar.operators.lookup import Lookup
from tests.llm.support import create_df
from tests.support import get_physical_plan, settings, collect_sorted


def build_every_tenth_id_lookup(spark, n_rows):
    return Lookup.build(
        spark.range(0, n_rows, 10).selectExpr("id", "-id AS found"), "id"
    )


@pytest.mark.parametrize(
    "limit, n_shards, most_strays", [(10**6, 1, 0.02), (3000, 3, 0.02), (512, 4, 0.3)]
)
def test_no_false_negatives_and_few_false_positives(
    spark, limit, n_shards, most_strays
):
    with settings(spark, {FILTER_LIMIT.key: str(limit)}):
        bloom = BloomFilter.of(build_every_tenth_id_lookup(spark, 50_000))
    assert bloom.n_shards == n_shards
    result_pdf = bloom.test(spark.range(50_000)).toPandas()
    assert sorted(result_pdf["id"]) == list(range(50_000))
    assert result_pdf["_passes"][result_pdf["id"] % 10 == 0].all()
    assert result_pdf["_passes"][result_pdf["id"] % 10 > 0].mean() < most_strays


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_regular_join(spark, as_if_huge, how):
    df = spark.range(900).selectExpr(
        "IF(id < 300, 10, nullif(id, 555)) AS id", "id AS payload"
    )
    lookup = build_every_tenth_id_lookup(spark, 900)
    assert collect_sorted(attach_with_bloom_filter(df, lookup, how)) == collect_sorted(
        df.join(lookup.rows, "id", how)
    )


def test_deduplicates_texts_without_shuffle_unless_ids_tie(spark):
    def deduplicate(rows):
        keyed_df = add_dedup_keys(
            create_df(spark, "documents", rows), lang="lang", text="text"
        )
        return deduplicate_texts(keyed_df, find_duplicate_texts(keyed_df))

    rows = [
        (1, "a", "aa"),
        (2, "a", "aa"),
        (3, "a", "bb"),
        (4, "a", None),
        (5, "a", None),
    ]
    assert collect_sorted(deduplicate(rows)) == [(None, "a"), ("aa", "a"), ("bb", "a")]
    assert "hashpartitioning" not in get_physical_plan(deduplicate(rows))
    assert collect_sorted(
        deduplicate(rows * 2 + [(None, "a", "aa")] * 2)
    ) == collect_sorted(deduplicate(rows))
