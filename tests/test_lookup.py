"""Test that joins and rankings return the same rows at any scale and handle key skew."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, ReusableFacts, attach
from halfstar.operators.ordering import with_running_sums, top_k
from halfstar.session import BROADCAST_LIMIT
from tests.support import get_physical_plan, settings, collect_sorted


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third are duplicates with key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key"
    return spark.range(0, 3000, numPartitions=12).selectExpr(key_expr, "id % 3 AS fact")


@pytest.fixture
def names(spark):
    return spark.range(0, 200, 2).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_huge, facts, names, how):
    joined = attach(facts, Lookup.build(names, "key"), how=how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert collect_sorted(joined) == collect_sorted(facts.join(names, "key", how))


@pytest.mark.parametrize("hot", ["key = 0", "key IS NULL"])
def test_hot_key_is_distributed_across_partitions(spark, as_if_huge, facts, names, hot):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = attach(facts, Lookup.build(names, "key"))
        partition_counts = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.expr(f"count_if({hot})"))
            .collect()
        )
    assert sum(n for _, n in partition_counts) >= 1000
    assert max(n for _, n in partition_counts) < 400


def test_repeated_joins_shuffle_facts_only_once(as_if_huge, facts, names):
    with ReusableFacts(facts) as reusable_facts:
        for table in (names, names.where("key < 100")):
            joined = reusable_facts.attach(Lookup.build(table, "key"))
            assert get_physical_plan(joined).count("ENSURE_REQUIREMENTS") == 1
            assert collect_sorted(joined) == collect_sorted(
                facts.join(table, "key", "left")
            )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, names):
    plan = get_physical_plan(attach(facts, Lookup.measure(names, "key")))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "value", ["repeat('x', 10000)", "array_repeat(repeat('x', 100), 100)"]
)
def test_large_values_count_toward_broadcast_limit(spark, value):
    small_lookup, large_lookup = (
        Lookup.build(spark.range(n).selectExpr(f"{value} AS value")) for n in (1, 3)
    )
    with settings(spark, {BROADCAST_LIMIT.key: "20000"}):
        assert small_lookup.fits_broadcast() and not large_lookup.fits_broadcast()


def test_running_sums_accumulate_across_range_partitions(spark, as_if_huge):
    actual = with_running_sums(
        spark.range(500), ["-(id % 7)", "id"], position="1", total="id"
    )
    ids = sorted(range(500), key=lambda n: (-(n % 7), n))
    assert collect_sorted(actual) == sorted(zip(ids, range(1, 501), accumulate(ids)))


@pytest.mark.parametrize("k", [0, 2, 100])
def test_top_k_ranks_rows_in_sort_order(spark, k):
    assert (
        collect_sorted(top_k(spark.range(5), ["-id"], k))
        == list(enumerate([4, 3, 2, 1, 0], start=1))[:k]
    )
