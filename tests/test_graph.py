"""Compare k-cores, connected components and item pairs with Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice, permutations
from unittest.mock import patch

import numpy as np
import pytest

from halfstar.operators import graph
from halfstar.operators.bias import BiasModel
from halfstar.operators.cooccurrence import Tile, reduce_pairs, select_pairs
from halfstar.plans.common import load_usable_ratings
from halfstar.plans.structure import rating_components
from halfstar.session import ROWS_PER_TASK
from tests.support import (
    create_ratings_df,
    get_sample_data_dir,
    settings,
    collect_sorted,
)


def reference_connected_components(pairs):
    adjacency = defaultdict(set)
    for user, item in pairs:
        adjacency["user", user].add(("item", item))
        adjacency["item", item].add(("user", user))
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        users = [node_id for kind, node_id in component if kind == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return sorted(rows)


def test_connected_components_match_reference(spark, odd_data):
    for data_dir in (odd_data, get_sample_data_dir("sf0.01")):
        pairs = collect_sorted(
            load_usable_ratings(spark, data_dir).select("user_id", "item_id")
        )
        assert collect_sorted(
            rating_components(spark, data_dir)
        ) == reference_connected_components(pairs)


def test_connected_components_handle_long_chains(spark):
    pairs = [
        (n, n + step) for n in range(600) for step in (0, 1) if (n, step) != (400, 1)
    ]
    ratings = create_ratings_df(spark, [(user, item, 3) for user, item in pairs])
    assert collect_sorted(
        graph.find_connected_components(ratings)
    ) == reference_connected_components(pairs)


def test_dense_core_prunes_chain_and_counts_duplicate_edges_once(spark):
    block = [(user, item, 3) for user in (1, 2) for item in (1, 2)] + [(1, 1, 5)]
    chain = [(n + 1, n + step, 3) for n in range(2, 7) for step in (0, 1)] + [(7, 7, 4)]
    core = graph.extract_dense_core(
        create_ratings_df(spark, block + chain), min_items=2, min_users=2
    )
    assert [row[1:4] for row in collect_sorted(core)] == block


def reference_k_core(pairs, k):
    while True:
        user_degrees, item_degrees = Counter(user for user, _ in pairs), Counter(
            item for _, item in pairs
        )
        retained_pairs = [
            (user, item)
            for user, item in pairs
            if min(user_degrees[user], item_degrees[item]) >= k
        ]
        if retained_pairs == pairs:
            return pairs
        pairs = retained_pairs


def test_dense_core_prunes_long_banded_graph_in_few_iterations(spark):
    band = [(n, n + step) for n in range(2000) for step in range(4)]
    block = [(user, item) for user in range(-3, 0) for item in range(-3, 0)]
    ratings = create_ratings_df(spark, [(*pair, 3) for pair in block + band])
    with patch.object(graph, "_without", wraps=graph._without) as prune_spy:
        core = graph.extract_dense_core(ratings, min_items=3, min_users=3)
    assert collect_sorted(core.select("user_id", "item_id")) == block
    assert prune_spy.call_count <= 3


def test_dense_core_matches_reference_across_partitions(spark):
    rng = random.Random(1)
    pairs = sorted({(rng.randrange(90), rng.randrange(90)) for _ in range(360)})
    with settings(spark, {ROWS_PER_TASK.key: "100"}):
        core = graph.extract_dense_core(
            create_ratings_df(spark, [(*pair, 3) for pair in pairs]), 3, 3
        )
    assert (
        collect_sorted(core.select("user_id", "item_id"))
        == reference_k_core(pairs, 3)
        != []
    )


def generate_item_user_values(seed):
    """Return ``{item: {user: value}}`` where all users rate item 0 and five rate most items."""
    rng = random.Random(seed)
    values = defaultdict(dict)
    for user in range(60):
        for item in {0, *rng.sample(range(30), 22 if user < 5 else rng.randrange(5))}:
            values[item][user] = rng.gauss()
    return values


def create_entries_df(spark, values):
    return spark.createDataFrame(
        [
            (user, item, value)
            for item in values
            for user, value in values[item].items()
        ],
        "user_id bigint, item_id bigint, value double",
    )


@pytest.mark.parametrize("min_common", [1, 4])
def test_pair_sums_with_hubs_split_items_and_split_lists(spark, as_if_huge, min_common):
    values = generate_item_user_values(min_common)
    expected = {}
    for a, b in permutations(values, 2):
        co_ratings = [
            (values[a][user], values[b][user])
            for user in values[a].keys() & values[b].keys()
        ]
        if len(co_ratings) >= min_common:
            sums = map(sum, zip(*((x * y, x * x, y * y) for x, y in co_ratings)))
            expected[a, b] = pytest.approx((len(co_ratings), *sums))
    entries = create_entries_df(spark, values)
    actual = collect_sorted(
        select_pairs(entries, min_common, lambda tile, pairs: pairs, list_size=6)
    )
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )


def create_dense_pairs_with_isolated_users(spark, n_users, n_items, n_loners):
    cells = spark.range(n_users * n_items)
    dense_pairs = cells.selectExpr(f"-1 - id % {n_users}", f"id DIV {n_users}")
    single_item_users = spark.range(n_loners * n_items).selectExpr(
        "id", f"id DIV {n_loners}"
    )
    return dense_pairs.union(single_item_users).toDF("user_id", "item_id")


def reference_neighbours(values, k, min_common, excluded_pairs=()):
    """Yield each item's top-k neighbours by brute force from a user-item matrix (NaN if unrated)."""
    for item, item_values in enumerate(values.T):
        co_rated = ~np.isnan(values + item_values[:, None])
        x, y, n = (
            np.where(co_rated, item_values[:, None], 0),
            np.where(co_rated, values, 0),
            co_rated.sum(axis=0),
        )
        norms = np.sqrt((x * x).sum(axis=0) * (y * y).sum(axis=0))
        scores = ((x * y).sum(axis=0) / np.maximum(norms, 1e-12) * n / (n + 20)).round(
            12
        )
        scores[(norms < 1e-12) | (n < min_common) | (np.arange(len(n)) == item)] = 0
        ranked = (
            y
            for y in np.argsort(-scores, kind="stable")
            if (item, y) not in excluded_pairs
        )
        yield from (
            (item, neighbour)
            for neighbour in islice(ranked, k)
            if scores[neighbour] > 0
        )


HUB_VALUE_GENERATORS = {
    "random": lambda rng, shape: rng.normal(size=shape),
    "tied": lambda rng, shape: rng.integers(-1, 2, shape) * 0.3,
    "equal": lambda rng, shape: np.full(shape, 0.7),
    "vanishing": lambda rng, shape: rng.normal(size=shape) * 1e-16,
}


def generate_skewed_ratings(spark, n_heavy):
    """Return a skewed user-item matrix (NaN if unrated) and a DataFrame of its non-NaN entries."""
    rng = np.random.default_rng(2)
    values = rng.normal(size=(n_heavy + 100, 1300))
    probabilities = np.r_[[0.9] * n_heavy, [0.02] * 100][:, None] + (
        np.arange(1300) < 5
    )
    values[rng.random(values.shape) > probabilities] = np.nan
    entries = defaultdict(dict)
    for user, item in np.argwhere(~np.isnan(values)).tolist():
        entries[item][user] = float(values[user, item])
    return values, create_entries_df(spark, entries)


parametrize_heavy_users = pytest.mark.parametrize(
    "n_heavy, rows_per_task",
    [(7, 2_000_000), (7, 2000), (90, 2_000_000), (90, 14_000)],
    ids=["whole", "split", "many hubs", "more than fit"],
)


def reference_neighbour_adjustment(values, user, item):
    """Return the regularized, similarity-weighted mean of the user's values for other items.

    Similarity to ``item`` is computed over all users who rated both items.
    """
    rated = [
        other for other in np.flatnonzero(~np.isnan(values[user])) if other != item
    ]
    co_rated = ~np.isnan(values[:, rated] + values[:, [item]])
    x = np.where(co_rated, values[:, [item]], 0)
    y = np.where(co_rated, values[:, rated], 0)
    n = co_rated.sum(axis=0)
    norms = np.sqrt((x * x).sum(axis=0) * (y * y).sum(axis=0))
    weights = ((x * y).sum(axis=0) / np.maximum(norms, 1e-12) * n / (n + 20)).clip(
        0
    ) * (n >= 5)
    return weights @ values[user, rated] / (1 + weights.sum())


def fit_constant_model(entries):
    return BiasModel.fit(
        entries.selectExpr("user_id", "item_id", "3D AS rating"), lam=3
    )


def test_hubs_pair_requested_item_only_with_items_rated_by_requesting_users(spark):
    edges = create_dense_pairs_with_isolated_users(
        spark, n_users=70, n_items=1500, n_loners=1
    )
    entries = edges.selectExpr("*", "1D AS value")
    requests = spark.range(1500).selectExpr(
        "id AS user_id", "(id + 1) % 1500 AS item_id"
    )
    pairs = reduce_pairs(entries, 5, Tile.named_pairs, asked=requests).reduced
    actual = collect_sorted(pairs.select("item_y", "item_x", "n_common"))
    assert actual == [(item, (item + 1) % 1500, 70) for item in range(1500)]
