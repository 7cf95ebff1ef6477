"""Compare splits and samples with a sort-based reference implementation."""

import hashlib
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from halfstar.functions.scale import RATING_VALUES
from halfstar.operators import sampling, split, stratified
from halfstar.plans.splits import approx_holdout_split
from tests.support import create_ratings_df, get_sample_data_dir, collect_sorted


def seeded_hash(seed, key):
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


def generate_random_ratings(n):
    rng = random.Random(n)
    return [
        (rng.randrange(n // 3), rng.randrange(n // 3), rng.choice(RATING_VALUES))
        for _ in range(n)
    ]


def reference_holdout_ids(rows, fraction=Fraction(1, 10), seed=1):
    boundaries = np.unique(
        np.quantile([rating for _, _, rating in rows], [0, 0.25, 0.5, 0.75, 1])
    )
    strata = defaultdict(list)
    for rating_id, (_, _, rating) in enumerate(rows, start=1):
        strata[max(1, (boundaries < rating).sum())].append(rating_id)
    sorted_strata = [
        sorted(ids, key=lambda key: seeded_hash(seed, key)) for ids in strata.values()
    ]
    return {
        rating_id
        for ids in sorted_strata
        for rating_id in ids[: math.ceil(len(ids) * fraction)]
    }


def collect_holdout_ids(df):
    return {row.rating_id for row in df.where("held").collect()}


@pytest.mark.parametrize(
    "constants",
    [{}, {"_CELLS": 3}, {"_BAND_DEVIATIONS": 0}, {"_TICKET_DIGITS": 1}],
    ids=["one pass", "crowded cells", "missed band", "shared tickets"],
)
def test_count_based_sampling_matches_sort_based_reference(
    spark, monkeypatch, constants
):
    for name, value in constants.items():
        monkeypatch.setattr(stratified, name, value)
    rows = generate_random_ratings(2000)
    assert collect_holdout_ids(
        stratified.draw_stratified_samples(create_ratings_df(spark, rows))
    ) == reference_holdout_ids(rows)


def test_sampling_uses_fraction_and_seed_and_rejects_invalid_fraction(spark):
    rows = [(1, 1, 3.0)] * 100
    sampled_df = stratified.draw_stratified_samples(
        create_ratings_df(spark, rows), share=0.07, seeds=[9]
    )
    assert collect_holdout_ids(sampled_df) == reference_holdout_ids(
        rows, Fraction(7, 100), seed=9
    )
    with pytest.raises(ValueError, match="share"):
        stratified.draw_stratified_samples(create_ratings_df(spark, rows), share=1)


@pytest.mark.parametrize(
    ("counts", "cuts"),
    [
        ({}, []),
        ({3.0: 9}, [3.0]),
        ({1.0: 1, 2.0: 1, 3.0: 1, 5.0: 1}, [1.0, 1.75, 2.5, 3.5, 5.0]),
        ({1.0: 1, 4.0: 50, 5.0: 1}, [1.0, 4.0, 5.0]),
    ],
)
def test_computes_stratum_boundaries(counts, cuts):
    assert stratified.compute_stratum_boundaries(counts) == cuts


def test_holdout_preserves_all_rows_and_excludes_cold_start_ids_from_test_set(spark):
    ratings = create_ratings_df(spark, generate_random_ratings(600))
    splits = split.stratified_holdout(ratings)
    train = collect_sorted(splits.train)
    test = collect_sorted(splits.test)
    moved_to_train = collect_sorted(splits.moved_back)
    assert sorted(train + test) == collect_sorted(ratings)
    assert moved_to_train and {
        row[0] for row in test + moved_to_train
    } == collect_holdout_ids(splits.rows)
    for column in (1, 2):
        assert {row[column] for row in test} <= {row[column] for row in train}
    assert (
        collect_sorted(split.stratified_holdout(ratings.repartition(5, "rating")).test)
        == test
    )


def test_stable_holdout_keeps_assignments_when_rows_are_added(spark):
    rows = generate_random_ratings(900)
    subset_ids = collect_holdout_ids(
        split.stable_holdout(create_ratings_df(spark, rows[:300])).rows
    )
    full_ids = collect_holdout_ids(
        split.stable_holdout(create_ratings_df(spark, rows)).rows
    )
    assert subset_ids and subset_ids == {
        rating_id for rating_id in full_ids if rating_id <= 300
    }


def test_stable_holdout_samples_about_ten_percent_per_rating_value(spark):
    pdf = (
        approx_holdout_split(spark, get_sample_data_dir("sf0.01")).toArrow().to_pandas()
    )
    for _, group in pdf.groupby("rating"):
        assert abs(group.held.sum() - len(group) / 10) <= 1 + 1.5 * math.sqrt(
            len(group)
        )
    train = pdf[~pdf.held]
    seen_in_train = pdf.user_id.isin(train.user_id) & pdf.item_id.isin(train.item_id)
    assert ((pdf.split == "test") == (pdf.held & seen_in_train)).all()


def test_sparsity_grid_matches_sort_based_reference(spark):
    rows = generate_random_ratings(300)
    rated_pairs = {(user, item) for user, item, _ in rows}
    users = sorted(
        {user for user, _ in rated_pairs}, key=lambda key: seeded_hash(4, key)
    )[:6]
    items = sorted(
        {i for user, i in rated_pairs if user in users},
        key=lambda key: seeded_hash(4, key),
    )[:5]
    assert collect_sorted(
        sampling.sparsity_grid(create_ratings_df(spark, rows), 6, 5, seed=4)
    ) == [
        (user_pos, item_pos, user, item, (user, item) in rated_pairs)
        for user_pos, user in enumerate(users, start=1)
        for item_pos, item in enumerate(items, start=1)
    ]
