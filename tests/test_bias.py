"""Tests for the bias model and its tuning against hand-computed values and NumPy references."""

import random

import numpy as np
import pandas as pd
import pytest

from halfstar.functions.metrics import rmse
from halfstar.functions.scale import RATING_VALUES
from halfstar.operators import charts, tuning
from halfstar.operators.bias import BiasModel, ItemTotals
from halfstar.operators.joint import fit_jointly
from halfstar.operators.split import stratified_holdout
from halfstar.operators.trials import Trials, lambda_grid
from halfstar.plans.common import get_standard_split, load_usable_ratings
from halfstar.plans.effects import joint_effects
from halfstar.plans.scores import refine_lambda
from tests.support import create_ratings_df, get_sample_data_dir, collect_sorted

TRAIN = [
    *[(1, 10, 5), (1, 20, 4), (1, 30, 5)],
    *[(2, 10, 4), (2, 20, 2)],
    *[(3, 10, 3), (3, 20, 3), (3, 40, 2)],
]
TEST = [(2, 30, 4), (1, 40, 3.5), (3, 30, 3.5)]


@pytest.fixture(scope="module")
def example(spark):
    return Trials.of_sets(
        create_ratings_df(spark, TRAIN), create_ratings_df(spark, TEST)
    )


def reference_rmse(train, test, lam):
    def compute_regularized_effects(residuals, key):
        groups = residuals.groupby(train[key])
        return groups.sum() / (groups.size() + lam)

    mu = train.rating.mean()
    item_effects = compute_regularized_effects(train.rating - mu, "item_id")
    user_effects = compute_regularized_effects(
        train.rating - mu - train.item_id.map(item_effects), "user_id"
    )
    predictions = (
        mu
        + test.item_id.map(item_effects).fillna(0)
        + test.user_id.map(user_effects).fillna(0)
    )
    return np.sqrt(((test.rating - predictions) ** 2).mean())


@pytest.mark.parametrize(
    ("lam", "items", "users", "predictions"),
    [
        (0, [0.5, -0.5, 1.5, -1.5], [2 / 3, -1 / 2, -1 / 3], [9 / 2, 8 / 3, 14 / 3]),
        (
            1,
            [0.375, -0.375, 0.75, -0.75],
            [11 / 16, -1 / 3, -7 / 16],
            [47 / 12, 55 / 16, 61 / 16],
        ),
    ],
)
def test_worked_example(spark, lam, items, users, predictions):
    model = BiasModel.fit(create_ratings_df(spark, TRAIN), lam)
    predictions_df = model.predict(create_ratings_df(spark, TEST)).select(
        "rating_id", "prediction"
    )
    assert model.mu == 3.5
    assert [row[1] for row in collect_sorted(model.items.rows)] == pytest.approx(items)
    assert [row[1] for row in collect_sorted(model.users.rows)] == pytest.approx(users)
    assert [row[1] for row in collect_sorted(predictions_df)] == pytest.approx(
        predictions
    )


def test_worked_example_scores(example):
    scores = example.scores()
    assert [
        (row[2], row[4]) for row in collect_sorted(tuning.build_score_table(scores))
    ] == [
        (None, "0.288675"),
        (None, "1.354006"),
        (None, "0.876652"),
        (1.5, "0.150632"),
    ]
    assert tuning.collect_best_lams(scores, "rmse_item", "rmse_item_user") == (8, 1.5)


def test_predictions_are_unclipped_and_null_for_unseen_ids(spark):
    model = BiasModel.fit(create_ratings_df(spark, TRAIN), lam=0)
    predictions_df = model.predict(
        create_ratings_df(spark, [(1, 30, 5), (9, 30, 5), (None, None, 5)])
    )
    assert collect_sorted(
        predictions_df.select("rating_id", "prediction", "fallback_prediction")
    ) == [
        (1, pytest.approx(17 / 3), pytest.approx(17 / 3)),
        (2, None, 5),
        (3, None, 3.5),
    ]
    assert predictions_df.selectExpr(rmse("rating - prediction")).first()[0] is None


def test_mathematically_equal_effects_are_identical_doubles(spark):
    # With mu = 10/3 and lam = 3, items 1 and 2 both have an effect of 1/6.
    ratings_by_item = {1: [4], 2: [4, 4, 4, 3, 3], 3: [3, 3, 2]}
    totals = ItemTotals.of(
        create_ratings_df(
            spark, [(1, i, r) for i in ratings_by_item for r in ratings_by_item[i]]
        )
    )
    first, second, _ = (row[1] for row in collect_sorted(totals.effects(lam=3).rows))
    assert first == second == pytest.approx(1 / 6)


def test_constant_ratings_yield_zero_lambda_and_single_histogram_bin(spark):
    split = stratified_holdout(
        create_ratings_df(spark, [(n % 7, n % 5, 3.5) for n in range(100)])
    )
    trials = Trials.of(split.rows)
    assert collect_sorted(tuning.find_best_lambdas(trials.scores())) == [
        ("item", 0, 0, True),
        ("item_user", 0, 0, True),
    ]
    assert collect_sorted(charts.effect_histogram(trials.train_totals())) == [
        (0, -0.05, 0.05, 5)
    ]


def test_grid_scores_match_separate_fits_with_user_skew_and_unseen_ids(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(300) * (n % 2), rng.randrange(300), rng.choice(RATING_VALUES))
        for n in range(900)
    ]
    train, test = create_ratings_df(spark, rows[:700]), create_ratings_df(
        spark, rows[700:]
    )
    grid = lambda_grid(0, 2.2, 0.1)
    scores = Trials.of_sets(train, test).scores(grid).select("lam", "rmse_item_user")
    train, test = train.toPandas(), test.toPandas()
    expected = {lam: reference_rmse(train, test, lam) for lam in grid}
    assert dict(collect_sorted(scores)) == pytest.approx(expected, rel=1e-12)


def test_grid_without_zero_still_reports_baselines(example):
    score_table = tuning.build_score_table(
        example.scores(tuning.with_zero_lam([1, 50])), [1, 50]
    )
    assert [(row[2], row[4]) for row in collect_sorted(score_table)][2:] == [
        (None, "0.876652"),
        (1, "0.190181"),
    ]


def test_lambda_grid():
    assert lambda_grid() == tuple(n / 4 for n in range(41))
    assert lambda_grid(0.1, 0.3, 0.1) == (0.1, 0.2, 0.3)
    with pytest.raises(ValueError):
        lambda_grid(step=0)


@pytest.mark.parametrize("grid", [[], [1, 1], [-1], [float("nan")]])
def test_invalid_grids_are_rejected(example, grid):
    with pytest.raises(ValueError):
        example.scores(grid)


def test_lambda_search_matches_or_beats_fine_grid(spark):
    split = get_standard_split(spark, get_sample_data_dir("sf0.001"))
    train = split.train.toPandas()
    test = split.test.toPandas()
    lam, score = refine_lambda(spark, get_sample_data_dir("sf0.001")).first()
    assert score == pytest.approx(reference_rmse(train, test, lam), rel=1e-10)
    assert (
        score
        <= min(reference_rmse(train, test, x) for x in np.geomspace(1, 101, 1000) - 1)
        + 1e-6
    )


def test_lambda_search_reaches_upper_bound(spark):
    train = create_ratings_df(spark, [(1, 1, 5), (2, 2, 1)])
    trials = Trials.of_sets(train, create_ratings_df(spark, [(1, 1, 1)]))
    assert tuning.search_lambda(trials)[0] == 100


def solve_exact_joint_effects(ratings, lam):
    design = pd.get_dummies(
        ratings[["item_id", "user_id"]], columns=["item_id", "user_id"]
    )
    design = design.to_numpy(float)
    regularized_gram = design.T @ design + lam * np.eye(design.shape[1])
    return np.linalg.solve(
        regularized_gram, design.T @ (ratings.rating - ratings.rating.mean())
    )


def test_joint_effects_match_regularized_least_squares(spark, odd_data):
    expected = solve_exact_joint_effects(
        load_usable_ratings(spark, odd_data).toPandas(), lam=3
    )
    actual = [
        effect for _, _, _, effect in collect_sorted(joint_effects(spark, odd_data))
    ]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_joint_fit_reports_non_convergence_and_error_bound(
    spark, as_if_huge, odd_data, caplog
):
    ratings = load_usable_ratings(spark, odd_data)
    fit = fit_jointly(ratings, max_iterations=2)
    errors = [
        row[3] for row in collect_sorted(fit.effects)
    ] - solve_exact_joint_effects(ratings.toPandas(), 3)
    assert not fit.converged and "has not converged" in caplog.text
    assert 1e-3 < np.abs(errors).max() <= fit.error_bound
