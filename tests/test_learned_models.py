"""Tests for the accuracy of learned models on held-out data."""

import numpy as np
import pytest
from halfstar.operators import audiences
from halfstar.operators.bias import ItemTotals
from halfstar.operators.content import predict_content_effects
from tests.support import (
    create_df,
    create_ratings_df,
    collect_sorted,
)


def test_content_prediction_has_no_target_leakage(spark):
    movies = create_df(
        spark, "movies", [(n, None, f"Own {n}|Shared {n % 2}") for n in range(20)]
    )

    def predict_first_movie(rating):
        # Item 99 is not in the movies table; its rating keeps the global mean constant.
        rows = [
            (1, 0, rating),
            (1, 99, 6 - rating),
            *((1, n, 2 + n % 2 * 2) for n in range(1, 20)),
        ]
        return collect_sorted(
            predict_content_effects(
                ItemTotals.of(create_ratings_df(spark, rows)), movies
            )
        )[0][3]

    assert predict_first_movie(5) == pytest.approx(predict_first_movie(1), abs=1e-6)


def test_rarest_genre_affects_predictions_at_high_cardinality(spark):
    common_genres = "|".join(f"Common {n}" for n in range(1500))
    movies = create_df(
        spark,
        "movies",
        [(n, None, common_genres + "|Rare" * (n < 20)) for n in range(60)],
    )
    rows = [(user, n, 5 if n < 20 else 2) for n in range(60) for user in range(10)]
    totals = ItemTotals.of(create_ratings_df(spark, rows))
    predictions = collect_sorted(predict_content_effects(totals, movies, n_folds=2))
    assert min(row[3] for row in predictions[:20]) > max(
        row[3] for row in predictions[20:]
    )


def test_clustering_separates_users_who_differ_only_in_rare_genres(spark):
    rows = [(user, f"Common {n}", 0.0) for user in range(20) for n in range(300)]
    rows += [(user, f"Rare {user % 2}", 1.0) for user in range(20)]
    tastes = spark.createDataFrame(rows, "user_id bigint, genre string, taste double")
    assignments = collect_sorted(
        audiences.cluster_users_by_taste(
            spark.range(20).toDF("user_id"), tastes, n_clusters=2
        )
    )
    assert len({(user % 2, cluster) for user, cluster, _ in assignments}) == 2
    assert {cluster for _, cluster, _ in assignments} == {0, 1}


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    users = spark.range(3).toDF("user_id")
    tastes = users.selectExpr("user_id", "'Drama' AS genre", "0.5D AS taste")
    assert collect_sorted(audiences.cluster_users_by_taste(users, tastes)) == [
        (n, 0, 0) for n in range(3)
    ]
