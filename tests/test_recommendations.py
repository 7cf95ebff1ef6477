"""Compare top-N unrated items with a brute-force ranking of every user-item pair."""

import random

import pytest
from halfstar.operators.rankings import get_top_unrated_items
from tests.support import create_ratings_df, collect_sorted


@pytest.mark.parametrize("page_size", [4, 10, 1000])
def test_returns_top_unrated_items_for_any_history_length(spark, page_size):
    rng = random.Random(3)
    histories = [range(30), range(28), range(1, 30), range(8), []]
    histories += [rng.sample(range(30), rng.randrange(30)) for _ in range(20)]
    ratings = create_ratings_df(
        spark, [(u, i, 3) for u, items in enumerate(histories) for i in items]
    )
    users = spark.range(len(histories)).toDF("user_id")
    sort_orders = {"up": ["item_id"], "down": ["-item_id"]}

    recommendations = get_top_unrated_items(
        users, spark.range(30).toDF("item_id"), ratings, sort_orders, 3, page_size
    )
    assert collect_sorted(
        recommendations.select("ranker", "user_id", "place", "item_id")
    ) == [
        (ranker, user, rank, item)
        for ranker, ranking in (("down", range(29, -1, -1)), ("up", range(30)))
        for user, history in enumerate(histories)
        for rank, item in enumerate(
            [i for i in ranking if i not in history][:3], start=1
        )
    ]
