"""Deterministic sampling of users and items, and sparsity matrices built from the samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.draws import seeded_md5
from halfstar.functions.sql import bigint_array, is_in, aliased_columns
from halfstar.operators.ordering import top_k
from halfstar.sources.scratch import checkpoint

SAMPLE_SIZE = 100


def sample_users(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Return ``(user_pos, user_id)`` for up to ``size`` users with the smallest seeded hashes."""
    users = ratings.select("user_id").where("user_id IS NOT NULL").distinct()
    return _sample_ids(users, "user", size, seed)


def collect_sampled_user_ids(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = 1
) -> list[int]:
    """Collect the ids from ``sample_users`` in sample order."""
    return [
        user_id for _, user_id in sorted(sample_users(ratings, size, seed).collect())
    ]


def filter_members(ratings: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Return all rows for the given users. The predicate is pushed down to the scan."""
    return ratings.where(is_in("user_id", user_ids))


def sample_items(
    ratings: DataFrame, user_ids: Sequence[int], size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Sample ``size`` items rated by the given users, as ``(item_pos, item_id, raters)``."""
    candidates = (
        filter_members(ratings, user_ids)
        .where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(*aliased_columns(raters="collect_set(user_id)"))
    )
    return _sample_ids(candidates, "item", size, seed)


def sparsity_grid(
    ratings: DataFrame,
    n_users: int = SAMPLE_SIZE,
    n_items: int = SAMPLE_SIZE,
    seed: int = 1,
) -> DataFrame:
    """Return one row per sampled user and sampled item, with a ``rated`` flag."""
    user_ids = collect_sampled_user_ids(ratings, n_users, seed)
    return (
        sample_items(ratings, user_ids, n_items, seed)
        .selectExpr("*", f"posexplode({bigint_array(user_ids)}) AS (pos, user_id)")
        .selectExpr(
            "pos + 1 AS user_pos",
            "item_pos",
            "user_id",
            "item_id",
            "array_contains(raters, user_id) AS rated",
        )
    )


def pivot_presence_matrix(
    grid: DataFrame,
    row_entity: str = "user",
    width: int = SAMPLE_SIZE,
    by_id: bool = False,
) -> DataFrame:
    """Pivot a sparsity grid to wide format, with 1 where a rating exists and null elsewhere.

    With ``row_entity="user"`` the columns are ``item_1`` to ``item_<width>`` by sample position, or
    ``item_<id>`` in the same order if ``by_id`` is set. ``row_entity="item"`` gives the transpose.
    """
    col_entity = {"user": "item", "item": "user"}[row_entity]
    suffix_col, suffixes = f"{col_entity}_pos", range(1, width + 1)
    if by_id:
        grid = checkpoint(grid)
        suffix_col = f"{col_entity}_id"
        sampled = grid.select(f"{col_entity}_pos", suffix_col).distinct().collect()
        suffixes = [entity_id for _, entity_id in sorted(sampled)]
    pivot_values = [f"{col_entity}_{suffix}" for suffix in suffixes]
    return (
        grid.select(
            "*", *aliased_columns(heading=f"concat('{col_entity}_', {suffix_col})")
        )
        .groupBy(f"{row_entity}_pos", f"{row_entity}_id")
        .pivot("heading", pivot_values)
        .agg(F.expr("max(IF(rated, 1, NULL))"))
    )


def _sample_ids(candidates: DataFrame, entity: str, size: int, seed: int) -> DataFrame:
    hashed = candidates.select(
        "*", *aliased_columns(draw=seeded_md5(seed, [f"{entity}_id"]))
    )
    return top_k(hashed, ("draw", f"{entity}_id"), size, place=f"{entity}_pos").drop(
        "draw"
    )
