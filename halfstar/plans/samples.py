"""Queries that sample users and movies and show the sparsity of the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sampling
from halfstar.operators.sampling import SAMPLE_SIZE
from halfstar.sources.tables import load_table

_SAMPLE_CTES = """
    users AS MATERIALIZED (
        SELECT CAST(row_number() OVER (ORDER BY md5('1:' || user_id)) AS INTEGER) AS user_pos, *
        FROM (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL)
        ORDER BY user_pos LIMIT 100),
    histories AS MATERIALIZED (SELECT * FROM ratings SEMI JOIN users USING (user_id)),
    items AS MATERIALIZED (
        SELECT CAST(row_number() OVER (ORDER BY md5('1:' || item_id)) AS INTEGER) AS item_pos, *
        FROM (SELECT DISTINCT item_id FROM histories WHERE item_id IS NOT NULL)
        ORDER BY item_pos LIMIT 100)"""


def sample_users(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Return a deterministic uniform sample of users, without replacement."""
    return sampling.sample_users(load_table(spark, data_dir, "ratings"), size, seed)


SAMPLE_USERS_SQL = f"WITH {_SAMPLE_CTES} SELECT * FROM users"


def filter_members(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Return all ratings by the sampled users."""
    ratings = load_table(spark, data_dir, "ratings")
    return sampling.filter_members(
        ratings, sampling.collect_sampled_user_ids(ratings, size, seed)
    )


FILTER_MEMBERS_SQL = f"WITH {_SAMPLE_CTES} SELECT * FROM histories"


def sample_items(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Return a deterministic uniform sample of the movies rated by the sampled users."""
    ratings = load_table(spark, data_dir, "ratings")
    user_ids = sampling.collect_sampled_user_ids(ratings, size, seed)
    return sampling.sample_items(ratings, user_ids, size, seed).drop("raters")


SAMPLE_ITEMS_SQL = f"WITH {_SAMPLE_CTES} SELECT * FROM items"


def sparsity_grid(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Return one row per sampled user and sampled movie, flagging whether a rating exists."""
    return sampling.sparsity_grid(
        load_table(spark, data_dir, "ratings"), size, size, seed
    )


SPARSITY_GRID_SQL = f"""
    WITH {_SAMPLE_CTES}
    SELECT user_pos, item_pos, user_id, item_id, coalesce(rated, false) AS rated
    FROM (SELECT *, unnest((SELECT list(items) FROM items), recursive := true) FROM users)
    LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS rated FROM histories)
        USING (user_id, item_id)"""


def presence_pivot(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    seed: int = 1,
    by_id: bool = False,
) -> DataFrame:
    """Pivot the sparsity grid into a matrix with a row per user and a column per movie."""
    return sampling.pivot_presence_matrix(
        sparsity_grid(spark, data_dir, size, seed), "user", size, by_id
    )


def presence_transpose(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    seed: int = 1,
    by_id: bool = False,
) -> DataFrame:
    """Pivot the sparsity grid into a matrix with a row per movie and a column per user."""
    return sampling.pivot_presence_matrix(
        sparsity_grid(spark, data_dir, size, seed), "item", size, by_id
    )


def _presence_matrix_sql(rows: str, columns: str) -> str:
    pivot_exprs = ", ".join(
        f"max(1) FILTER (rated AND {columns}_pos = {position}) AS {columns}_{position}"
        for position in range(1, SAMPLE_SIZE + 1)
    )
    return f"SELECT {rows}_pos, {rows}_id, {pivot_exprs} FROM ({SPARSITY_GRID_SQL}) GROUP BY ALL"


PRESENCE_PIVOT_SQL = _presence_matrix_sql("user", "item")

PRESENCE_TRANSPOSE_SQL = _presence_matrix_sql("item", "user")
