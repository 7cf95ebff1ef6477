"""Plans for the unweighted user-movie graph: k-cores, connected components and audience overlap."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import graph
from halfstar.operators.neighbours import audience_pairs
from halfstar.plans.common import USABLE_CTE, load_usable_ratings

_LINKS_CTES = f"{USABLE_CTE}, links AS (SELECT DISTINCT user_id, item_id FROM usable)"


def dense_core(
    spark: SparkSession, data_dir: str, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Return the largest subset of ratings where every user and movie meets its minimum degree."""
    return graph.extract_dense_core(
        load_usable_ratings(spark, data_dir), min_items, min_users
    )


DENSE_CORE_SQL = f"""
    WITH RECURSIVE {_LINKS_CTES},
    peeled AS (
        SELECT user_id, item_id, false AS settled FROM links
        UNION ALL
        SELECT user_id, item_id, bool_and(stays) OVER ()
        FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                AND count(*) OVER (PARTITION BY item_id) >= 5 AS stays
            FROM peeled WHERE NOT settled)
        QUALIFY stays)
    SELECT * FROM usable SEMI JOIN (SELECT * FROM peeled WHERE settled) USING (user_id, item_id)"""


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components. Biases are only comparable within a component."""
    return graph.find_connected_components(load_usable_ratings(spark, data_dir))


def approx_audience_pairs(
    spark: SparkSession, data_dir: str, min_audience: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find movie pairs with similar audiences (Jaccard) for 'also watched' recommendations."""
    return audience_pairs(
        load_usable_ratings(spark, data_dir), min_audience, min_jaccard
    )


APPROX_AUDIENCE_PAIRS_SQL = f"""
    WITH {_LINKS_CTES},
    sized AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS audience FROM links QUALIFY audience >= 5)
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_common,
        count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY a.item_id, b.item_id, a.audience, b.audience
    HAVING jaccard >= 0.5"""
