"""Shared query inputs and their reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.bias import BiasModel
from halfstar.operators.ratings import filter_usable
from halfstar.operators.split import Holdout, stratified_holdout
from halfstar.sources.store import TableStore
from halfstar.sources.tables import (
    compute_files_fingerprint,
    load_table,
    repartition_if_small,
)

# Session config key for the folder where the standard split is cached across queries.
SPLIT_FOLDER_KEY = "spark.halfstar.splitFolder"


def load_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of ``ratings`` that are valid for modeling."""
    return filter_usable(load_table(spark, data_dir, "ratings"))


def load_ratings_for_split(
    spark: SparkSession, data_dir: str, dated: bool = False
) -> DataFrame:
    """Load ``ratings``, repartitioning small inputs to parallelize row hashing.

    A split stores every column, so ``rated_at`` is dropped unless ``dated`` is set.
    """
    ratings = load_table(spark, data_dir, "ratings")
    return repartition_if_small(
        ratings if dated else ratings.drop("rated_at"), "rating_id"
    )


def get_standard_split(spark: SparkSession, data_dir: str) -> Holdout:
    """Return the 90/10 holdout split used to evaluate all models.

    If a split folder is configured, the split is cached there, keyed by the fingerprint of the
    ratings files.
    """
    ratings = load_ratings_for_split(spark, data_dir)
    folder = spark.conf.get(SPLIT_FOLDER_KEY, None)
    if folder is None:
        return stratified_holdout(ratings)
    store = TableStore(
        spark,
        f"{folder}/{compute_files_fingerprint(load_table(spark, data_dir, 'ratings'))}",
    )
    if not store.exists():
        store.commit({"rows": stratified_holdout(ratings).rows}, version=0)
    return Holdout(store.read("rows"), ratings.columns)


def split_and_fit(
    spark: SparkSession, data_dir: str, lam: float
) -> tuple[Holdout, BiasModel]:
    """Return the standard split and a bias model fitted on its training set."""
    split = get_standard_split(spark, data_dir)
    return split, BiasModel.fit(split.train, lam)


ON_SCALE_SQL = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"

IS_USABLE_SQL = f"user_id IS NOT NULL AND item_id IS NOT NULL AND {ON_SCALE_SQL}"

USABLE_CTE = f"usable AS (SELECT * FROM ratings WHERE {IS_USABLE_SQL})"

FEED_CTE = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE_SQL})"

GRID_CTE = (
    "grid AS (SELECT CAST(step AS DOUBLE) / 4 AS lam FROM range(41) AS steps(step))"
)

GENRES_CTE = """item_genres AS (
    SELECT DISTINCT item_id, trim(piece, ' ') AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')"""


def split_ctes(source: str = "usable", seed: int = 1, prefix: str = "") -> str:
    """Build the ``drawn``, ``divided``, ``train`` and ``test`` CTEs, each named with ``prefix``."""
    return f"""{prefix}cuts AS (
        SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut
        FROM {source}),
    {prefix}drawn AS MATERIALIZED (
        SELECT *,
            row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id), rating_id)
                <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held
        FROM (
            SELECT *, CAST(greatest(1, (SELECT count(*) FROM {prefix}cuts WHERE cut < rating))
                AS INTEGER) AS stratum
            FROM {source})),
    {prefix}divided AS MATERIALIZED (
        SELECT *, if(held AND NOT user_unseen AND NOT item_unseen, 'test', 'train') AS split
        FROM (
            SELECT *,
                bool_and(held) OVER (PARTITION BY user_id) AS user_unseen,
                bool_and(held) OVER (PARTITION BY item_id) AS item_unseen
            FROM {prefix}drawn)),
    {prefix}train AS (
        SELECT rating_id, user_id, item_id, rating FROM {prefix}divided WHERE split = 'train'),
    {prefix}test AS (
        SELECT rating_id, user_id, item_id, rating FROM {prefix}divided WHERE split = 'test')"""


SPLIT_CTES = f"{USABLE_CTE}, {split_ctes()}"


def fit_ctes(source: str, lams_sql: str, prefix: str = "") -> str:
    """Build the ``item_fit`` and ``user_fit`` CTEs on ``source``, per lambda in ``lams_sql``."""
    return f"""{prefix}item_fit AS MATERIALIZED (
        SELECT lam, mu, item_id, times_rated,
            (rating_sum - times_rated * mu) / (times_rated + lam) AS item_effect
        FROM (
            SELECT item_id, count(*) AS times_rated, sum(rating) AS rating_sum,
                (SELECT avg(rating) FROM {source}) AS mu,
                unnest((SELECT list(CAST(lam AS DOUBLE)) FROM ({lams_sql}) AS strengths(lam))) AS lam
            FROM {source} GROUP BY item_id)),
    {prefix}user_fit AS MATERIALIZED (
        SELECT lam, user_id, count(*) AS n_ratings,
            sum(rating - mu - item_effect) / (count(*) + lam) AS user_effect
        FROM {source} JOIN {prefix}item_fit USING (item_id) GROUP BY lam, user_id)"""


def predictions_sql(source: str, prefix: str = "") -> str:
    """Build a subquery adding effects and ``prediction`` per lambda to rows with known ids."""
    return f"""(
        SELECT *, mu + item_effect + user_effect AS prediction
        FROM {source}
        JOIN {prefix}item_fit USING (item_id) JOIN {prefix}user_fit USING (lam, user_id))"""


def curve_ctes(prefix: str = "") -> str:
    """Build the CTEs for ``curve``: each model's test RMSE at each lambda in ``grid``."""
    return f"""{fit_ctes(f"{prefix}train", "SELECT lam FROM grid", prefix)},
    {prefix}curve AS MATERIALIZED (
        SELECT lam,
            sqrt(avg((rating - mu) ** 2)) AS rmse_mean,
            sqrt(avg((rating - mu - item_effect) ** 2)) AS rmse_item,
            sqrt(avg((rating - prediction) ** 2)) AS rmse_item_user
        FROM grid LEFT JOIN {predictions_sql(f"{prefix}test", prefix)} USING (lam)
        GROUP BY lam)"""


def best_lam_sql(score_col: str, prefix: str = "") -> str:
    """Build a subquery for the smallest lambda minimizing ``score_col``, or 0 without scores."""
    return (
        f"(SELECT lam FROM {prefix}curve ORDER BY round({score_col}, 12), lam LIMIT 1)"
    )


CURVE_CTES = f"{SPLIT_CTES}, {GRID_CTE}, {curve_ctes()}"

# Test set predictions, without regularization and with the default lambda.
_SCORED_CTE = f"scored AS {predictions_sql('test')}"
RAW_TEST_CTES = f"{SPLIT_CTES}, {fit_ctes('train', 'SELECT 0')}, {_SCORED_CTE}"
TEST_CTES = f"{SPLIT_CTES}, {fit_ctes('train', 'SELECT 3')}, {_SCORED_CTE}"

# The model fitted on all usable ratings with the default lambda.
FULL_FIT_CTES = f"{USABLE_CTE}, {fit_ctes('usable', 'SELECT 3')}"

# Feed predictions from that model; effects default to 0 for unknown ids.
SCORED_FEED_CTES = f"""{FULL_FIT_CTES}, {FEED_CTE},
    scored_feed AS (
        SELECT *, mu + coalesce(item_effect, 0) + coalesce(user_effect, 0) AS prediction
        FROM (
            SELECT feed.*, item_effect, user_effect, (SELECT avg(rating) FROM usable) AS mu
            FROM feed LEFT JOIN item_fit USING (item_id) LEFT JOIN user_fit USING (user_id)))"""
