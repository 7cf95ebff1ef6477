"""Queries that load, parse, validate and merge the input tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.merge import Catalogue, CurrentRatings
from halfstar.operators.profiling import audit_data_quality
from halfstar.operators.ratings import attach_movie_metadata, with_status
from halfstar.plans.common import FEED_CTE, ON_SCALE_SQL, USABLE_CTE
from halfstar.sources.archives import unpack_archives
from halfstar.sources.lines import parse_movie_lines, parse_rating_lines
from halfstar.sources.scratch import create_scratch_folder
from halfstar.sources.tables import load_table


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load schema-validated ratings, each marked as usable or with its first failed check."""
    return with_status(load_table(spark, data_dir, "ratings"))


LOAD_DATASET_SQL = f"""
    SELECT *, CASE
        WHEN user_id IS NULL THEN 'no_user'
        WHEN item_id IS NULL THEN 'no_item'
        WHEN rating IS NULL THEN 'no_rating'
        WHEN {ON_SCALE_SQL} THEN 'usable'
        ELSE 'off_scale' END AS status
    FROM ratings"""


def audit_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the ratings and catalogue that would distort a fit or report."""
    return audit_data_quality(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")
    )


AUDIT_DATASET_SQL = f"""
    SELECT 'rows' AS check_name, count(*) AS n FROM ratings
    UNION ALL SELECT 'null_user', count(*) - count(user_id) FROM ratings
    UNION ALL SELECT 'null_item', count(*) - count(item_id) FROM ratings
    UNION ALL SELECT 'null_rating', count(*) - count(rating) FROM ratings
    UNION ALL SELECT 'null_time', count(*) - count(rated_at) FROM ratings
    UNION ALL SELECT 'off_scale_rating', count(*) FROM ratings WHERE NOT {ON_SCALE_SQL}
    UNION ALL SELECT 'unlisted_item', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id))
        FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (item_id)
    UNION ALL SELECT 'shared_title', count(*)
        FROM movies WHERE title IN (SELECT title FROM movies GROUP BY title HAVING count(*) > 1)"""


def scan_zip_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered lines from ratings.dat and movies.dat in each archive where they are intact."""
    return unpack_archives(load_table(spark, data_dir, "archives")).lines()


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating lines into typed columns, with null for malformed values."""
    return parse_rating_lines(load_table(spark, data_dir, "rating_lines")).drop("line")


PARSE_RATINGS_SQL = """
    SELECT line_id,
        if(f[1] SIMILAR TO ' *[0-9]{1,18} *', try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(f[2] SIMILAR TO ' *[0-9]{1,18} *', try_cast(f[2] AS BIGINT), NULL) AS item_id,
        if(f[3] SIMILAR TO ' *[0-9]+([.][0-9]+)? *', try_cast(f[3] AS DOUBLE), NULL) AS rating,
        make_timestamp(
            if(f[4] SIMILAR TO ' *[0-9]{1,10} *', try_cast(f[4] AS BIGINT), NULL) * 1000000
        ) AS rated_at
    FROM (
        SELECT line_id, if(len(string_split(line, '::')) = 4, string_split(line, '::'), NULL) AS f
        FROM rating_lines)"""


def parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalogue lines into a typed id and the unmodified title and genres."""
    return parse_movie_lines(load_table(spark, data_dir, "movie_lines")).drop("line")


PARSE_ITEMS_SQL = """
    SELECT line_id,
        if(f[1] SIMILAR TO ' *[0-9]{1,18} *', try_cast(f[1] AS BIGINT), NULL) AS item_id,
        coalesce(f[2], '') AS title,
        coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines)"""


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title and genres to every rating; both are null for movies not in the catalogue."""
    return attach_movie_metadata(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")
    )


ENRICH_RATINGS_SQL = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (item_id)"
)


def merge_rating_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert history and feed into a stored table; return the latest rating per user and movie."""
    current_ratings = CurrentRatings(spark, folder or create_scratch_folder(spark))
    current_ratings.merge_history(load_table(spark, data_dir, "ratings"))
    current_ratings.merge_feed(load_table(spark, data_dir, "rating_feed"))
    return current_ratings.read()


MERGE_RATING_FEED_SQL = f"""
    WITH {USABLE_CTE}, {FEED_CTE}
    SELECT * FROM (
        SELECT user_id, item_id, rating, rated_at, 'history' AS origin, rating_id AS origin_id
        FROM usable
        UNION ALL SELECT user_id, item_id, rating, rated_at, 'feed', event_id FROM feed)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY rated_at DESC NULLS LAST, origin, origin_id DESC) = 1"""


def merge_movie_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert movie updates into the stored catalogue and return it with a change status per row."""
    movies = load_table(spark, data_dir, "movies")
    catalogue = Catalogue(spark, folder or create_scratch_folder(spark))
    catalogue.merge_listing(movies)
    catalogue.merge_updates(load_table(spark, data_dir, "movie_updates"))
    return catalogue.compared_with(movies)


MERGE_MOVIE_UPDATES_SQL = """
    WITH winners AS (
        SELECT * FROM movie_updates WHERE item_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1)
    SELECT w.item_id, w.title, w.genres, CASE
        WHEN m.item_id IS NULL THEN 'added'
        WHEN w.title IS DISTINCT FROM m.title OR w.genres IS DISTINCT FROM m.genres THEN 'changed'
        ELSE 'same' END AS status
    FROM winners w LEFT JOIN movies m ON w.item_id = m.item_id
    UNION ALL SELECT *, 'same' FROM movies ANTI JOIN winners USING (item_id)"""
