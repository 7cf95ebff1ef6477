"""Import raw exports into the data directory that queries read, and train a model for serving."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.sql import double
from halfstar.jobs.ingest import deduplicate_movies, sort_rating_lines
from halfstar.jobs.models import load_model, publish_model
from halfstar.operators.ordering import with_running_sums
from halfstar.operators.ratings import attach_movie_metadata
from halfstar.operators.stratified import TEST_SHARE
from halfstar.operators.trials import DEFAULT_GRID
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, unpack_folder
from halfstar.sources.filesystem import glob_paths
from halfstar.sources.folders import InputFolder
from halfstar.sources.lines import parse_movie_lines, read_lines
from halfstar.sources.scratch import releasing_staged_tables
from halfstar.sources.store import TableStore
from halfstar.sources.tables import SCHEMAS, load_table

_ROW_NUMBER_ORDER = ("user_id", "item_id", "rated_at", "rating")


@releasing_staged_tables()
def import_dataset(
    spark: SparkSession,
    data_dir: str,
    archive_folder: str | None = None,
    ratings_folder: str | None = None,
    movies_folder: str | None = None,
) -> TableStore:
    """Import zip archives, text files or both into ``data_dir``, replacing any previous import.

    ``ratings`` holds every valid line, numbered from 1 by user, item, time and rating, so the ids
    do not depend on line or file order. ``movies`` is deduplicated by id, keeping the line with the
    smallest title, then genres. ``rejected_rating_lines``, ``rejected_movie_lines``,
    ``skipped_files`` and, for archives, ``problems`` record the excluded input and the reasons.
    """
    if not (archive_folder or ratings_folder):
        raise ValueError("Need a folder of archives, a folder of rating files, or both")
    if glob_paths(spark, f"{data_dir}/{{ratings,movies}}.parquet"):
        raise FileExistsError(
            f"{data_dir} has tables of its own, which would hide imported ones"
        )

    tables, skipped_dfs, rating_line_dfs = {}, [], []
    movie_line_dfs = [
        spark.range(0).selectExpr("string(NULL) AS file", "string(NULL) AS line")
    ]
    for location, line_dfs in (
        (ratings_folder, rating_line_dfs),
        (movies_folder, movie_line_dfs),
    ):
        if location:
            folder = InputFolder(spark, location)
            line_dfs.append(read_lines(folder))
            skipped_dfs.append(folder.skipped())
    if archive_folder:
        unpacked = unpack_folder(spark, archive_folder)
        rating_line_dfs.append(unpacked.lines(RATINGS_MEMBER).drop("member"))
        movie_line_dfs.append(unpacked.lines(MOVIES_MEMBER).drop("member"))
        tables["problems"] = unpacked.problems
        skipped_dfs.append(unpacked.skipped_files)
    tables["skipped_files"] = _union_by_name(skipped_dfs)

    valid_df, tables["rejected_rating_lines"] = sort_rating_lines(
        _union_by_name(rating_line_dfs)
    )
    # Duplicates can be numbered in any order; a tiebreaker lets heavily skewed keys span tasks.
    with_tiebreaker_df = valid_df.withColumn("copy", F.monotonically_increasing_id())
    numbered_df = with_running_sums(
        with_tiebreaker_df, (*_ROW_NUMBER_ORDER, "copy"), rating_id="1"
    )
    tables["ratings"] = numbered_df.select(*SCHEMAS["ratings"])

    movie_lines_df = _union_by_name(movie_line_dfs)
    movies_df = parse_movie_lines(movie_lines_df)
    tables["movies"] = deduplicate_movies(movies_df, "struct(title, genres)", "item_id")
    missing_id_df = movies_df.where("item_id IS NULL").select(*movie_lines_df.columns)
    tables["rejected_movie_lines"] = missing_id_df.withColumn(
        "reason", F.lit("no_item")
    )

    store = TableStore(spark, data_dir)
    store.commit(tables)
    return store


def train_from_exports(
    spark: SparkSession,
    output_folder: str,
    archive_folder: str | None = None,
    ratings_folder: str | None = None,
    movies_folder: str | None = None,
    share: float = TEST_SHARE,
    seed: int = 1,
    grid: Sequence[float] = DEFAULT_GRID,
) -> DataFrame:
    """Import raw exports, compare the four models, publish the tuned one, and return the scores.

    Writes to ``output_folder``: the data directory ``data``, the serving ``model``, and the store
    ``scores`` with the table ``model_comparison``.
    """
    data_dir = f"{output_folder}/data"
    import_dataset(spark, data_dir, archive_folder, ratings_folder, movies_folder)
    ratings_df = load_table(spark, data_dir, "ratings")
    comparison_df = publish_model(
        ratings_df, f"{output_folder}/model", share, seed, grid
    )
    score_store = TableStore(spark, f"{output_folder}/scores")
    score_store.commit({"model_comparison": comparison_df})
    return score_store.read("model_comparison")


def read_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``data_dir`` as one table: ratings joined with their movies, plus unrated movies."""
    ratings_df, movies_df = (
        load_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    unrated_df = movies_df.join(
        ratings_df.select("item_id").distinct(), "item_id", "left_anti"
    )
    return _union_by_name([attach_movie_metadata(ratings_df, movies_df), unrated_df])


def read_training_report(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the output of ``train_from_exports``: model parameters and a 'score' row per model."""
    model = load_model(spark, f"{output_folder}/model")
    scores_df = TableStore(spark, f"{output_folder}/scores").read("model_comparison")
    score_rows_df = scores_df.selectExpr(
        "'score'", "bigint(model_no)", "rmse", "n_test", double(model.lam)
    )
    return model.parameters().union(score_rows_df)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
