"""Ingest text exports and zip archives into typed rating tables and train/test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scale import VALIDATION_STATUS
from halfstar.functions.sql import aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ratings import aggregate_by_user_and_item
from halfstar.operators.split import stratified_holdout
from halfstar.operators.stratified import TEST_SHARE
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, unpack_folder
from halfstar.sources.filesystem import qualify_path
from halfstar.sources.folders import FILE_VERSION_COLUMNS, InputFolder
from halfstar.sources.lines import parse_movie_lines, parse_rating_lines, read_lines
from halfstar.sources.scratch import releasing_staged_tables, stage
from halfstar.sources.store import TableStore

# Unique key of a rating ingested from an archive.
LINE_KEY = ("archive_id", "line_no")

_RATING_FIELDS = ("user_id", "item_id", "rating", "rated_at")

_REJECTION_REASON = f"""CASE
    WHEN trim(line) = '' THEN 'blank_line'
    WHEN user_id IS NULL AND size(split(line, '::', 5)) <> 4 THEN 'not_four_fields'
    ELSE nullif({VALIDATION_STATUS}, 'usable')
END"""


class SplitValidationError(RuntimeError):
    """Raised when the written train and test sets fail validation."""


@releasing_staged_tables()
def ingest_archives(
    spark: SparkSession, archive_folder: str, output_folder: str, reread: bool = False
) -> TableStore:
    """Incrementally ingest the valid ratings from a folder of zip archives.

    Each row of ``ratings`` gets its title and genres from the movie's first line in the same
    archive. ``rejected_lines``, ``problems`` and ``skipped_files`` record the excluded input and
    the reasons.

    The ``archives`` table tracks the name, size and modification time of each processed zip. Later
    runs on the same folder read and append only new archives, unless ``reread`` is set. If a zip
    was replaced or removed, the stored tables are rewritten without its old rows.
    ``skipped_files`` also accumulates across runs; ``get_skipped_files`` excludes the entries in
    ``cleared_files``.
    """
    store = TableStore(spark, output_folder)
    source_path = qualify_path(spark, archive_folder)
    processed_df = (
        store.read("archives") if store.has("cleared_files") and not reread else None
    )
    if (
        processed_df is not None
        and processed_df.where(F.col("folder") == source_path).isEmpty()
    ):
        processed_df = None

    unpacked = unpack_folder(spark, archive_folder, known=processed_df)
    valid_df, rejected_df = sort_rating_lines(
        unpacked.lines(RATINGS_MEMBER).drop("member")
    )
    movies_df = parse_movie_lines(unpacked.lines(MOVIES_MEMBER))
    join_keys = "archive_id", "item_id"
    movie_lookup = Lookup.build(
        deduplicate_movies(movies_df, "line_no", *join_keys), *join_keys
    )
    data_tables = {
        "ratings": attach(valid_df, movie_lookup),
        "rejected_lines": rejected_df,
        "problems": unpacked.problems,
    }
    file_listings = {
        "archives": unpacked.archives.withColumn("folder", F.lit(source_path)),
        "skipped_files": unpacked.skipped_files,
        "cleared_files": unpacked.skipped_files.limit(0),
    }
    if processed_df is None:
        store.commit(data_tables | file_listings)
    else:
        _commit_new_archives(store, data_tables, file_listings)
    return store


def get_skipped_files(store: TableStore) -> DataFrame:
    """Return ``(file, reason)`` for the files skipped by the latest ``ingest_archives`` run.

    Previously skipped files that have since finished copying or been removed are excluded.
    """
    return store.read("skipped_files").exceptAll(store.read("cleared_files"))


def _commit_new_archives(
    store: TableStore,
    data_tables: dict[str, DataFrame],
    file_listings: dict[str, DataFrame],
) -> None:
    """Commit the new archives' ``data_tables``, given ``file_listings`` for the whole folder."""
    stale_archives = store.read("archives").join(
        file_listings["archives"], FILE_VERSION_COLUMNS, "left_anti"
    )
    stale_archives = Lookup.build(stale_archives.select("archive_id"), "archive_id")
    if stale_archives.n_rows:
        retained = {
            name: attach(store.read(name), stale_archives, how="left_anti")
            for name in data_tables
        }
        store.commit(
            {name: retained[name].unionByName(data_tables[name]) for name in retained}
            | file_listings
        )
        return
    previous_skipped_df = get_skipped_files(store)
    current_skipped_df = file_listings["skipped_files"]
    changes = {
        "archives": file_listings["archives"].subtract(store.read("archives")),
        "skipped_files": current_skipped_df.subtract(previous_skipped_df),
        "cleared_files": previous_skipped_df.subtract(current_skipped_df),
    }
    if not all(df.isEmpty() for df in changes.values()):
        store.accumulate(data_tables | changes)


@releasing_staged_tables()
def ingest_text_export(
    spark: SparkSession, ratings_folder: str, movies_folder: str, output_folder: str
) -> TableStore:
    """Ingest the valid ratings from extracted text files, replacing any previous run's output.

    Writes ``ratings``, ``rejected_rating_lines``, ``rejected_movie_lines`` and ``skipped_files``.
    Files are unordered, so movies are deduplicated by keeping the line with the smallest title,
    then genres.
    """
    rating_files, movie_files = (
        InputFolder(spark, f) for f in (ratings_folder, movies_folder)
    )
    valid_df, rejected_df = sort_rating_lines(read_lines(rating_files))
    movies_df = parse_movie_lines(read_lines(movie_files))
    movie_lookup = Lookup.build(
        deduplicate_movies(movies_df, "struct(title, genres)", "item_id"), "item_id"
    )
    missing_id_df = movies_df.where("item_id IS NULL").selectExpr(
        "file", "line", "'no_item' AS reason"
    )
    store = TableStore(spark, output_folder)
    store.commit(
        {
            "ratings": attach(valid_df.drop("file"), movie_lookup),
            "rejected_rating_lines": rejected_df,
            "rejected_movie_lines": missing_id_df,
            "skipped_files": rating_files.skipped().union(movie_files.skipped()),
        }
    )
    return store


def prepare_train_test(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    share: float = TEST_SHARE,
    seed: int = 1,
) -> TableStore:
    """Ingest archives to ``<output>/ingested`` and write train/test sets to ``<output>/sets``."""
    ingested_store = ingest_archives(spark, archive_folder, f"{output_folder}/ingested")
    return store_train_test(
        ingested_store.read("ratings"), f"{output_folder}/sets", share, seed
    )


@releasing_staged_tables()
def store_train_test(
    ingested: DataFrame, output_folder: str, share: float = TEST_SHARE, seed: int = 1
) -> TableStore:
    """Split ratings into ``train`` and ``test``, committing only if the written files are valid."""
    split = stratified_holdout(ingested, LINE_KEY, share, seed)
    store = TableStore(ingested.sparkSession, output_folder)
    store.commit(
        {"train": split.train, "test": split.test},
        verify=lambda train, test: validate_split(ingested, train, test),
    )
    return store


def validate_split(ingested: DataFrame, train: DataFrame, test: DataFrame) -> None:
    """Raise unless the sets' union equals ``ingested`` and train has every test user and item."""
    combined_df = train.selectExpr("*", "true AS trains").union(
        test.selectExpr("*", "false AS trains")
    )
    n_unseen = (
        aggregate_by_user_and_item(combined_df, seen="bool_or(trains)")
        .where("NOT seen")
        .count()
    )
    if n_unseen:
        raise SplitValidationError(
            f"{n_unseen} test users or items do not occur in train"
        )

    # Compare row counts and sums of key hashes to avoid shuffling either table.
    checksum_exprs = (
        "count(*)",
        f"sum(CAST(xxhash64({', '.join(LINE_KEY)}) AS DECIMAL(28, 0)))",
    )
    expected, actual = (
        df.selectExpr(*checksum_exprs).first() for df in (ingested, combined_df)
    )
    if actual != expected:
        raise SplitValidationError(
            f"The {actual[0]} rows of train and test are not the {expected[0]} ingested ones"
        )


def sort_rating_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and split them into typed valid ratings and rejected lines with a reason."""
    lineage_cols = [column for column in lines_df.columns if column != "line"]
    parsed_df = stage(
        parse_rating_lines(lines_df)
        .select("*", *aliased_columns(reason=_REJECTION_REASON))
        .select(
            *lineage_cols,
            *_RATING_FIELDS,
            *aliased_columns(line="IF(reason IS NULL, NULL, line)"),
            "reason",
        )
    )
    return (
        parsed_df.where("reason IS NULL").select(*lineage_cols, *_RATING_FIELDS),
        parsed_df.where("reason IS NOT NULL").select(*lineage_cols, "line", "reason"),
    )


def deduplicate_movies(movies_df: DataFrame, order_by: str, *keys: str) -> DataFrame:
    """Return the title and genres of the first row per key, ordered by ``order_by``."""
    deduplicated_df = (
        movies_df.where("item_id IS NOT NULL")
        .groupBy(*keys)
        .agg(*aliased_columns(movie=f"min_by(struct(title, genres), {order_by})"))
    )
    return deduplicated_df.select(*keys, "movie.*")
