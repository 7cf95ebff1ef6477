"""Apply user deletion requests to a folder of user data and the model fitted on it.

The folder is versioned in generations. Each has the data directory ``tables``, the ``model``, and a
``report``, which is committed last and makes the generation current. An erasure writes and
validates a new generation without the listed users before deleting any older ones.

This library only deletes what it created in the same run. Generations left by earlier runs are
therefore listed in the result, for the folder's owner to delete.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import double, aliased_columns
from halfstar.jobs.models import load_model, publish_model
from halfstar.operators.bias import BiasModel
from halfstar.operators.lookup import Lookup, attach
from halfstar.session import map_concurrently
from halfstar.sources.filesystem import NewFolder, glob_paths
from halfstar.sources.store import TableStore

USER_TABLES = ("ratings", "rating_feed", "score_requests")

_LOG = logging.getLogger(__name__)

# Generations created by this run, keyed by their randomized folder name.
_CREATED: dict[str, NewFolder] = {}


class ErasureValidationError(RuntimeError):
    """Raised when a new generation still has a listed user or is missing rows it should retain."""


@dataclass(frozen=True)
class Generation:
    """One version of the tables and their model."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read one of the ``USER_TABLES``."""
        return TableStore(self.spark, f"{self.location}/tables").read(name)

    def model(self) -> BiasModel:
        """Load the model that was tuned and fitted on this generation's ratings."""
        return load_model(self.spark, f"{self.location}/model")

    def report(self) -> DataFrame:
        """Read the report, which has the model parameters and one row per table.

        The columns are ``(kind, id, estimate, n, n_erased, lam)``, where ``n_erased`` is the
        decrease in ``n`` since the previous generation.
        """
        return TableStore(self.spark, f"{self.location}/report").read("report")


@dataclass(frozen=True)
class ErasureResult:
    """The generation without the listed users, and the older ones that this run may not delete."""

    current: Generation
    left_to_delete: list[str]

    @property
    def is_complete(self) -> bool:
        """Whether only the current generation remains in the folder."""
        return not self.left_to_delete


def get_current_generation(spark: SparkSession, folder: str) -> Generation | None:
    """Return the latest committed generation, or None if there is none."""
    newest_first = reversed(_list_generations(spark, folder))
    committed = (
        path for path in newest_first if TableStore(spark, f"{path}/report").exists()
    )
    return next((Generation(spark, location) for location in committed), None)


def store_user_data(folder: str, tables: Mapping[str, DataFrame]) -> Generation:
    """Store the ``USER_TABLES`` and publish a model, unless a committed generation exists."""
    spark = tables["ratings"].sparkSession
    if existing := get_current_generation(spark, folder):
        return existing
    generation = _write(spark, folder, tables)
    _commit_generation(generation, before=None)
    return generation


def erase_users(folder: str, user_ids: DataFrame) -> ErasureResult:
    """Delete all rows of the users in the ``user_id`` column and republish the model.

    All other rows are unchanged, including those with a null user id. An interruption at any point
    leaves a complete generation readable, and retrying the call resumes from there. If no listed
    user has any rows, nothing is written and the previous erasure's report remains current.
    """
    spark = user_ids.sparkSession
    current = get_current_generation(spark, folder)
    if current is None:
        raise FileNotFoundError(f"{folder} holds no user data")
    listed = Lookup.build(user_ids.select("user_id").dropna().distinct(), "user_id")

    erase_counts = _count_listed_user_rows(
        {name: current.table(name) for name in USER_TABLES}, listed
    )
    if any(erase_counts.values()):
        retained_tables = {
            name: attach(current.table(name), listed, how="left_anti")
            for name in USER_TABLES
        }
        previous, current = current, _write(spark, folder, retained_tables)
        _validate_erasure(
            current,
            listed,
            {t: previous.table(t).count() - n for t, n in erase_counts.items()},
        )
        _commit_generation(current, previous)

    left_to_delete = []
    for location in _list_generations(spark, folder):
        name = location.rpartition("/")[2]
        if current.location.endswith(name):
            continue
        if name in _CREATED:
            _CREATED[name].remove()
        else:
            _LOG.warning("The erasure is not complete until %s is deleted", location)
            left_to_delete.append(location)
    return ErasureResult(current, left_to_delete)


def _list_generations(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all generations, committed or not, oldest first."""
    return sorted(glob_paths(spark, f"{folder}/generation-{'[0-9]' * 8}-*"))


def _write(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> Generation:
    versions = (
        int(location.split("-")[-2]) for location in _list_generations(spark, folder)
    )
    new_folder = NewFolder(
        spark, folder, f"generation-{max(versions, default=-1) + 1:08d}"
    )
    _CREATED[new_folder.location.rpartition("/")[2]] = new_folder
    TableStore(spark, f"{new_folder.location}/tables").commit(
        {name: tables[name] for name in USER_TABLES}
    )
    generation = Generation(spark, new_folder.location)
    publish_model(generation.table("ratings"), f"{new_folder.location}/model")
    return generation


def _validate_erasure(
    generation: Generation, listed: Lookup, expected_counts: Mapping[str, int]
) -> None:
    tables = {name: generation.table(name) for name in USER_TABLES}
    remaining_counts = _count_listed_user_rows(
        tables | {"model": generation.model().users.rows}, listed
    )
    if any(remaining_counts.values()):
        raise ErasureValidationError(
            f"Rows of listed users are left: {remaining_counts}"
        )
    if (
        actual_counts := {name: df.count() for name, df in tables.items()}
    ) != expected_counts:
        raise ErasureValidationError(
            f"Expected the row counts {expected_counts}, but found {actual_counts}"
        )


def _commit_generation(generation: Generation, before: Generation | None) -> None:
    model = generation.model()
    values_sql = ", ".join(
        f"('{name}', {generation.table(name).count()}L)" for name in USER_TABLES
    )
    row_counts_df = generation.spark.sql(f"VALUES {values_sql} AS sizes(kind, n)")
    row_counts_df = row_counts_df.select("*", *aliased_columns(lam=double(model.lam)))
    current_df = model.parameters().unionByName(row_counts_df, allowMissingColumns=True)
    # Retained users keep all their rows, so only the non-user counts need comparing.
    previous = (before.report() if before else current_df.limit(0)).where(
        "kind <> 'user'"
    )
    join_key = aliased_columns(key="coalesce(id, 0)")
    previous = Lookup.build(
        previous.select("kind", *join_key, *aliased_columns(n_before="n")),
        "kind",
        "key",
    )
    report_df = attach(current_df.select("*", *join_key), previous).selectExpr(
        "kind", "id", "estimate", "n", "coalesce(n_before - n, 0) AS n_erased", "lam"
    )
    TableStore(generation.spark, f"{generation.location}/report").commit(
        {"report": report_df}
    )


def _count_listed_user_rows(
    tables: Mapping[str, DataFrame], listed: Lookup
) -> dict[str, int]:
    def count_matches(df: DataFrame) -> int:
        return attach(df.select("user_id"), listed, how="left_semi").count()

    return dict(
        zip(
            tables,
            map_concurrently(listed.rows.sparkSession, count_matches, tables.values()),
        )
    )
