"""Restartable end-to-end study pipeline, from zip archives to the four-model score table.

Each section writes a table store under the output folder. Sections completed by an earlier run are
skipped, so use a new output folder when the archives or settings change.

============ ====================================================================================
``ingested`` ratings, rejected_lines, problems, archives, skipped_files, cleared_files
``profile``  distinct_counts, sparsity_grid, rating_boxplot, titles
``sets``     train, test
``scores``   sweep_item, sweep_item_user, baseline_scores, model_comparison
``effects``  item_effects, user_effects, effect_histogram, shrinkage_comparison, best_worst_items,
             best_worst_items_regularized
============ ====================================================================================
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import aliased_columns
from halfstar.jobs.ingest import ingest_archives, store_train_test
from halfstar.operators import charts, profiling, tuning
from halfstar.operators.bias import ItemTotals
from halfstar.operators.rankings import get_best_and_worst_items
from halfstar.operators.sampling import sparsity_grid
from halfstar.operators.stratified import TEST_SHARE
from halfstar.operators.trials import DEFAULT_GRID, Trials
from halfstar.sources.scratch import checkpoint
from halfstar.sources.store import TableStore

logger = logging.getLogger(__name__)


def run_study(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    share: float = TEST_SHARE,
    seed: int = 1,
    grid: Sequence[float] = DEFAULT_GRID,
    at_least: int = profiling.POPULAR_AT_LEAST,
    exactly: int = profiling.POPULAR_EXACTLY,
    exclude: Sequence[int] = profiling.POPULAR_EXCLUDED,
) -> DataFrame:
    """Write any missing sections and return the final score table.

    ``share`` and ``seed`` control the train/test split, and ``grid`` lists the regularisation
    strengths to evaluate. The box plot covers movies with at least ``at_least`` or exactly
    ``exactly`` ratings, except those in ``exclude``.
    """

    def ensure_section(name: str, write: Callable[[TableStore], object]) -> TableStore:
        store = TableStore(spark, f"{output_folder}/{name}")
        if store.exists():
            logger.info("Keeping the finished section %s", name)
        else:
            logger.info("Writing the section %s", name)
            write(store)
        return store

    ingest_store = ensure_section(
        "ingested", lambda store: ingest_archives(spark, archive_folder, store.folder)
    )
    ratings = ingest_store.read("ratings")
    popularity_filter = profiling.build_popularity_filter(at_least, exactly, exclude)
    profile_store = ensure_section(
        "profile",
        lambda store: store.commit(_build_profile_tables(ratings, popularity_filter)),
    )
    split_store = ensure_section(
        "sets", lambda store: store_train_test(ratings, store.folder, share, seed)
    )
    score_store = ensure_section(
        "scores", lambda store: store.commit(_build_score_tables(split_store, grid))
    )
    ensure_section(
        "effects",
        lambda store: store.commit(
            _build_effect_tables(split_store, score_store, profile_store)
        ),
    )
    return score_store.read("model_comparison")


def _build_profile_tables(
    ratings: DataFrame, popularity_filter: str
) -> dict[str, DataFrame]:
    """Build the profiling tables, using ``min(title)`` as archives may disagree on a title."""
    titles = checkpoint(
        ratings.select("item_id", "title")
        .distinct()
        .groupBy("item_id")
        .agg(*aliased_columns(title="min(title)"))
    )
    return {
        "distinct_counts": profiling.distinct_counts(ratings),
        "sparsity_grid": sparsity_grid(ratings),
        "rating_boxplot": charts.compute_boxplot_stats(
            ratings, titles, popularity_filter
        ),
        "titles": titles,
    }


def _build_score_tables(
    split_store: TableStore, grid: Sequence[float]
) -> dict[str, DataFrame]:
    trials = Trials.of_sets(split_store.read("train"), split_store.read("test"))
    scores = checkpoint(trials.scores(tuning.with_zero_lam(grid)))
    grid_scores = scores.where(scores.lam.isin(list(grid)))
    size_cols = aliased_columns(
        n_train=f"{trials.size.n_train}L", n_test=f"{trials.size.n_test}L"
    )
    return {
        "sweep_item": grid_scores.selectExpr("lam", "rmse_item AS rmse"),
        "sweep_item_user": grid_scores.selectExpr("lam", "rmse_item_user AS rmse"),
        "baseline_scores": tuning.build_baseline_table(scores),
        "model_comparison": tuning.build_score_table(scores, grid).select(
            "*", *size_cols
        ),
    }


def _build_effect_tables(
    split_store: TableStore, score_store: TableStore, profile_store: TableStore
) -> dict[str, DataFrame]:
    train = split_store.read("train")
    titles = profile_store.read("titles")
    totals = ItemTotals.of(train)
    (lam,) = tuning.collect_best_lams(score_store.read("sweep_item"), "rmse")
    return {
        "item_effects": totals.raw_effects(),
        "user_effects": totals.user_effects(train, lam=0),
        "effect_histogram": charts.effect_histogram(totals),
        "shrinkage_comparison": charts.shrinkage_comparison(totals, lam),
        "best_worst_items": get_best_and_worst_items(
            totals.effects(lam=0).rows, titles
        ),
        "best_worst_items_regularized": get_best_and_worst_items(
            totals.effects(lam).rows, titles
        ),
    }
