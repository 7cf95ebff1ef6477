"""Deterministic train/test splits in which every test user and item also appears in training."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.draws import seeded_md5_int, uniform
from halfstar.functions.sql import array, double, aliased_columns
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ratings import aggregate_by_user_and_item, filter_usable
from halfstar.operators.stratified import (
    TEST_SHARE,
    validate_share,
    draw_stratified_samples,
    with_holdout_flags,
)
from halfstar.operators.trials import PackedTrials
from halfstar.sources.scratch import stage, stage_result

_SPLIT_COLUMNS = ("trial", "held", "user_unseen", "item_unseen", "is_test")


@dataclass(frozen=True)
class Holdout:
    """A train/test split of ratings.

    ``rows`` has the input's ``columns`` plus ``trial`` (the seed), ``held``, ``user_unseen``,
    ``item_unseen`` and ``is_test``.
    """

    rows: DataFrame
    columns: Sequence[str]

    @classmethod
    def staged(
        cls, spark: SparkSession, split_fn: Callable[[], "Holdout"]
    ) -> "Holdout":
        """Stage the result of ``split_fn`` without its sampling hashes, which double the size."""
        df = stage_result(spark, lambda: split_fn().rows)
        return cls(df, df.drop(*_SPLIT_COLUMNS).columns)

    @property
    def train(self) -> DataFrame:
        """Rows that were not held out, plus held-out rows that were moved back to training."""
        return self.rows.where("NOT is_test").select(*self.columns)

    @property
    def test(self) -> DataFrame:
        """Held-out rows whose user and item both appear in rows that were not held out."""
        return self.rows.where("is_test").select(*self.columns)

    @property
    def moved_back(self) -> DataFrame:
        """Held-out rows moved back to training, with flags showing which id was unseen."""
        moved = self.rows.where("held AND NOT is_test")
        return moved.select(*self.columns, "user_unseen", "item_unseen")

    def labelled(self, *flags: str) -> DataFrame:
        """Return all rows with the given ``flags`` and a ``split`` column of 'train' or 'test'."""
        return self.rows.select(
            *self.columns,
            *flags,
            *aliased_columns(split="IF(is_test, 'test', 'train')"),
        )


def stratified_holdout(
    ratings: DataFrame,
    keys: Sequence[str] = ("rating_id",),
    share: float = TEST_SHARE,
    seed: int = 1,
) -> Holdout:
    """Hold out an exact ``share`` of usable ratings per stratum. ``keys`` must be a unique key."""
    sampled = draw_stratified_samples(ratings, keys, share, [seed]).drop("stratum")
    return Holdout(_flag_unseen_ids(sampled), ratings.columns)


def repeated_holdouts(
    ratings: DataFrame,
    seeds: Sequence[int],
    keys: Sequence[str] = ("rating_id",),
    share: float = TEST_SHARE,
) -> PackedTrials:
    """Build one holdout per seed for ``Trials``, sharing the same passes over the data."""
    flag_cols = [f"held_{index}" for index in range(len(seeds))]
    flagged = with_holdout_flags(ratings, keys, share, seeds)
    flagged = flagged.select("user_id", "item_id", "rating", *flag_cols)
    fully_held_indices = array(
        f"IF(bool_and({flag_col}), {index}, NULL)"
        for index, flag_col in enumerate(flag_cols)
    )
    entities = aggregate_by_user_and_item(
        flagged, unseen_in=f"array_compact({fully_held_indices})"
    )
    unseen = Lookup.build(entities.where("size(unseen_in) > 0"))
    lookups = (
        unseen.on(f"{entity}_id")
        .select("unseen_in")
        .renamed(unseen_in=f"{entity}_unseen_in")
        for entity in ("user", "item")
    )
    unseen_indices = (
        "concat(coalesce(user_unseen_in, array()), coalesce(item_unseen_in, array()))"
    )
    # One character per seed shuffles far less data than one column per seed.
    flag_chars = (
        f"IF({flag_col} AND NOT array_contains({unseen_indices}, {index}), 't', '-')"
        for index, flag_col in enumerate(flag_cols)
    )
    test_mask = aliased_columns(tested=f"concat({', '.join(flag_chars)})")
    stack_args = ", ".join(
        f"{seed}, substr(tested, {n}, 1) = 't'" for n, seed in enumerate(seeds, 1)
    )
    return PackedTrials(
        stage(
            attach(flagged, *lookups).select("user_id", "item_id", "rating", *test_mask)
        ),
        lambda df: df.selectExpr(
            "*", f"stack({len(seeds)}, {stack_args}) AS (trial, is_test)"
        ),
        len(seeds),
    )


def stable_holdout(
    ratings: DataFrame,
    keys: Sequence[str] = ("rating_id",),
    share: float = TEST_SHARE,
    seed: int = 1,
) -> Holdout:
    """Hold out approximately ``share`` of the usable ratings by hashing each row's key.

    Adding rows does not change which existing rows are held out.
    """
    validate_share(share)
    held_expr = f"{uniform(seed, keys)} < {double(share)}"
    sampled = filter_usable(ratings).select(
        "*", *aliased_columns(trial=str(seed), held=held_expr)
    )
    return Holdout(_flag_unseen_ids(sampled), ratings.columns)


def latest_holdout(ratings: DataFrame, key: str = "rating_id") -> Holdout:
    """Hold out each user's latest usable rating to avoid temporal leakage within their history.

    Null timestamps count as oldest, and ties go to the larger ``key``.
    """
    usable = filter_usable(ratings)
    latest = usable.groupBy("user_id").agg(
        *aliased_columns(latest=f"max_by({key}, struct(rated_at, {key}))")
    )
    flagged = attach(usable, Lookup.build(latest, "user_id")).select(
        *ratings.columns, *aliased_columns(trial="1", held=f"{key} = latest")
    )
    return Holdout(_flag_unseen_ids(stage(flagged)), ratings.columns)


def build_nested_train_sets(
    holdout: Holdout,
    percents: Sequence[int],
    keys: Sequence[str] = ("rating_id",),
    seed: int = 2,
) -> PackedTrials:
    """Build one ``trial`` per percentage, with that share of training rows and all test rows.

    Each subset contains the smaller ones. ``seed`` must differ from the seed used for ``holdout``.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"Need percentages above 0 and up to 100, got {percents}")
    percentile_expr = f"{seeded_md5_int(seed, keys, digits=8)} % 100"
    trial_expr = f"explode({array(str(int(percent)) for percent in sorted(set(percents)))}) AS trial"
    packed = holdout.rows.select(
        "user_id",
        "item_id",
        "rating",
        "is_test",
        *aliased_columns(percentile=percentile_expr),
    )
    return PackedTrials(
        stage(packed),
        lambda df: df.selectExpr("*", trial_expr).where(
            "is_test OR percentile < trial"
        ),
        len(set(percents)),
    )


def folds(
    ratings: DataFrame,
    keys: Sequence[str] = ("rating_id",),
    n_folds: int = 5,
    seed: int = 1,
) -> PackedTrials:
    """Build k-fold cross-validation trials.

    Every usable rating appears once per ``trial``, with ``is_test`` true only for its own fold.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {n_folds}")
    fold_expr = f"{seeded_md5_int(seed, keys, digits=8)} % {n_folds}"
    trial_expr = f"explode(sequence(0, {n_folds - 1})) AS trial"
    return PackedTrials(
        filter_usable(ratings).select(
            "user_id", "item_id", "rating", *aliased_columns(fold=fold_expr)
        ),
        lambda df: df.selectExpr("*", trial_expr).selectExpr(
            "*", "fold = trial AS is_test"
        ),
        n_folds,
    )


def _flag_unseen_ids(df: DataFrame) -> DataFrame:
    """Flag rows whose user or item appears only in held-out rows, and derive ``is_test``."""
    unseen = Lookup.build(
        aggregate_by_user_and_item(df, "trial", unseen="bool_and(held)").where("unseen")
    )
    lookups = (
        unseen.on("trial", "user_id").select(user_unseen="unseen"),
        unseen.on("trial", "item_id").select(item_unseen="unseen"),
    )
    if unseen.fits_broadcast():
        flagged = attach(df, *lookups)
    else:
        # Only held-out rows can match, so join just those and stage the result to shuffle them once.
        held_out = stage(attach(df.where("held"), *lookups))
        flagged = held_out.unionByName(df.where("NOT held"), allowMissingColumns=True)
    return flagged.fillna(False, ["user_unseen", "item_unseen"]).select(
        "*", *aliased_columns(is_test="held AND NOT user_unseen AND NOT item_unseen")
    )
