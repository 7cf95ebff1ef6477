"""Additive bias model: rating = mu + item effect + user effect.

Item effects are fitted first, then user effects, in a single pass each::

    item_effect = sum(rating - mu) / (n + lam)                 over an item's n ratings
    user_effect = sum(rating - mu - item_effect) / (n + lam)   over a user's n ratings

``lam`` shrinks effects estimated from few ratings toward zero; 0 gives unregularized means.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from halfstar.functions.metrics import residual_sum, shrunken_effect
from halfstar.functions.sql import double, aliased_columns
from halfstar.operators.lookup import Lookup, attach

# Regularization strength used when lam is not tuned.
DEFAULT_LAM = 3.0


@dataclass(frozen=True)
class ItemTotals:
    """Per-item ``times_rated`` and ``rating_sum``, sufficient to compute effects for any lam."""

    table: Lookup
    n_ratings: int
    rating_sum: float

    @classmethod
    def of(cls, ratings: DataFrame) -> "ItemTotals":
        """Aggregate the ratings by item in one pass."""
        return cls.from_totals(aggregate_item_totals(ratings))

    @classmethod
    def from_totals(cls, totals: DataFrame) -> "ItemTotals":
        """Merge a union of ``aggregate_item_totals`` results, which may repeat an item."""
        merged = totals.groupBy("item_id").agg(
            *aliased_columns(
                times_rated="sum(times_rated)", rating_sum="sum(rating_sum)"
            )
        )
        table = Lookup.build(merged, "item_id")
        n_ratings, rating_sum = table.rows.selectExpr(
            "sum(times_rated)", "sum(rating_sum)"
        ).first()
        return cls(table, n_ratings or 0, rating_sum or 0.0)

    @property
    def mu(self) -> float | None:
        """The global mean rating, or None if there are no ratings."""
        return self.rating_sum / self.n_ratings if self.n_ratings else None

    def effect(self, lam: float) -> str:
        """Return the SQL expression for the item effect over the columns of ``table``."""
        validate_lam(lam)
        return shrunken_effect("rating_sum", "times_rated", self._exact_mu, lam)

    def effects(self, lam: float) -> Lookup:
        """Return a lookup of ``(item_id, item_effect, times_rated)``."""
        return self.table.select(
            item_effect=self.effect(lam), times_rated="times_rated"
        )

    def raw_effects(self) -> DataFrame:
        """Return ``(item_id, item_effect, residual_sum, times_rated)`` without shrinkage."""
        residual_sum_expr = residual_sum("rating_sum", "times_rated", self._exact_mu)
        return self.table.rows.select(
            "item_id",
            *aliased_columns(
                item_effect=self.effect(0), residual_sum=residual_sum_expr
            ),
            "times_rated",
        )

    def residuals(self, ratings: DataFrame, lam: float) -> DataFrame:
        """Add a ``residual`` column: the rating minus mu and the item effect.

        ``ratings`` must be the ratings these totals were computed from.
        """
        residual = f"rating - {double(self.mu)} - item_effect"
        with_effects = attach(ratings, self.effects(lam).select("item_effect"))
        return with_effects.select(
            *ratings.columns, *aliased_columns(residual=residual)
        )

    def user_effects(self, ratings: DataFrame, lam: float) -> DataFrame:
        """Return ``(user_id, user_effect, n_ratings)``.

        ``ratings`` must be the ratings these totals were computed from.
        """
        effect = f"sum(residual) / (count(*) + {double(lam)})"
        by_user = self.residuals(ratings, lam).groupBy("user_id")
        return by_user.agg(*aliased_columns(user_effect=effect, n_ratings="count(*)"))

    @property
    def _exact_mu(self) -> Fraction:
        return Fraction(self.rating_sum) / max(self.n_ratings, 1)


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. ``items`` and ``users`` hold each effect and its rating count."""

    mu: float | None
    lam: float
    n_ratings: int
    items: Lookup
    users: Lookup

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        lam: float = DEFAULT_LAM,
        totals: ItemTotals | None = None,
    ) -> "BiasModel":
        """Fit item and user effects. Precomputed ``totals`` of the same ratings save one scan."""
        totals = totals or ItemTotals.of(ratings)
        users = Lookup.build(totals.user_effects(ratings, lam), "user_id")
        return cls(totals.mu, lam, totals.n_ratings, totals.effects(lam), users)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the item and user effects, their rating counts and two unclipped predictions.

        ``prediction`` is null for an unknown user or item; ``fallback_prediction`` uses 0 for
        each unknown effect.
        """
        mu = double(self.mu)
        return attach(pairs, self.items, self.users).select(
            "*",
            *aliased_columns(
                prediction=f"{mu} + item_effect + user_effect",
                fallback_prediction=f"{mu} + coalesce(item_effect, 0) + coalesce(user_effect, 0)",
            ),
        )

    def predict_in_layers(self, pairs: DataFrame) -> DataFrame:
        """Add both effects and the predictions of the mean-only, item and item + user models."""
        mu = double(self.mu)
        return self.predict(pairs).select(
            *pairs.columns,
            "item_effect",
            "user_effect",
            *aliased_columns(
                pred_mean=mu,
                pred_item=f"{mu} + item_effect",
                pred_item_user="prediction",
            ),
        )

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add only the prediction, as a ``baseline`` column for downstream models."""
        return self.predict(pairs).select(
            *pairs.columns, *aliased_columns(baseline="prediction")
        )

    def parameters(self) -> DataFrame:
        """Return all model parameters as rows of ``(kind, id, estimate, n, lam)``."""
        mean = self.items.rows.sparkSession.range(1).select(
            *aliased_columns(kind="'mean'", id="CAST(NULL AS BIGINT)"),
            *aliased_columns(estimate=double(self.mu), n=f"{self.n_ratings}L"),
        )
        items = self.items.rows.selectExpr(
            "'item'", "item_id", "item_effect", "times_rated"
        )
        users = self.users.rows.selectExpr(
            "'user'", "user_id", "user_effect", "n_ratings"
        )
        return (
            mean.union(items)
            .union(users)
            .select("*", *aliased_columns(lam=double(self.lam)))
        )


def aggregate_item_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate batch or streaming ratings into ``(item_id, times_rated, rating_sum)``."""
    return ratings.groupBy("item_id").agg(
        *aliased_columns(times_rated="count(*)", rating_sum="sum(rating)")
    )


def validate_lam(lam: float) -> None:
    """Raise ``ValueError`` if the regularization strength is negative or not finite."""
    if not 0 <= lam < math.inf:
        raise ValueError(f"lam must be a finite number of at least 0, got {lam}")
