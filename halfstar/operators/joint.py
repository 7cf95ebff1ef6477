"""Joint fit of item and user effects that minimizes the regularized squared error.

Given the item effects x, each user effect has a closed form. Substituting it leaves a symmetric
positive definite system ``S x = b`` over items only, which the conjugate gradient method solves in
far fewer passes than alternating least squares. Each product with S is one pass over ``UserBlocks``.

S has no positive off-diagonal entries, and its row sums (``margin``) are positive. The error of
every effect is therefore at most the largest ``|b - S x| / margin``, so the stopping criterion is a
guaranteed error bound rather than a heuristic based on the last step size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from halfstar.functions.sql import double, aliased_columns
from halfstar.operators.bias import DEFAULT_LAM
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.user_blocks import Block, UserBlocks
from halfstar.sources.scratch import stage

logger = logging.getLogger(__name__)

_CONSTANT_COLUMNS = ("n", "diagonal", "margin")


@dataclass(frozen=True)
class JointFit:
    """Fitted ``effects`` as ``(kind, id, n, effect)``, each within ``error_bound`` of its optimum."""

    mu: float | None
    effects: DataFrame
    converged: bool
    iterations: int
    error_bound: float


def fit_jointly(
    ratings: DataFrame,
    lam: float = DEFAULT_LAM,
    tolerance: float = 1e-3,
    max_iterations: int = 500,
) -> JointFit:
    """Fit item and user effects around the fixed global mean, with L2 penalty weight ``lam``."""
    if lam <= 0:
        raise ValueError(f"The joint fit is unique only for a positive lam, got {lam}")
    df = stage(ratings.select("user_id", "item_id", "rating"))
    mu = df.selectExpr("avg(rating)").first()[0]
    df = df.select(
        "user_id", "item_id", *aliased_columns(deviation=f"rating - {double(mu)}")
    )

    with UserBlocks(df) as blocks:
        for iterations, (items, error_bound) in enumerate(
            _iterate_conjugate_gradient(blocks, lam)
        ):
            if error_bound <= tolerance or iterations == max_iterations:
                break

    converged = error_bound <= tolerance
    logger.log(
        logging.INFO if converged else logging.WARNING,
        "The joint fit %s after %d iterations; every effect is within %.2g of its optimum",
        "converged" if converged else "has not converged",
        iterations,
        error_bound,
    )
    return JointFit(mu, _effects(items, df, lam), converged, iterations, error_bound)


def _iterate_conjugate_gradient(
    blocks: UserBlocks, lam: float
) -> Iterator[tuple[Lookup, float]]:
    """Yield successive item effect estimates and their error bounds, starting from zero effects."""
    items = _build_initial_state(blocks, lam)
    residual_norm_sq, error_bound = _measure_convergence(items)
    while True:
        yield items, error_bound
        items = _with_matrix_vector_product(items, blocks, lam)
        step_size = (
            residual_norm_sq
            / items.rows.selectExpr("sum(direction * product)").first()[0]
        )
        items = items.select(
            *_CONSTANT_COLUMNS,
            "direction",
            effect=f"effect + {double(step_size)} * direction",
            residual=f"residual - {double(step_size)} * product",
        )
        previous_norm_sq, (residual_norm_sq, error_bound) = (
            residual_norm_sq,
            _measure_convergence(items),
        )
        direction = f"residual / diagonal + {double(residual_norm_sq / previous_norm_sq)} * direction"
        items = items.select(
            *_CONSTANT_COLUMNS, "effect", "residual", direction=direction
        )


def _build_initial_state(blocks: UserBlocks, lam: float) -> Lookup:
    """Initialize each item: zero effect, residual ``b``, and S's row sum and approximate diagonal."""

    def compute_item_sums(block: Block) -> list[np.ndarray]:
        user_index = block.index["user_id"]
        weight = 1 / (block.total("user_id") + lam)
        user_effect = block.total("user_id", block.deviation) * weight
        terms = None, weight[user_index], block.deviation - user_effect[user_index]
        return [block.total("item_id", term) for term in terms]

    partial_sums = blocks.map(
        blocks.items, compute_item_sums, "item_id", ["n", "weight", "residual"]
    )
    if blocks.rest is not None:
        weight = f"1 / (count(*) + {double(lam)})"
        by_user = blocks.rest.rows.groupBy("user_id")
        users = by_user.agg(
            *aliased_columns(weight=weight, shift=f"sum(deviation) * {weight}")
        )
        remaining = blocks.rest.attach(Lookup.build(users, "user_id"))
        partial_sums = partial_sums.union(
            remaining.selectExpr("item_id", "1D", "weight", "deviation - shift")
        )
    state = partial_sums.groupBy("item_id").agg(
        *aliased_columns(
            n="bigint(sum(n))",
            diagonal=f"sum(n) + {double(lam)} - sum(weight)",
            margin=f"{double(lam)} * (1 + sum(weight))",
            effect="0D",
            residual="sum(residual)",
        )
    )
    return Lookup.build(
        state.select("*", *aliased_columns(direction="residual / diagonal")), "item_id"
    )


def _with_matrix_vector_product(
    items: Lookup, blocks: UserBlocks, lam: float
) -> Lookup:
    """Add a ``product`` column holding S times the search direction."""

    def compute_coupling_terms(block: Block) -> list[np.ndarray]:
        direction = block.items["direction"].to_numpy()[block.index["item_id"]]
        regularized_mean = block.total("user_id", direction) / (
            block.total("user_id") + lam
        )
        return [block.total("item_id", regularized_mean[block.index["user_id"]])]

    directions = items.select("direction").recurring()
    coupling_terms = blocks.map(directions, compute_coupling_terms, "item_id", ["echo"])
    if blocks.rest is not None:
        by_user = blocks.rest.attach(directions).groupBy("user_id")
        users = by_user.agg(
            *aliased_columns(response=f"sum(direction) / (count(*) + {double(lam)})")
        )
        remaining = blocks.rest.attach(Lookup.build(users, "user_id").recurring())
        coupling_terms = coupling_terms.union(remaining.select("item_id", "response"))
    coupling_terms = coupling_terms.groupBy("item_id").agg(
        *aliased_columns(echo="sum(echo)")
    )
    product = f"(n + {double(lam)}) * direction - echo"
    state = coupling_terms.join(items.recurring().hinted(), "item_id")
    return Lookup.build(
        state.select(*items.rows.columns, *aliased_columns(product=product)), "item_id"
    )


def _measure_convergence(items: Lookup) -> tuple[float, float]:
    residual_norm_sq, error_bound = items.rows.selectExpr(
        "sum(residual * residual / diagonal)", "max(abs(residual) / margin)"
    ).first()
    return residual_norm_sq or 0.0, error_bound or 0.0


def _effects(items: Lookup, centered_ratings: DataFrame, lam: float) -> DataFrame:
    users = (
        attach(centered_ratings, items.select("effect"))
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                n="count(*)",
                effect=f"sum(deviation - effect) / (count(*) + {double(lam)})",
            )
        )
    )
    return items.rows.selectExpr(
        "'item' AS kind", "item_id AS id", "n", "effect"
    ).unionByName(users.selectExpr("'user' AS kind", "user_id AS id", "n", "effect"))
