"""SQL expressions for bias effects, error metrics and floating-point comparison."""

from fractions import Fraction

from halfstar.functions.sql import double

# A model is acceptable when its RMSE is below this threshold.
TARGET_RMSE = 0.85

# Beyond this decimal place, sums of doubles vary with summation order.
_ROUNDING_DECIMALS = 12


def rmse(error: str) -> str:
    """Aggregate ``error`` into an RMSE. Any null error yields null rather than a partial score."""
    return f"IF(count({error}) = count(*), sqrt(avg(pow({error}, 2))), NULL)"


def meets_target(score: str, target: float = TARGET_RMSE) -> str:
    """Return a predicate that checks whether ``score`` is below ``target``."""
    return f"({score} < {double(target)})"


def round_for_comparison(value: str) -> str:
    """Round off floating-point noise so that mathematically equal values compare equal."""
    scale = double(10.0**_ROUNDING_DECIMALS)
    return f"(rint(({value}) * {scale}) / {scale})"


def shrunken_effect(total: str, count: str, mu: Fraction, lam: float) -> str:
    """Compute ``sum(rating - mu) / (count + lam)`` from a group's rating total and count.

    It is evaluated as a shrunken mean minus ``mu``. Half-star ratings sum exactly, so the mean is
    a single division of exact operands, and mathematically equal effects yield the same double.
    """
    prior = Fraction(lam) * mu
    scale = double(prior.denominator)
    numerator = f"{total} * {scale} + {double(prior.numerator)}"
    return f"(({numerator}) / (({count} + {double(lam)}) * {scale}) - {double(mu)})"


def residual_sum(total: str, count: str, mu: Fraction) -> str:
    """Compute ``sum(rating - mu)`` from a group's total and count without rounding ``mu`` first."""
    scale = double(mu.denominator)
    return f"(({total} * {scale} - {count} * {double(mu.numerator)}) / {scale})"
