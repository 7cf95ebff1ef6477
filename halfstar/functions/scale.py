"""The half-star rating scale, validation rules, and exact quantiles from rating counts."""

from halfstar.functions.sql import array, double

RATING_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

IS_VALID_RATING = f"rating IN ({', '.join(map(str, RATING_VALUES))})"

IS_VALID_ROW = f"user_id IS NOT NULL AND item_id IS NOT NULL AND {IS_VALID_RATING}"

# The first failed check, which excludes the row from the models, or 'usable' if all pass.
VALIDATION_STATUS = f"""CASE
    WHEN user_id IS NULL THEN 'no_user'
    WHEN item_id IS NULL THEN 'no_item'
    WHEN rating IS NULL THEN 'no_rating'
    WHEN NOT {IS_VALID_RATING} THEN 'off_scale'
    ELSE 'usable'
END"""


def cumulative_rating_counts() -> str:
    """Aggregate ratings into an array of cumulative counts, one per rating value.

    Ten counters describe a group of any size exactly and allow map-side partial aggregation.
    """
    return array(
        f"sum(IF(rating <= {double(rating)}, 1, 0))" for rating in RATING_VALUES
    )


def rating_quantile(cumulative_counts: str, p: float) -> str:
    """Compute a group's linearly interpolated ``p``-quantile from its cumulative rating counts."""
    position = f"({double(p)} * ({cumulative_counts}[{len(RATING_VALUES) - 1}] - 1))"
    lower = _rating_at_position(cumulative_counts, f"floor({position})")
    upper = _rating_at_position(cumulative_counts, f"ceil({position})")
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def _rating_at_position(cumulative_counts: str, position: str) -> str:
    branches = " ".join(
        f"WHEN {position} < {cumulative_counts}[{index}] THEN {double(rating)}"
        for index, rating in enumerate(RATING_VALUES)
    )
    return f"(CASE {branches} END)"
