"""Aggregations that provide the data for the study's charts."""

import math

from pyspark.sql import DataFrame

from halfstar.functions.scale import IS_VALID_RATING, RATING_VALUES, rating_quantile
from halfstar.functions.sql import array, bigint_array, double, aliased_columns
from halfstar.operators.bias import ItemTotals
from halfstar.operators.ratings import with_titles

# Whiskers extend at most this many interquartile ranges beyond the box.
_WHISKER_IQR_MULTIPLIER = 1.5

_FALLBACK_BIN_WIDTH = 0.1

# Values within this distance of a bin's upper edge, in bin widths, are treated as on the edge.
_EDGE_TOLERANCE = 1e-12


def compute_boxplot_stats(
    ratings: DataFrame, movies: DataFrame, popularity_filter: str
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per title for items matching the filter.

    ``popularity_filter`` is a predicate from ``build_popularity_filter``. A single scan counts each
    item's ratings by rating value, and all statistics are derived from those counts.
    """
    count_columns = {f"n_{index}": rating for index, rating in enumerate(RATING_VALUES)}
    item_counts = (
        ratings.where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            *aliased_columns(times_rated="count(*)", n=f"count_if({IS_VALID_RATING})"),
            *aliased_columns(
                **{
                    name: f"count_if(rating = {rating})"
                    for name, rating in count_columns.items()
                }
            ),
        )
        .where(f"({popularity_filter}) AND n > 0")
    )
    title_counts = (
        with_titles(item_counts, movies)
        .groupBy("title")
        .agg(
            *aliased_columns(**{name: f"sum({name})" for name in ("n", *count_columns)})
        )
    )

    cumulative_counts = array(
        " + ".join(list(count_columns)[: index + 1])
        for index in range(len(count_columns))
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    max_whisker_length = f"{_WHISKER_IQR_MULTIPLIER} * (q3 - q1)"
    within_fences = f"BETWEEN q1 - {max_whisker_length} AND q3 + {max_whisker_length}"
    is_inlier = {
        name: f"{rating} {within_fences}" for name, rating in count_columns.items()
    }
    inlier_values = ", ".join(
        f"IF({name} > 0 AND {is_inlier[name]}, {double(rating)}, NULL)"
        for name, rating in count_columns.items()
    )
    return (
        title_counts.select("*", *aliased_columns(stars=cumulative_counts))
        .select(
            "*",
            *aliased_columns(
                **{name: rating_quantile("stars", p) for name, p in quartiles.items()}
            ),
        )
        .select(
            "title",
            "n",
            *aliased_columns(whisker_low=f"least({inlier_values})"),
            *quartiles,
            *aliased_columns(
                whisker_high=f"greatest({inlier_values})",
                n_outliers=" + ".join(
                    f"IF({is_inlier[name]}, 0, {name})" for name in count_columns
                ),
            ),
        )
    )


def effect_histogram(totals: ItemTotals, bins: int = 10) -> DataFrame:
    """Return ``(bin, bin_low, bin_high, n_items)`` for the raw item effects, including empty bins.

    Bins are centred on multiples of ``(max - min) / (bins - 1)`` and closed on the right.
    """
    if bins < 2:
        raise ValueError(f"A histogram needs at least two bins, got {bins}")
    effects = totals.effects(lam=0).rows
    low, high = effects.selectExpr("min(item_effect)", "max(item_effect)").first()
    width = _FALLBACK_BIN_WIDTH if low == high else (high - low) / (bins - 1)
    offset = 0.5 + _EDGE_TOLERANCE

    bin_indices = []
    if low is not None:
        bin_indices = range(
            math.ceil(low / width - offset), math.ceil(high / width - offset) + 1
        )
    empty_bins = effects.sparkSession.sql(
        f"SELECT explode({bigint_array(bin_indices)}) AS bin, 0 AS n"
    )
    return (
        effects.select(
            *aliased_columns(
                bin=f"ceil(item_effect / {double(width)} - {double(offset)})", n="1"
            )
        )
        .unionByName(empty_bins)
        .groupBy("bin")
        .agg(
            *aliased_columns(
                bin_low=f"(bin - 0.5D) * {double(width)}",
                bin_high=f"(bin + 0.5D) * {double(width)}",
                n_items="sum(n)",
            )
        )
    )


def shrinkage_comparison(totals: ItemTotals, lam: float) -> DataFrame:
    """Return each item's ``original`` and ``regularized`` effect for a scatter plot."""
    return totals.table.select(
        original=totals.effect(0),
        regularized=totals.effect(lam),
        times_rated="times_rated",
        point_size="sqrt(times_rated)",
    ).rows
