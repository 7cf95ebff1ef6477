"""Exact, deterministic stratified sampling of the rows with the smallest hashes in each stratum.

No global sort is needed. Hashes are uniform, so the cutoff falls in a narrow, predictable range and
can be found from a histogram of that range. Each row is then flagged by comparing its hash to a
constant. Each (seed, stratum) group, identified by the ``lot`` column, has its own cutoff.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from halfstar.functions.draws import seeded_md5, seeded_md5_int
from halfstar.functions.sql import bigint_array, double, aliased_columns, case_when
from halfstar.operators.ratings import filter_usable
from halfstar.sources.scratch import stage

TEST_SHARE = 0.1

# Stratum boundaries are the distinct values of these rating quantiles.
_CUT_QUANTILES = (0, 0.25, 0.5, 0.75, 1)

# Number of leading hex digits of a row's digest that form its integer hash prefix (``ticket``).
_TICKET_DIGITS = 15

# Histogram bins per hash range in each pass, which bounds the rows collected to the driver.
_CELLS = 65_536

# The initial search range spans this many standard deviations on each side of the expected cutoff.
_BAND_DEVIATIONS = 4


def draw_stratified_samples(
    ratings: DataFrame,
    keys: Sequence[str] = ("rating_id",),
    share: float = TEST_SHARE,
    seeds: Sequence[int] = (1,),
) -> DataFrame:
    """Return the usable ratings once per seed (``trial``), with ``stratum`` and a ``held`` flag.

    In a stratum of n rows, the ``ceil(n * share)`` rows with the smallest hashes are held out.
    """
    return unpivot_holdout_flags(with_holdout_flags(ratings, keys, share, seeds), seeds)


def unpivot_holdout_flags(marked: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Unpivot ``with_holdout_flags`` output to the long format of ``draw_stratified_samples``."""
    flag_cols = [f"held_{index}" for index in range(len(seeds))]
    unpivot_exprs = [f"{seeds[0]} AS trial", "held_0 AS held"]
    if len(seeds) > 1:
        stack_args = ", ".join(
            f"{seed}, {flag_col}" for seed, flag_col in zip(seeds, flag_cols)
        )
        unpivot_exprs = [f"stack({len(seeds)}, {stack_args}) AS (trial, held)"]
    passthrough_cols = marked.drop("stratum", *flag_cols).columns
    return marked.selectExpr("*", *unpivot_exprs).select(
        *passthrough_cols, "trial", "stratum", "held"
    )


def with_holdout_flags(
    ratings: DataFrame, keys: Sequence[str], share: float, seeds: Sequence[int]
) -> DataFrame:
    """Return usable ratings with ``stratum`` and one flag per seed: ``held_0``, ``held_1``, ..."""
    validate_share(share)
    if not seeds or len(set(seeds)) < len(seeds):
        raise ValueError(f"Need at least one seed, and none twice, got {seeds}")
    hash_exprs = {
        f"_ticket_{n}": seeded_md5_int(s, keys, _TICKET_DIGITS)
        for n, s in enumerate(seeds)
    }
    hashed = stage(filter_usable(ratings).select("*", *aliased_columns(**hash_exprs)))
    stratum_expr, stratum_sizes = _compute_strata(hashed)

    projections, group_sizes = [], {}
    for index, (seed, hash_col) in enumerate(zip(seeds, hash_exprs)):
        group_offset = index * len(_CUT_QUANTILES)
        group_sizes |= {
            group_offset + stratum: size for stratum, size in stratum_sizes.items()
        }
        group_expr = f"{group_offset} + {stratum_expr}"
        projections.append(
            aliased_columns(
                lot=group_expr, ticket=hash_col, digest=seeded_md5(seed, keys)
            )
        )
    entries = reduce(
        DataFrame.unionByName,
        (hashed.select(*projection) for projection in projections),
    )
    conditions = _build_holdout_conditions(entries, group_sizes, share)

    flagged = hashed.select("*", *aliased_columns(stratum=stratum_expr))
    for index, projection in enumerate(projections):
        seed_conditions = {
            group: condition
            for group, condition in conditions.items()
            if group // len(_CUT_QUANTILES) == index
        }
        held_flag = aliased_columns(
            **{f"held_{index}": case_when("lot", seed_conditions, "BOOLEAN")}
        )
        flagged = flagged.select("*", *projection).select(*flagged.columns, *held_flag)
    return flagged.drop(*hash_exprs)


def validate_share(share: float) -> None:
    """Raise ``ValueError`` unless ``0 < share < 1``, since train or test would be empty."""
    if not 0 < share < 1:
        raise ValueError(f"The held share must lie between 0 and 1, got {share}")


def compute_stratum_boundaries(rating_counts: Mapping[float, int]) -> list[float]:
    """Return the distinct min, max and linearly interpolated quartiles of a rating histogram."""
    if not rating_counts:
        return []
    values = sorted(rating_counts)
    cumulative_counts = list(accumulate(rating_counts[value] for value in values))
    boundaries = set()
    for p in _CUT_QUANTILES:
        position = p * (cumulative_counts[-1] - 1)
        lower = values[bisect_right(cumulative_counts, math.floor(position))]
        upper = values[bisect_right(cumulative_counts, math.ceil(position))]
        boundaries.add(lower + position % 1 * (upper - lower))
    return sorted(boundaries)


def _compute_strata(rows: DataFrame) -> tuple[str, Mapping[int, int]]:
    """Return a SQL expression assigning rows to right-closed strata, and each stratum's size."""
    rating_counts = dict(rows.groupBy("rating").count().collect())
    inner_boundaries = compute_stratum_boundaries(rating_counts)[1:-1]
    sizes = Counter()
    for rating, count in rating_counts.items():
        sizes[1 + bisect_left(inner_boundaries, rating)] += count
    return (
        " + ".join(
            [
                "1",
                *(
                    f"CAST(rating > {double(boundary)} AS INT)"
                    for boundary in inner_boundaries
                ),
            ]
        ),
        sizes,
    )


def _build_holdout_conditions(
    entries: DataFrame, group_sizes: Mapping[int, int], share: float
) -> dict[int, str]:
    """Build a SQL predicate per group that selects the ``share`` of rows with the smallest hashes.

    This usually takes one pass over the data.
    """
    target_counts = {
        group: math.ceil(size * Fraction(str(share)))
        for group, size in group_sizes.items()
    }
    search_ranges = {
        group: _estimate_cutoff_range(size, share)
        for group, size in group_sizes.items()
    }
    conditions = {}
    while search_ranges:
        histograms = _build_hash_histograms(entries, search_ranges)
        for group, (_, high) in list(search_ranges.items()):
            cumulative_counts = list(
                accumulate(hash_bin.n for hash_bin in histograms[group])
            )
            index = bisect_left(cumulative_counts, target_counts[group])
            if index == len(cumulative_counts):
                search_ranges[group] = (high + 1, 16**_TICKET_DIGITS - 1)
                continue
            cutoff_bin = histograms[group][index]
            surplus = cumulative_counts[index] - target_counts[group]
            if surplus == 0:
                conditions[group] = f"ticket <= {cutoff_bin.high}"
            elif cutoff_bin.low == cutoff_bin.high:
                conditions[group] = _break_tie(
                    entries, group, cutoff_bin.low, cutoff_bin.n - surplus
                )
            else:
                search_ranges[group] = (cutoff_bin.low, cutoff_bin.high)
        search_ranges = {
            group: bounds
            for group, bounds in search_ranges.items()
            if group not in conditions
        }
    return conditions


def _estimate_cutoff_range(size: int, share: float) -> tuple[int, int]:
    margin = _BAND_DEVIATIONS * (math.sqrt(share * (1 - share) / size) + 1 / size)
    n_hash_values = 16**_TICKET_DIGITS
    return int(max(share - margin, 0) * n_hash_values), int(
        min(share + margin, 1) * n_hash_values
    )


def _build_hash_histograms(
    entries: DataFrame, search_ranges: Mapping[int, tuple[int, int]]
) -> dict[int, list[Row]]:
    """Return each group's non-empty bins in order. Hashes below its range share the first bin."""
    bounds = [
        search_ranges.get(group, (0, -1)) for group in range(max(search_ranges) + 1)
    ]
    low_expr, high_expr = (
        f"get({bigint_array(endpoints)}, lot)" for endpoints in zip(*bounds)
    )
    bin_expr = (
        f"IF(ticket < low, -1, (ticket - low) DIV ((high - low) DIV {_CELLS} + 1))"
    )
    bin_counts = (
        entries.select("lot", "ticket", *aliased_columns(low=low_expr, high=high_expr))
        .where(f"ticket <= {max(high for _, high in bounds)} AND ticket <= high")
        .select("lot", "ticket", *aliased_columns(cell=bin_expr))
        .groupBy("lot", "cell")
        .agg(*aliased_columns(n="count(*)", low="min(ticket)", high="max(ticket)"))
    )
    histograms = defaultdict(list)
    for hash_bin in sorted(bin_counts.collect()):
        histograms[hash_bin.lot].append(hash_bin)
    return histograms


def _break_tie(entries: DataFrame, lot: int, ticket: int, n_required: int) -> str:
    """Return a predicate that uses the full digest to break ties at the cutoff hash prefix."""
    tied = (
        entries.where(f"lot = {lot} AND ticket = {ticket}")
        .orderBy("digest")
        .limit(n_required)
    )
    cutoff_digest = tied.selectExpr("max(digest)").first()[0]
    return f"ticket < {ticket} OR (ticket = {ticket} AND digest <= '{cutoff_digest}')"
