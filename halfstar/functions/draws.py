"""Deterministic random draws, computed by hashing a seed and a row's key.

Unlike ``rand()``, the values are stable across task retries, repartitioning and query engines.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from halfstar.functions.sql import double

# A Poisson(1) draw exceeds this with probability below 1e-12.
_MAX_POISSON_DRAW = 14


def seeded_md5(seed: int, keys: Sequence[str]) -> str:
    """Return the MD5 hex digest of the seed and keys joined by colons, e.g. ``1:12:7``."""
    key_exprs = ", ".join(f"CAST({key} AS STRING)" for key in keys)
    return f"md5(concat_ws(':', '{int(seed)}', {key_exprs}))"


def seeded_md5_int(seed: int, keys: Sequence[str], digits: int) -> str:
    """Return the first ``digits`` (at most 15) hex digits of the seeded MD5 digest as a BIGINT."""
    return (
        f"CAST(conv(substr({seeded_md5(seed, keys)}, 1, {digits}), 16, 10) AS BIGINT)"
    )


def uniform(seed: int, keys: Sequence[str]) -> str:
    """Return a uniform draw in [0, 1) using xxhash64, which is much cheaper than MD5."""
    bits = f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}), 11)"
    return f"({bits} * {double(2.0**-53)})"


def poisson(uniform_draw: str) -> str:
    """Convert ``uniform_draw`` to a Poisson(1) draw using the inverse CDF."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_DRAW))
    branches = " ".join(
        f"WHEN {uniform_draw} < {double(cum_prob)} THEN {count}"
        for count, cum_prob in enumerate(cdf)
    )
    return f"CASE {branches} ELSE {_MAX_POISSON_DRAW} END"
