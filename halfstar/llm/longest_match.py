"""An Aho-Corasick automaton that finds the longest match at every position of a symbol array.

A state depends only on the last few symbols read, so the input is split into chunks (lanes) that
overlap by the longest pattern length, and NumPy advances all lanes in vectorised steps.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

_SYMBOL_BITS = 21

# Lane length as a multiple of the longest pattern length. At 2 or more, each lane writes its own
# positions last, overwriting the warm-up states of the overlapping lane.
_LANE_PATTERNS = 4


class LongestMatchAutomaton:
    """Scans right to left, so each match is reported at the position where the pattern starts.

    Every input symbol must also be a single-symbol pattern.
    """

    def __init__(self, pattern_values: Mapping[str, int]) -> None:
        suffixes = {
            pattern[start:]
            for pattern in pattern_values
            for start in range(len(pattern))
        }
        state_ids = {"": 0}
        transitions = [-1]
        failure_links = [0]
        values = [-1]
        for suffix in sorted(sorted(suffixes), key=len):
            prefixes = (suffix[:end] for end in reversed(range(len(suffix))))
            failure_links.append(
                next(state_ids[prefix] for prefix in prefixes if prefix in state_ids)
            )
            values.append(pattern_values.get(suffix, values[failure_links[-1]]))
            transitions.append(state_ids[suffix[1:]] << _SYMBOL_BITS | ord(suffix[0]))
            state_ids[suffix] = len(state_ids)
        # Index each state by its incoming transition: the packed (parent state, symbol) pair.
        self._edges = pd.Index(transitions)
        self._fallbacks = np.array(failure_links)
        self._values = np.array(values, np.int32)
        self._alphabet = [
            ord(pattern) for pattern in pattern_values if len(pattern) == 1
        ]
        self._reach = max(map(len, pattern_values))

    def values(self, symbols: np.ndarray) -> np.ndarray:
        """Return the value of the longest pattern starting at each code point in ``symbols``."""
        if not np.isin(symbols, self._alphabet).all():
            raise ValueError("The input has a symbol that is no pattern")
        lane_size = _LANE_PATTERNS * self._reach
        ends = np.arange(len(symbols), 0, -lane_size)
        starts = np.maximum(ends - lane_size, 0)
        positions = np.minimum(ends + self._reach, len(symbols)) - 1
        states = np.zeros_like(positions)
        state_by_position = np.zeros(len(symbols), np.int32)
        while len(positions):
            next_states = self._edges.get_indexer(
                states << _SYMBOL_BITS | symbols[positions]
            )
            states = state_by_position[positions] = np.where(
                next_states < 0, self._fallbacks[states], next_states
            )
            positions -= next_states >= 0
            active = positions >= starts
            starts = starts[active]
            positions = positions[active]
            states = states[active]
        return self._values[state_by_position]
