"""An Aho-Corasick automaton over word ids, stored in flat arrays shared by workers on each host.

The patterns are the word n-grams of a set of items. States are numbered breadth-first, so their
incoming edges are sorted and a transition takes one binary search. Each state uses 13 bytes. The
arrays are distributed to each executor as a single file, which its workers memory-map.
"""

import uuid
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from halfstar.operators.cooccurrence import expand_ranges
from halfstar.sources.filesystem import NewFile
from halfstar.sources.scratch import create_scratch_folder

_LOW_32_BITS_MASK = 2**32 - 1

# Scans are vectorised over many segments (lanes) of the text, each this many windows long.
_LANE_WINDOWS = 8


@dataclass(frozen=True)
class WordAutomaton:
    """A word n-gram matcher. State 0 is the root; ``vocabulary`` word ``w`` leads to ``w + 1``.

    For each state, ``edges`` packs its parent and word into one integer, ``fallback`` holds its
    failure link (the state of its longest proper suffix), and ``matched`` holds the length of the
    longest pattern ending there. ``endings`` packs each pattern's final state with the index of its
    item in ``item_ids``.
    """

    vocabulary: pa.Array
    item_ids: pa.Array
    edges: np.ndarray
    fallback: np.ndarray
    matched: np.ndarray
    endings: np.ndarray

    @classmethod
    def build(
        cls, items: pa.ListArray, item_ids: pa.Array, window: int
    ) -> "WordAutomaton":
        """Build from each item's words. A non-empty item shorter than ``window`` is one pattern."""
        encoded = items.values.dictionary_encode()
        word_ids, offsets = (
            a.to_numpy().astype(np.int64) for a in (encoded.indices, items.offsets)
        )
        pattern_lengths = np.minimum(np.diff(offsets), window)
        item_idx, start = expand_ranges(
            offsets[:-1], offsets[1:] - pattern_lengths + (pattern_lengths > 0)
        )

        n_states = len(encoded.dictionary) + 1
        # Unused pages are never touched, so allocating for the worst case costs no extra memory.
        max_states = n_states + int((pattern_lengths[item_idx] - 1).sum())
        edges = np.zeros(max_states, np.int64)
        fallback = np.zeros(max_states, np.int32)
        matched = np.zeros(max_states, np.min_scalar_type(window))
        edges[:n_states] = np.arange(-1, n_states - 1)

        state = word_ids[start] + 1
        endings = [np.zeros(0, np.int64)]
        for depth in range(1, pattern_lengths.max(initial=0) + 1):
            is_terminal = pattern_lengths[item_idx] == depth
            matched[state[is_terminal]] = depth
            endings.append(np.unique(state[is_terminal] << 32 | item_idx[is_terminal]))
            state = state[~is_terminal]
            item_idx = item_idx[~is_terminal]
            start = start[~is_terminal]

            keys, child = np.unique(
                state << 32 | word_ids[start + depth], return_inverse=True
            )
            level = slice(n_states, n_states + len(keys))
            suffix = _step(
                edges[:n_states],
                fallback,
                fallback[keys >> 32],
                keys & _LOW_32_BITS_MASK,
            )
            edges[level], fallback[level], matched[level] = (
                keys,
                suffix,
                matched[suffix],
            )
            state, n_states = n_states + child, level.stop
        state_arrays = (values[:n_states] for values in (edges, fallback, matched))
        return cls(encoded.dictionary, item_ids, *state_arrays, np.concatenate(endings))

    def share(self, spark: SparkSession) -> str:
        """Distribute the arrays to current and future executors; return the name for ``open``."""
        arrays = {
            field.name: pa.array(getattr(self, field.name)) for field in fields(self)
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        name = f"automaton-{uuid.uuid4().hex}.arrow"
        path = f"{create_scratch_folder(spark)}/{name}"
        with NewFile(spark, path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        spark.sparkContext.addFile(path)
        return name

    @classmethod
    def open(cls, name: str) -> "WordAutomaton":
        """Memory-map a shared automaton within a task, without copying it."""
        batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
        vocabulary, item_ids, *numeric_arrays = (
            column.values for column in batch.columns
        )
        return cls(
            vocabulary, item_ids, *(values.to_numpy() for values in numeric_arrays)
        )

    def scan(
        self, words: pa.DictionaryArray, is_text_start: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the state after each word, resetting to the root wherever ``is_text_start`` is set.

        A state depends on at most the last ``window`` words, so a lane that starts with that much
        preceding context reaches the same states as a sequential scan of the whole text.
        """
        ids = (
            pc.index_in(words.dictionary, value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        lane_length = _LANE_WINDOWS * window
        overlap = window - 1
        n_lanes = len(words) // lane_length + 1
        pad_width = overlap, n_lanes * lane_length - len(words)
        padded = np.pad(
            ids.astype(np.int64)[words.indices.to_numpy()],
            pad_width,
            constant_values=-1,
        )
        is_continuation = np.pad(~is_text_start, pad_width)

        states = np.zeros((n_lanes, lane_length), np.int32)
        state = np.zeros(n_lanes, np.int64)
        for offset in range(overlap + lane_length):
            positions = slice(offset, offset + n_lanes * lane_length, lane_length)
            state = _step(
                self.edges,
                self.fallback,
                state * is_continuation[positions],
                padded[positions],
            )
            if offset >= overlap:
                states[:, offset - overlap] = state
        return states.ravel()[: len(words)]

    def items_at(self, states: np.ndarray) -> set[str]:
        """Return the ids of all items with a pattern that ends at any of ``states``."""
        matched_ids = set()
        while len(
            states := np.unique(states[self.matched[states] > 0]).astype(np.int64)
        ):
            _, ending_indices = expand_ranges(
                *np.searchsorted(self.endings, [states << 32, (states + 1) << 32])
            )
            item_indices = np.unique(self.endings[ending_indices] & _LOW_32_BITS_MASK)
            matched_ids.update(self.item_ids.take(item_indices).to_pylist())
            states = self.fallback[states]
        return matched_ids - {None}


def _step(
    edges: np.ndarray, fallback: np.ndarray, states: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return the next state for each state and word id. An id of -1 means out of vocabulary."""
    next_states = word_ids + 1
    pending = np.flatnonzero((states > 0) & (word_ids >= 0))
    states = states[pending]
    while len(pending):
        keys = states.astype(np.int64) << 32 | word_ids[pending]
        child = np.searchsorted(edges, keys, "right") - 1
        has_edge = edges[child] == keys
        next_states[pending[has_edge]] = child[has_edge]
        states = fallback[states]
        needs_retry = ~has_edge & (states > 0)
        pending = pending[needs_retry]
        states = states[needs_retry]
    return next_states
