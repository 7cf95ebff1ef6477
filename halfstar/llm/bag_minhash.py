"""Bags of word shingles and their BagMinHash signatures (Ertl, 2018).

An element of weight w generates the points of a Poisson process over the weights (0, w]. Each point
is assigned to a random signature slot, and each slot keeps its earliest point. The probability that
two bags match in a slot equals their weighted Jaccard similarity.

The weight axis is split hierarchically. The top level has the ranges (0, 1], (1, 2], (2, 4], (4, 8]
and so on, each with one process whose rate is the range's width. A point is assigned to a unit of
weight by bisecting its range with random bits, so the cost per element is logarithmic in its
weight. A process stops once it passes the latest point in the signature, which for a long text
happens after the first draw.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.characters import (
    STEP,
    KeyCounts,
    KeyCounter,
    WordScanner,
    concat_ranges,
    iter_code_point_chunks,
    hash64,
    visible,
)

# A point packs its float32 time (whose bits sort like an integer) above its 32-bit hash.
_NEVER = np.uint64(np.float32(np.inf).view(np.uint32)) << 32

_TOKENS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class ShingleBags:
    """The shingle multisets of an array of texts, processed in chunks of bounded size.

    Words are split on whitespace and lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """

    texts: pa.Array
    shingle_words: int

    def tokens(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield disjoint chunks of ``(text index, token)`` in text order.

        A token combines a shingle with its occurrence index, so set intersection on tokens is
        equivalent to multiset intersection on shingles.
        """
        for text_idx, shingles, weights in self._counts():
            n_emitted = 0
            while len(weights):
                fits_in_chunk = weights.sum() <= _TOKENS_AT_ONCE
                max_repeats = (
                    weights.max()
                    if fits_in_chunk
                    else _TOKENS_AT_ONCE // len(weights) + 1
                )
                n_repeats = np.minimum(weights, max_repeats)
                occurrence_idx = (n_emitted + concat_ranges(n_repeats)).astype(
                    np.uint64
                )
                tokens = np.repeat(shingles, n_repeats) + occurrence_idx * STEP
                yield np.repeat(text_idx, n_repeats), tokens.view(np.int64)
                remaining = weights > max_repeats
                text_idx = text_idx[remaining]
                shingles = shingles[remaining]
                weights = weights[remaining] - max_repeats
                n_emitted += max_repeats

    def sketch(self, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle count, including duplicates, and its signature.

        Each slot holds the 32-bit hash of its earliest point. An empty bag's signature is all zeros.
        """
        sizes = np.zeros(len(self.texts))
        signatures = np.full((len(self.texts), n_slots), _NEVER)
        for chunk in self._counts():
            sizes += np.bincount(chunk.owners, chunk.counts, len(sizes))
            _update_signatures(chunk, signatures)
        return sizes.astype(np.int64), signatures.astype("<u4")

    def _counts(self) -> Iterator[KeyCounts]:
        width = self.shingle_words
        scanner = WordScanner(visible)
        counter = KeyCounter()
        # Carry a chunk's trailing words over to the next chunk, where their text may continue.
        text_idx, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        started_text = -1

        def add_shingles(
            text_idx: np.ndarray, hashes: np.ndarray, unfinished_text: int
        ) -> None:
            n_words = np.bincount(text_idx)
            may_be_short = ~np.isin(
                np.arange(len(n_words)), (started_text, unfinished_text)
            )
            n_shingles = np.maximum(n_words - width + 1, may_be_short)
            is_start = concat_ranges(n_words) < n_shingles[text_idx]
            counter.add(
                text_idx[is_start], _hash_shingles(text_idx, hashes, is_start, width)
            )

        for chunk in iter_code_point_chunks(self.texts):
            words = scanner.feed(chunk)
            last_text = chunk.text_of[-1]
            text_idx, hashes = np.append(text_idx, words.text_of), np.append(
                hashes, words.hashes
            )
            add_shingles(text_idx, hashes, unfinished_text=last_text)
            n_last_words = np.count_nonzero(text_idx == last_text)
            started_text = last_text if n_last_words >= width else started_text
            carryover = slice(len(hashes) - min(n_last_words, width - 1), None)
            text_idx, hashes = text_idx[carryover], hashes[carryover]
        if len(text_idx) and text_idx[0] != started_text:
            add_shingles(text_idx, hashes, unfinished_text=-1)
        return counter.parts()


def _hash_shingles(
    text_idx: np.ndarray, words: np.ndarray, is_start: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width`` consecutive words beginning at each position where ``is_start`` is set."""
    # Zero padding after each text completes a short text's shingle and separates adjacent texts.
    positions = np.arange(len(words)) + text_idx * width
    padded = np.zeros(positions.max(initial=0) + width, np.uint64)
    padded[positions] = words
    starts = positions[is_start]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = hash64(shingles ^ padded[starts + offset])
    return shingles


def _update_signatures(bags: KeyCounts, signatures: np.ndarray) -> None:
    """Update ``signatures`` in place, running each Poisson process until it cannot lower a slot."""
    n_slots = signatures.shape[1]
    n_levels = np.frexp(bags.counts - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(n_levels)), n_levels)
    level = concat_ranges(n_levels)
    lower_bound = (1 << level) >> 1
    width = np.maximum(lower_bound, 1)
    covered = bags.counts[element_idx] - lower_bound
    seed = hash64(bags.keys[element_idx] ^ hash64(level))
    text_idx, elapsed = bags.owners[element_idx], np.zeros(len(element_idx))

    n_drawn = 0
    while len(seed):
        draw_idx = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        draws = hash64(seed + draw_idx[:, None] * STEP)
        gaps = -np.log(((draws >> 11) + 1) * 2.0**-53)
        times = elapsed + np.cumsum(gaps, axis=0) / width
        point_hashes = hash64(draws)
        slots = text_idx * n_slots + ((point_hashes >> 32) * n_slots >> 32).view(
            np.int64
        )
        points = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        points |= point_hashes & 0xFFFFFFFF
        partial_idx = np.flatnonzero(covered < width)
        weight_offset = (
            hash64(point_hashes[:, partial_idx]).view(np.int64) & width[partial_idx] - 1
        )
        points[:, partial_idx] = np.where(
            weight_offset < covered[partial_idx], points[:, partial_idx], _NEVER
        )
        np.minimum.at(signatures.ravel(), slots.ravel(), points.ravel())

        n_drawn += len(draw_idx)
        max_times = (signatures.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        active = np.flatnonzero(times[-1].astype(np.float32) <= max_times[text_idx])
        seed, text_idx, width, covered, elapsed = (
            values[active] for values in (seed, text_idx, width, covered, times[-1])
        )
