"""Convert texts to flat arrays of code points and words for vectorised feature extraction.

These arrays are about 50 times the size of the text, so texts are processed in fixed-size chunks
and features are accumulated across chunks. A chunk may end anywhere, even inside a word, and
results do not depend on the chunk boundaries.
"""

import codecs
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.byte_words import get_string_buffers

PIECE_BYTES = 512 * 1024

# The increment and multipliers of the SplitMix64 generator.
STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a bijective, platform-independent 64-bit hash of each integer."""
    mixed = values.astype(np.uint64, copy=False) + STEP
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def letter(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def visible(character: str) -> int:
    """Return a case-insensitive code for the character, or 0 for whitespace."""
    return 0 if character.isspace() else ord(character.lower()[0]) + 1


def map_code_points(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map each code point's character through ``func``, calling it once per distinct character."""
    alphabet = np.flatnonzero(np.bincount(code_points))
    table = np.zeros(alphabet.max(initial=0) + 1, np.int64)
    table[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return table[code_points]


class CodePointChunk(NamedTuple):
    """Consecutive code points, each with the index of its source text."""

    points: np.ndarray
    text_of: np.ndarray


def iter_code_point_chunks(texts: pa.Array) -> Iterator[CodePointChunk]:
    """Yield chunks of code points, with a line feed after each text. Null texts count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    offsets = np.append(0, pc.utf8_length(terminated).to_numpy().cumsum())
    _, data = get_string_buffers(terminated)
    byte_chunks = (
        data[i : i + PIECE_BYTES].tobytes() for i in range(0, len(data), PIECE_BYTES)
    )
    n_read = 0
    for chunk in codecs.iterdecode(byte_chunks, "utf-8"):
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        lengths = np.diff(offsets.clip(n_read, n_read + len(code_points)))
        n_read += len(code_points)
        yield CodePointChunk(code_points, np.repeat(np.arange(len(texts)), lengths))


class Words(NamedTuple):
    """Words in order, with a 64-bit hash of each and one row of prefix hashes per stem length."""

    text_of: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray


class WordScanner:
    """Scans consecutive chunks for words, defined as runs of characters with a nonzero code."""

    def __init__(
        self, char_to_code: Callable[[str], int], stem_lengths: Sequence[int] = ()
    ) -> None:
        self._code_of = char_to_code
        self._limits = np.array([np.iinfo(np.int64).max, *stem_lengths])[:, None]
        self._open_length = 0
        self._open_hashes = np.uint64(0)

    def feed(self, chunk: CodePointChunk) -> Words:
        """Return the words that end in this chunk. A trailing partial word is carried over."""
        codes = map_code_points(chunk.points, self._code_of)
        in_word = codes != 0
        boundaries = np.flatnonzero(
            np.diff(in_word, prepend=self._open_length > 0, append=False)
        )
        if self._open_length:
            boundaries = np.append(0, boundaries)
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        carried_lengths = np.zeros_like(lengths)
        carried_lengths[:1] = self._open_length

        # Hash each character with its position in the word, so cumulative sums hash any prefix.
        positions = concat_ranges(lengths)
        positions[: lengths[:1].sum()] += self._open_length
        sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(hash64(codes[in_word] | positions << 21), out=sums[1:])
        offsets = np.cumsum(lengths) - lengths
        hashes = (
            sums[offsets + (self._limits - carried_lengths).clip(0, lengths)]
            - sums[offsets]
        )
        hashes[:, :1] += self._open_hashes
        lengths = lengths + carried_lengths

        n_complete = len(starts) - int(in_word[-1])
        self._open_length = int(lengths[n_complete:].sum())
        self._open_hashes = hashes[:, n_complete:].sum(axis=1, keepdims=True)
        complete = slice(n_complete)
        text_indices = chunk.text_of[starts[complete]]
        return Words(
            text_indices, lengths[complete], hashes[0, complete], hashes[1:, complete]
        )


class KeyCounts(NamedTuple):
    """Distinct (owner, 64-bit key) pairs and their occurrence counts."""

    owners: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


class KeyCounter:
    """Counts keys per owner across chunks, using about 10 bytes per distinct pair per chunk."""

    def __init__(self) -> None:
        self._pieces: list[KeyCounts] = []

    def add(self, owners: np.ndarray, keys: np.ndarray) -> None:
        """Count the (owner, key) pairs of one chunk."""
        owners, keys, counts = _count_keys(owners, keys)
        self._pieces.append(KeyCounts(_downcast(owners), keys, _downcast(counts)))

    def parts(self) -> Iterator[KeyCounts]:
        """Drain the counter, yielding the counts in bounded-size partitions by key hash.

        If owners were added in ascending order, each partition is sorted by owner.
        """
        if len(self._pieces) == 1:
            owners, keys, counts = self._pieces.pop()
            yield KeyCounts(owners.astype(np.int64), keys, counts.astype(np.int64))
        n_partitions = -(
            -2 * sum(len(chunk.keys) for chunk in self._pieces) // PIECE_BYTES
        )
        partitions: list[list] = [[] for _ in range(n_partitions)]
        while partitions and self._pieces:
            chunk = self._pieces.pop()
            partition_ids = (hash64(chunk.keys) % n_partitions).view(np.int64)
            ends = np.bincount(partition_ids, minlength=n_partitions).cumsum()
            for partition, indices in zip(
                partitions, np.split(np.argsort(partition_ids), ends)
            ):
                partition.append([column[indices] for column in chunk])
        while partitions:
            merged = _count_keys(*map(np.concatenate, zip(*partitions.pop())))
            order = np.argsort(merged.owners, kind="stable")
            yield KeyCounts(*(column[order] for column in merged))


def _count_keys(
    owners: np.ndarray, keys: np.ndarray, weights: np.ndarray | None = None
) -> KeyCounts:
    group_ids, groups = pd.factorize(
        keys.view(np.uint64) + owners.astype(np.uint64) * STEP
    )
    representatives = np.empty(len(groups), np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    counts = np.bincount(group_ids, weights).astype(np.int64)
    return KeyCounts(
        owners[representatives].astype(np.int64), keys[representatives], counts
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
