"""Token alignment between two tokenizers, for transferring labels or logits between models.

Each tokenizer's tokens are indexed by their end byte offset. The offsets common to both split the
two id sequences into groups that decode to the same bytes, and within a group every token from one
tokenizer is linked to every token from the other. Spark then counts the linked id pairs across the
corpus to find each id's most frequent matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import slice_by_sizes, slice_array, streaming_udf
from halfstar.llm.columns import restore_columns, alias_by_position, expand_struct
from halfstar.llm.vocabularies import Vocabulary, pretokenize
from halfstar.operators.cooccurrence import expand_ranges
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import stage

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_FIELDS = f"""{", ".join(f"{name} bigint" for name in _COUNTS)},
    groups string, links array<struct<a: int, b: int, n: bigint>>"""

# Texts totalling this many bytes share one alignment table of distinct words.
_SHARING_BYTES = 8 * 1024 * 1024
_ENCODING_BYTES = 32 * 1024
_WORDS_AT_ONCE = 64 * 1024

# Chunk sizes for very long words: bytes per end-offset index, and groups expanded at a time.
_INDEXED_BYTES = 256 * 1024
_GROUPS_AT_ONCE = 128 * 1024

# Links are far larger in memory than on disk, and readers load a whole row group at once.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

_LOW_HALF = 2**32 - 1


@dataclass(frozen=True)
class TokenAligner:
    """Aligns the tokenizers A and B, each a byte-level ``.json`` or a SentencePiece model."""

    a_path: str
    b_path: str

    def align(self, docs: DataFrame) -> DataFrame:
        """Add the token alignment of each full ``text``, prefixed with a space, to ``docs``.

        The added columns replace any existing columns with the same name:

        * ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: token, group and link counts;
        * ``groups``: all ids in order, as ``a1,a2|b1;a3|b2,b3`` (see ``parse_groups``);
        * ``links``: each distinct linked id pair ``a`` and ``b``, with its occurrence count ``n``.

        Each input row, including duplicates, produces one output row, so empty input stays empty.
        A text has no tokens if it is null, empty, or does not round-trip byte for byte through both
        tokenizers. No shuffle is needed, and the cost of a large group depends on its distinct ids
        rather than its links. Long texts, with or without spaces, are encoded in chunks and get the
        same tokens as if they were encoded in one pass.
        """
        vocabs = [
            Vocabulary.load(docs.sparkSession, path)
            for path in (self.a_path, self.b_path)
        ]
        align_udf = streaming_udf(
            partial(align_texts, sides=vocabs), _FIELDS, _SHARING_BYTES
        )
        return expand_struct(docs, align_udf("text"))


def parse_groups(groups: str = "groups") -> Column:
    """Parse the ``groups`` column into an array of structs with id arrays ``a`` and ``b``."""
    a, b = (
        f"CAST(split(substring_index(one, '|', {n}), ',') AS ARRAY<INT>)"
        for n in (1, -1)
    )
    groups_expr = f"array_remove(split(`{groups}`, ';'), '')"
    return F.expr(f"transform({groups_expr}, one -> named_struct('a', {a}, 'b', {b}))")


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return ``(a, b, n_docs, is_best)``: rows per id pair, flagging the top pairs per ``a``."""
    counts = (
        aligned_df.selectExpr("inline(links)")
        .groupBy("a", "b")
        .agg(*aliased_columns(n_docs="count(*)"))
    )
    # Each window partition is bounded by the size of the other vocabulary.
    return counts.select(
        "*", *aliased_columns(is_best="n_docs = max(n_docs) OVER (PARTITION BY a)")
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` with scores of how frequent each row's links are across the table.

    ``n_best`` counts the links whose pair is marked ``is_best`` by ``count_links``, including ties,
    and ``count_sum`` sums ``n_docs`` over all links. Both are 0 for rows without links and replace
    existing columns with the same name. Duplicate rows count as separate documents. Texts are
    tokenised only once; all other columns are staged and shuffled, so drop unneeded ones first.
    """
    passthrough_df = aligned_df.drop("links")
    row_id = F.monotonically_increasing_id().alias("row_no")
    staged_df = stage(
        aligned_df.select(*alias_by_position(passthrough_df), "links", row_id),
        _ROW_GROUP_BYTES,
    )
    link_counts = Lookup.build(count_links(staged_df), "a", "b")
    scores = (
        attach(
            staged_df.selectExpr("row_no", "inline(links)"), link_counts, how="inner"
        )
        .groupBy("row_no")
        .agg(
            *aliased_columns(
                n_best="sum(IF(is_best, n, 0))", count_sum="sum(n * n_docs)"
            )
        )
    )
    scored_df = staged_df.drop("links").join(scores.hint("merge"), "row_no", "left")
    score_exprs = {name: f"coalesce({name}, 0)" for name in ("n_best", "count_sum")}
    return restore_columns(scored_df, passthrough_df, **score_exprs)


def align_texts(texts: pa.Array, sides: list[Vocabulary]) -> Iterator[dict]:
    """Compute the ``TokenAligner.align`` columns for ``texts`` in small batches of rows."""
    words = pretokenize(texts, sides)
    dict_encoded = words.values.dictionary_encode()
    table = _WordAlignmentTable(dict_encoded.dictionary, sides)
    word_ids = pa.ListArray.from_arrays(words.offsets, dict_encoded.indices)
    return (
        table.assemble(word_ids[rows]) for rows in slice_array(word_ids, _WORDS_AT_ONCE)
    )


def find_common_boundaries(
    a_sizes: Sequence[int], b_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tokenizer's cumulative token count at offset 0 and at every shared boundary."""
    a_boundaries = [np.zeros(1, np.int32)]
    b_boundaries = [np.zeros(1, np.int32)]
    for a_index, b_index in zip(
        _iter_token_end_indexes(a_sizes), _iter_token_end_indexes(b_sizes)
    ):
        common_ends = sorted(a_index.keys() & b_index.keys())
        a_boundaries.append(np.fromiter(map(a_index.get, common_ends), np.int32))
        b_boundaries.append(np.fromiter(map(b_index.get, common_ends), np.int32))
    return np.concatenate(a_boundaries), np.concatenate(b_boundaries)


def _iter_token_end_indexes(sizes: Sequence[int]) -> Iterator[dict[int, int]]:
    """Yield one dict per chunk of bytes, mapping token end offsets to 1-based token positions."""
    ends = np.cumsum(sizes, dtype=np.int32)
    chunk_limits = np.arange(
        _INDEXED_BYTES, ends.max(initial=0), _INDEXED_BYTES, dtype=np.int32
    )
    positions = count(1)
    for chunk in np.split(ends, np.searchsorted(ends, chunk_limits)):
        yield dict(zip(chunk.tolist(), positions))


class _Slices(NamedTuple):
    """One tokenizer's token ids and the offsets that split them into groups."""

    ids: np.ndarray
    cuts: np.ndarray

    def part(self, start: int, n_groups: int) -> "_Slices":
        """Return up to ``n_groups`` groups, beginning at index ``start``."""
        offsets = self.cuts[start : start + n_groups + 1]
        return _Slices(self.ids[offsets[0] : offsets[-1]], offsets - offsets[0])

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bit-packed (group index, token id) keys and their counts."""
        group_idx = np.repeat(np.arange(len(self.cuts) - 1), np.diff(self.cuts))
        return np.unique(group_idx << 32 | self.ids, return_counts=True)

    def notation(self) -> pa.Array:
        """Format each group's ids as a comma-separated string."""
        id_strings = pa.array(self.ids).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(self.cuts, id_strings), ",")


class _WordAlignmentTable:
    """Alignments of distinct words. Tokens never span words, so these combine into whole texts."""

    def __init__(self, words: pa.Array, sides: list[Vocabulary]) -> None:
        sizes = pc.binary_length(words).to_numpy()
        batches = (
            _align_words(words[rows], sides)
            for rows in slice_by_sizes(sizes, _ENCODING_BYTES)
        )
        table = pa.concat_batches(list(batches))
        self._faithful = table["faithful"].to_numpy(zero_copy_only=False)
        self._counts = {name: table[name].to_numpy() for name in _COUNTS}
        self._groups = table["groups"]
        self._first_link = table["pairs"].offsets.to_numpy().astype(np.int64)
        self._pair_of, self._pairs = pd.factorize(table["pairs"].values.to_numpy())
        self._times = table["times"].values.to_numpy()

    def assemble(self, texts: pa.ListArray) -> dict:
        """Build the output columns for texts given as lists of word indices."""
        n_texts, word_idx = len(texts), texts.flatten().to_numpy().astype(np.int64)
        text_idx = np.repeat(np.arange(n_texts), texts.value_lengths().to_numpy())
        valid_mask = (np.bincount(text_idx, ~self._faithful[word_idx], n_texts) == 0)[
            text_idx
        ]
        word_idx, text_idx = word_idx[valid_mask], text_idx[valid_mask]
        groups = pc.binary_join(
            _to_list_array(text_idx, n_texts, self._groups.take(word_idx)), ";"
        )

        keys, word_counts = np.unique(text_idx << 32 | word_idx, return_counts=True)
        text_idx, word_idx = keys >> 32, keys & _LOW_HALF
        totals = {
            n: _sum_by_group(text_idx, v[word_idx] * word_counts, n_texts)
            for n, v in self._counts.items()
        }
        key_idx, link_idx = expand_ranges(
            self._first_link[word_idx], self._first_link[word_idx + 1]
        )
        weights = self._times[link_idx] * word_counts[key_idx]
        text_idx, pair_codes, link_counts = _sum_by_group_and_code(
            text_idx[key_idx], self._pair_of[link_idx], weights
        )
        pairs = self._pairs[pair_codes]
        a, b = (ids.astype(np.int32) for ids in (pairs >> 32, pairs & _LOW_HALF))
        links = pa.StructArray.from_arrays([a, b, link_counts], ["a", "b", "n"])
        return totals | {
            "groups": groups,
            "links": _to_list_array(text_idx, n_texts, links),
        }


def _align_words(words: pa.Array, sides: list[Vocabulary]) -> pa.RecordBatch:
    """Return one alignment row per word.

    A word is ``faithful`` if it round-trips through both tokenizers; otherwise it has no tokens.
    """
    encoded = [vocab.encode(words) for vocab in sides]
    expected_bytes = words.cast(pa.binary())
    round_trips = pc.and_(
        *(
            pc.equal(vocab.spell(ids), expected_bytes)
            for vocab, ids in zip(sides, encoded)
        )
    )
    valid_ids = [ids.filter(round_trips).flatten().to_numpy() for ids in encoded]
    n_a, n_b = (
        pc.if_else(round_trips, ids.value_lengths(), 0).to_numpy() for ids in encoded
    )
    a, b = map(
        _Slices,
        valid_ids,
        find_common_boundaries(*map(Vocabulary.sizes, sides, valid_ids)),
    )
    group_offsets = np.searchsorted(a.cuts, np.append(0, n_a.cumsum()))

    group_strings, link_chunks = [], []
    for start in range(0, len(a.cuts), _GROUPS_AT_ONCE):
        left, right = (slices.part(start, _GROUPS_AT_ONCE) for slices in (a, b))
        group_strings.append(
            pc.binary_join_element_wise(left.notation(), right.notation(), "|")
        )
        group_idx, pairs, link_counts = _count_slice_links(left, right)
        word_idx = np.searchsorted(group_offsets, start + group_idx, side="right") - 1
        link_chunks.append(_sum_by_packed_pair(word_idx, pairs, link_counts))
    if len(link_chunks) > 1:
        link_chunks = [_sum_by_packed_pair(*map(np.concatenate, zip(*link_chunks)))]
    ((word_idx, pairs, link_counts),) = link_chunks
    group_strings = pa.ListArray.from_arrays(
        group_offsets, pa.concat_arrays(group_strings)
    )
    return pa.record_batch(
        {
            "faithful": round_trips,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(group_offsets),
            "n_links": _sum_by_group(word_idx, link_counts, len(words)),
            "groups": pc.binary_join(group_strings, ";"),
            "pairs": _to_list_array(word_idx, len(words), pairs),
            "times": _to_list_array(word_idx, len(words), link_counts),
        }
    )


def _count_slice_links(
    a: _Slices, b: _Slices
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, bit-packed id pair and count of each distinct link per group."""
    (left_keys, left_counts), (right_keys, right_counts) = a.distinct(), b.distinct()
    offsets = np.append(0, np.bincount(right_keys >> 32).cumsum())
    left_idx, right_idx = expand_ranges(
        offsets[left_keys >> 32], offsets[(left_keys >> 32) + 1]
    )
    pairs = left_keys[left_idx] << 32 | right_keys[right_idx] & _LOW_HALF
    return (
        left_keys[left_idx] >> 32,
        pairs,
        left_counts[left_idx] * right_counts[right_idx],
    )


def _sum_by_packed_pair(
    group_ids: np.ndarray, pairs: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_sum_by_group_and_code``, for packed pairs, which leave no bits for a group id."""
    pair_codes, distinct_pairs = pd.factorize(pairs)
    group_ids, pair_codes, times = _sum_by_group_and_code(group_ids, pair_codes, times)
    return group_ids, distinct_pairs[pair_codes], times


def _sum_by_group_and_code(
    group_ids: np.ndarray, codes: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ``times`` per distinct (group id, code), in order of first occurrence."""
    key_idx, keys = pd.factorize(group_ids << 32 | codes)
    return keys >> 32, keys & _LOW_HALF, _sum_by_group(key_idx, times, len(keys))


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    totals = np.zeros(n_groups, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


def _to_list_array(
    group_ids: np.ndarray, n_groups: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Collect ``values`` into one list per group. ``group_ids`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)), values
    )
