"""Byte-pair encoding by backtracking, and decoding through an offset table.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair's text yields the same two tokens (van Antwerpen and Neubeck, 2024).
The encoder therefore takes the longest token at each position, falls back to shorter ones while the
pair is incompatible, and backtracks when none is left. Each position is backtracked from at most
once, so the running time is linear in the word length.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.batches import struct_udf
from halfstar.llm.columns import expand_struct
from halfstar.llm.longest_match import LongestMatchAutomaton
from halfstar.llm.word_splitting import (
    SYMBOLS,
    WordSplitter,
    split_into_chunks,
    is_never_split,
    to_bytes,
    to_utf8_buffer,
)

# Offset added to the last symbol of a word, for vocabularies with an end-of-word suffix.
_WORD_END = 0x200

# No byte maps to the space symbol, so it can separate words that are encoded in a single pass.
_GAP = " "

CACHE_BYTES = 24 * 1024 * 1024
_BYTES_PER_PAIR = 50

# Each text slice is hashed together with all cached words, so slice size scales with cache size.
_SLICES_PER_CACHE = 6

_ID_LISTS = pa.list_(pa.int32())


class BytePairCodec:
    """Encodes and decodes DataFrame columns with a byte-level BPE ``tokenizer.json``.

    The ids match the tokenizers library without added special tokens, truncation or padding. Each
    input row produces one output row, nulls are treated as empty, and output columns replace any of
    the same name. No shuffle is needed.

    Each task caches up to ``cache_bytes`` of encoded words and the same amount of token pairs, with
    peak memory several times that. A smaller cache is slower but produces the same ids.
    """

    def __init__(self, path: str, cache_bytes: int = CACHE_BYTES) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_tokenizer_spec(spec)
        self._encoder = _TextEncoder(spec, cache_bytes)
        self._table = OffsetTable(spec)
        self._slice_bytes = cache_bytes // _SLICES_PER_CACHE + 1

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of the full ``text``."""
        encode = self._encoder.encode
        slice_bytes = self._slice_bytes
        encode_udf = struct_udf(
            lambda texts: {"ids": encode(texts)}, "ids array<int>", slice_bytes
        )
        return expand_struct(docs, encode_udf("text"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` text column. Null and unknown ids are skipped."""
        decode = self._table.decode
        decode_udf = struct_udf(lambda ids: {"decoded": decode(ids)}, "decoded string")
        return expand_struct(df, decode_udf("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` in a single Python UDF."""
        encode = self._encoder.encode
        decode = self._table.decode

        def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
            ids = encode(texts)
            return {"ids": ids, "decoded": decode(ids)}

        round_trip_udf = struct_udf(
            encode_and_decode, "ids array<int>, decoded string", self._slice_bytes
        )
        return expand_struct(docs, round_trip_udf("text"))


class BacktrackingEncoder:
    """Encodes words with the merges of a byte-level vocabulary."""

    def __init__(
        self,
        vocab: dict[str, int],
        merges: list[list[str]],
        word_end: str = "",
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._word_end = word_end
        self._max_pairs = cache_bytes // _BYTES_PER_PAIR
        self._pair_rank = {
            (vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._halves = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in merges}
        # The word separator is a sentinel token that is not part of any merge.
        self._gap = max(vocab.values()) + 1
        self._rank = [-1] * (self._gap + 1)
        for token, pair in self._halves.items():
            self._rank[token] = self._pair_rank[pair]
        if len(self._halves) < len(merges) or any(
            self._rank[part] >= rank
            for pair, rank in self._pair_rank.items()
            for part in pair
        ):
            raise ValueError("Each token must come from one merge of earlier tokens")

        # A token is unreachable if the two tokens it is merged from are never adjacent.
        reachable = {t for name, t in vocab.items() if len(self._symbols(name)) == 1}
        for token, pair in self._halves.items():
            if reachable.issuperset(pair) and self._stay_apart(pair, self._rank[token]):
                reachable.add(token)
        token_ids = {
            self._symbols(name): t for name, t in vocab.items() if t in reachable
        }
        token_ids[_GAP] = self._gap

        self._length = [0] * len(self._rank)
        self._shorter: list[int | None] = [None] * len(self._rank)
        for symbols, token in token_ids.items():
            prefixes = (symbols[:end] for end in range(len(symbols) - 1, 0, -1))
            self._shorter[token] = next(
                (token_ids[p] for p in prefixes if p in token_ids), None
            )
            self._length[token] = len(symbols)
        self._longest = LongestMatchAutomaton(token_ids)
        self._compatible: dict[int, bool] = {}

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's tokens, as if merged in rank order. Words must be non-empty."""
        data, offsets = to_utf8_buffer(words)
        symbols, ends = SYMBOLS[data], offsets[1:]
        if self._word_end:
            symbols[ends - 1] += _WORD_END
        tokens = self._backtrack(
            self._longest.values(np.insert(symbols, ends, ord(_GAP)))
        )
        separators = np.flatnonzero(tokens == self._gap)
        return pa.ListArray.from_arrays(
            separators - np.arange(len(separators)), np.delete(tokens, separators)
        )

    def _backtrack(self, longest_tokens: np.ndarray) -> np.ndarray:
        """Return a separator, then the unique compatible token sequence that covers the input."""
        longest = np.append(longest_tokens, self._gap).data
        n_positions = len(longest_tokens)
        lengths = self._length
        next_prefix = self._shorter
        pair_cache = self._compatible
        n_tokens = len(lengths)

        tokens = [self._gap]
        dead_end = bytearray(n_positions + 1)
        pos, token = 0, longest[0]
        while pos < n_positions:
            if token is None:
                dead_end[pos] = True
                pos -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            is_compatible = pair_cache.get(tokens[-1] * n_tokens + token)
            if is_compatible is None:
                is_compatible = self._tabulate(tokens[-1], token)
            if is_compatible and not dead_end[end := pos + lengths[token]]:
                tokens.append(token)
                pos, token = end, longest[end]
            else:
                token = next_prefix[token]
        return np.array(tokens, np.int32)

    def _tabulate(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility, clearing the cache first if it is full."""
        if len(self._compatible) >= self._max_pairs:
            self._compatible.clear()
        is_compatible = self._compatible[left * len(self._length) + right] = (
            self._stay_apart((left, right))
        )
        return is_compatible

    def _symbols(self, name: str) -> str:
        stem = name.removesuffix(self._word_end)
        return (
            name if stem in (name, "") else stem[:-1] + chr(ord(stem[-1]) + _WORD_END)
        )

    def _stay_apart(
        self, pair: tuple[int, int], rank_limit: float = float("inf")
    ) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Undoes the merges that built the tokens, latest first, to check each pair that was adjacent
        at the boundary. Among merges of equal rank, the leftmost is applied first.
        """
        left, right = pair
        while self._pair_rank.get((left, right), rank_limit) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class OffsetTable:
    """The bytes of all tokens in one buffer, with the start offset of each id.

    With a byte-level decoder, decoding returns the original bytes of the text. Without a decoder,
    it returns the token strings joined by spaces, as the tokenizers library does.
    """

    def __init__(self, spec: dict) -> None:
        is_byte_level = spec["decoder"] is not None
        bytes_by_id = {
            token: to_bytes(name) if is_byte_level else name.encode()
            for name, token in spec["model"]["vocab"].items()
        } | {added["id"]: added["content"].encode() for added in spec["added_tokens"]}
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)
        ]
        self._separator = b"" if is_byte_level else b" "
        self._buffer = b"".join(token_bytes)
        self._offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)
        self._known = np.append(np.diff(self._offsets) > 0, False)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to a string. Invalid UTF-8 becomes replacement characters."""
        n_tokens = len(self._offsets) - 1
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._buffer)]
        table = pa.Array.from_buffers(pa.binary(), n_tokens, buffers)

        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = self._known[ids.clip(-1, n_tokens)]
        ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        offsets = np.append(0, ends - np.searchsorted(np.flatnonzero(~is_known), ends))
        token_bytes = pa.ListArray.from_arrays(offsets, table.take(ids[is_known]))
        joined = pc.binary_join(token_bytes, self._separator).to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())


class _TextEncoder:
    """Encodes texts by splitting them into chunks, and distinct chunks into special tokens and words."""

    def __init__(self, spec: dict, cache_bytes: int) -> None:
        model = spec["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        encoder = BacktrackingEncoder(
            model["vocab"], merges, _word_end(model), cache_bytes
        )
        self._words = _CachingWordEncoder(encoder.encode, cache_bytes)
        self._splitter = WordSplitter(spec)
        self._special_at = {
            added["content"]: n for n, added in enumerate(spec["added_tokens"])
        }
        self._special_ids = pa.array(
            [[added["id"]] for added in spec["added_tokens"]], _ID_LISTS
        )
        longest_first = sorted(self._special_at, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        return _concat_lists(
            self._encode_pieces(dict_array.dictionary).take(dict_array.indices), offsets
        )

    def _encode_pieces(self, chunks: pa.Array) -> pa.Array:
        is_plain, plain_words = self._splitter.plain_words(chunks)
        words, indices, offsets = self._split(chunks.filter(~is_plain).to_pylist())
        ids = self._words.ids(pa.concat_arrays([words, plain_words]))
        split_ids = _concat_lists(
            pa.concat_arrays([self._special_ids, ids]).take(indices), offsets
        )
        order = (
            np.where(is_plain, len(split_ids) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([split_ids, ids[len(words) :]]).take(order)

    def _split(self, chunks: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the words, each part's index into special tokens + words, and chunk offsets."""
        words = []
        indices = []
        offsets = [0]
        n_special = len(self._special_ids)
        for chunk in chunks:
            for part in self._special_pattern.split(chunk):
                if part in self._special_at:
                    indices.append(self._special_at[part])
                else:
                    start = n_special + len(words)
                    words += self._splitter.words(part)
                    indices += range(start, n_special + len(words))
            offsets.append(len(indices))
        return (
            pa.array(words, pa.string()),
            np.array(indices, np.int64),
            np.array(offsets),
        )


class _CachingWordEncoder:
    """Encodes only distinct uncached words, and clears the cache when it exceeds ``max_bytes``."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array], max_bytes: int) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def ids(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        # The dictionary is ordered by first occurrence, so cached words keep their indices.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        # Otherwise Arrow retains the hash table's memory while Python allocates more for encoding.
        pa.default_memory_pool().release_unused()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        self._words = dict_array.dictionary
        token_ids = self._ids.take(dict_array.indices[n_cached:])
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        return token_ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LISTS)


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _word_end(model: dict) -> str:
    return model.get("end_of_word_suffix") or ""


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"]
    added_tokens = spec["added_tokens"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    byte_tokens = [name for name in model["vocab"] if len(name) == 1]
    n_covered = sum(name + _word_end(model) in model["vocab"] for name in byte_tokens)
    requirements = {
        "a plain BPE model": model.get("type", "BPE") == "BPE"
        and not any(map(model.get, options)),
        "a token for every byte": n_covered == 256,
        "a byte-level decoder or none": decoder is None
        or decoder["type"] == "ByteLevel",
        "literal added tokens": not any(
            t[flag] for t in added_tokens for flag in flags
        ),
        "added tokens of one piece": all(
            is_never_split(t["content"]) for t in added_tokens
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer file must have {', '.join(unmet)}")
