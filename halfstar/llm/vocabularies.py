"""A common interface to pretrained tokenizers: encode words to token ids and decode ids to bytes.

Words repeat across a corpus, so encoding the distinct words of many texts is far cheaper than
encoding the texts. Here a word starts with a space and extends to the next space where splitting
cannot change the tokenization. Very long words, as in Chinese prose or encoded data, are split
further at positions that no token in the vocabulary can span. Runs with no such position, such as
digits, DNA or a single repeated character, are encoded in overlapping windows.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkContext
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.byte_words import get_string_buffers

_SPACE, _APOSTROPHE = b" '"
_ID_LISTS = pa.list_(pa.int32())

# Characters that are whitespace in any Unicode version, and lookups of their first and last bytes.
_BLANKS = [c.encode() for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"]
_OPENS_BLANK = np.isin(np.arange(256), [blank[0] for blank in _BLANKS])
_ENDS_BLANK = np.isin(np.arange(256), [blank[-1] for blank in _BLANKS])

# Tokenizers use a few hundred bytes of memory per token, so longer words are encoded in parts.
PART_BYTES = 64 * 1024
WINDOW_BYTES = 2 * PART_BYTES

# Adjacent windows must agree on this many tokens, enough to exceed a split pattern's lookahead.
_SHARED_TOKENS = 8

# For each pair of adjacent bytes, whether a character boundary lies between them. Excludes
# boundaries near whitespace and apostrophes, whose tokenization depends on context.
_BYTES = np.arange(256)
_PLAIN_JOINTS = np.outer(
    ~_ENDS_BLANK & (_BYTES != _APOSTROPHE),
    (_BYTES >> 6 != 0b10) & (_BYTES != _APOSTROPHE) & (_BYTES != _SPACE),
)

# Characters that a normaliser would drop, compose or fold.
_UNNORMALISED = "\ne\u0301 \uff21"

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Short Latin words, which split identically in all Unicode versions, and a delimiter none contains.
_PLAIN_WORD = r"\A[\t\n\r -~\x{C0}-\x{24F}]{1,100}\z"
_WORD_END = "\u00a7"


class Vocabulary(ABC):
    """A tokenizer broadcast to all executors. ``by_word`` is true if tokens never span two words.

    ``joints`` indicates, for each pair of adjacent bytes, whether a word may be split between them.
    """

    def __init__(
        self,
        context: SparkContext,
        token_bytes: list[bytes],
        by_word: bool,
        can_split_words: bool,
        is_bpe: bool,
    ) -> None:
        self._token_bytes = context.broadcast(pa.array(token_bytes, pa.binary()))
        self._in_windows = can_split_words and is_bpe
        self.by_word = by_word
        self.joints = _PLAIN_JOINTS & can_split_words
        vocab_bytes = np.frombuffer(b" ".join(token_bytes), np.uint8)
        self.joints[vocab_bytes[:-1], vocab_bytes[1:]] = False

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Vocabulary":
        """Load a byte-level ``tokenizer.json`` or a SentencePiece model from the driver's disk.

        Special tokens are never added, and any that appear in the input are treated as plain text.
        """
        tokenizer_cls = (
            _ByteLevelTokenizer if path.endswith(".json") else _SentencePieceTokenizer
        )
        return tokenizer_cls(spark.sparkContext, Path(path).read_bytes())

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        is_long = pc.binary_length(words).to_numpy() > WINDOW_BYTES
        if not (self._in_windows and is_long.any()):
            return self._encode_whole(words)
        long_ids = [
            self._encode_run(word.encode())
            for word in _to_string_list(words.filter(is_long))
        ]
        short_ids = self._encode_whole(words.filter(~is_long))
        return _interleave(is_long, pa.array(long_ids, _ID_LISTS), short_ids)

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        tokens = pa.ListArray.from_arrays(
            ids.offsets, self._token_bytes.value.take(ids.values)
        )
        return pc.binary_join(tokens, b"")

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte length of each token."""
        return pc.binary_length(self._token_bytes.value).to_numpy()[ids]

    @abstractmethod
    def _encode_whole(self, words: pa.Array) -> pa.ListArray:
        """Encode each word with the underlying tokenizer library, without windowing."""

    def _encode_run(self, word: bytes) -> np.ndarray:
        """Encode a long word, growing the windows until they agree or one covers the whole word."""
        size = WINDOW_BYTES
        while (ids := self._encode_windows(word, size)) is None:
            size *= 4
        return ids

    def _encode_windows(self, word: bytes, size: int) -> np.ndarray | None:
        """Encode a word in windows of ``size`` bytes, or return None if two windows disagree.

        BPE produces a token sequence if and only if it produces each adjacent pair of tokens from
        that pair's own bytes. So a window that starts on a token boundary of the previous window,
        and reproduces its next few tokens, continues exactly as the whole word's encoding would.
        """
        data = np.frombuffer(word, np.uint8)
        parts, start, overlap_ids = [], 0, []
        while True:
            window = word[start : start + size].decode(errors="ignore")
            ids = self._encode_whole(pa.array([window])).values.to_numpy()
            if not np.array_equal(ids[: len(overlap_ids)], overlap_ids):
                return None
            if start + size >= len(word):
                return np.concatenate([*parts, ids])
            # Drop the window's trailing tokens, which the following bytes are likely to change.
            ends = start + self.sizes(ids[:-_SHARED_TOKENS]).cumsum()
            ends = ends[ends < start + size - size // 16]
            char_aligned_indices = np.flatnonzero(data[ends] >> 6 != 0b10)
            if not len(char_aligned_indices):
                return None
            n_stable = char_aligned_indices[-1] + 1
            parts.append(ids[:n_stable])
            start = ends[n_stable - 1]
            overlap_ids = ids[n_stable : n_stable + _SHARED_TOKENS]


def pretokenize(texts: pa.Array, sides: Sequence[Vocabulary]) -> pa.ListArray:
    """Split texts into words that every vocabulary in ``sides`` can encode independently.

    Each text is prefixed with a space, and nulls are treated as empty. A split needs an adjacent
    non-whitespace character, because a run of whitespace is tokenized as a unit.
    """
    prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    offsets, data = get_string_buffers(prefixed)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[offsets] = True
    if all(vocab.by_word for vocab in sides):
        spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
        before, after = data[spaces - 1], data[spaces + 1]
        is_word_start[spaces] = (before != _SPACE) & ~(
            _ENDS_BLANK[before] & _OPENS_BLANK[after]
        )
        is_word_start[offsets[1:] - 1] = False
        is_word_start[offsets] = True
        can_split = np.all([vocab.joints for vocab in sides], axis=0)
        is_word_start[
            list(_find_long_word_splits(data, np.flatnonzero(is_word_start), can_split))
        ] = True
    starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)


def _find_long_word_splits(
    data: np.ndarray, starts: np.ndarray, can_split: np.ndarray
) -> Iterator[int]:
    """Yield the first safe split, if any, per additional ``PART_BYTES`` of a word, never in 'll."""
    for word_idx in np.flatnonzero(np.diff(starts) > PART_BYTES):
        for part_start in range(
            starts[word_idx] + PART_BYTES, starts[word_idx + 1], PART_BYTES
        ):
            part = data[
                part_start - 2 : min(part_start + PART_BYTES, starts[word_idx + 1])
            ]
            is_safe = can_split[part[1:-1], part[2:]] & (part[:-2] != _APOSTROPHE)
            yield from part_start + np.flatnonzero(is_safe)[:1]


class _ByteLevelTokenizer(Vocabulary):
    """Wraps a ``tokenizer.json``. Uses the much faster tiktoken for plain words when equivalent."""

    def __init__(self, context: SparkContext, content: bytes) -> None:
        config = json.loads(content) | {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
        }
        if (config.get("decoder") or {}).get("type") != "ByteLevel":
            raise ValueError("Expected a tokenizer with a byte-level decoder")
        # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
        ]
        remapped = sorted(set(range(256)) - set(printable))
        symbol_to_byte = {0x100 + i: byte for i, byte in enumerate(remapped)}

        tokenizer = Tokenizer.from_str(json.dumps(config))
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        token_bytes = [
            id_to_token.get(token_id, "")
            .translate(symbol_to_byte)
            .encode("latin-1", "replace")
            for token_id in range(max(id_to_token) + 1)
        ]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        by_word = uses_regex and config.get("normalizer") is None
        encoding = _to_tiktoken_encoding(tokenizer, token_bytes) if by_word else None
        can_split_words = encoding is not None and not pre_tokenizer.get(
            "add_prefix_space", True
        )
        super().__init__(
            context, token_bytes, by_word, can_split_words, encoding is not None
        )
        self._tokenizer = context.broadcast(tokenizer)
        self._by_rank = encoding and context.broadcast(encoding)

    def _encode_whole(self, words: pa.Array) -> pa.ListArray:
        if self._by_rank is None:
            return self._encode_each(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        return _interleave(
            is_plain, self._encode_plain(plain_words), self._encode_each(other_words)
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        encoding = self._by_rank.value
        _, joined = get_string_buffers(
            pc.binary_join_element_wise(words, "", _WORD_END)
        )
        ids = encoding.encode_to_numpy(joined.tobytes().decode(), allowed_special="all")
        ends = np.flatnonzero(ids == encoding.max_token_value)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends).astype(np.int32))

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.value.encode_batch_fast(
            _to_string_list(words), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)


class _SentencePieceTokenizer(Vocabulary):
    """Wraps a SentencePiece model, which adds each word's leading space itself."""

    def __init__(self, context: SparkContext, content: bytes) -> None:
        model = SentencePieceProcessor(model_proto=content)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("\u2581", " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        spans_words = any(b" " in token.lstrip(b" ") for token in token_bytes)
        spans_lines = any(b"\n" in token[:-1] for token in token_bytes)
        normalises = model.decode(model.encode(_UNNORMALISED)) != _UNNORMALISED
        can_split_words = not (spans_lines or normalises)
        super().__init__(
            context,
            token_bytes,
            not spans_words,
            can_split_words,
            not _is_unigram(model),
        )
        self._model = context.broadcast(model)

    def _encode_whole(self, words: pa.Array) -> pa.ListArray:
        model = self._model.value
        has_leading_space = pc.starts_with(words, " ")
        stripped = _to_string_list(
            pc.if_else(has_leading_space, pc.utf8_slice_codeunits(words, 1), "")
        )
        ids = model.encode(stripped, num_threads=1)
        # Prefix word continuations with a newline so the model's leading space does not attach to them.
        for i in pc.indices_nonzero(pc.invert(has_leading_space)).to_pylist():
            ids[i] = model.encode("\n" + words[i].as_py())[len(model.encode("\n")) :]
        return pa.array(ids, _ID_LISTS)


def _to_tiktoken_encoding(
    tokenizer: Tokenizer, token_bytes: list[bytes]
) -> tiktoken.Encoding | None:
    """Convert a tokenizer to tiktoken, or return None if identical ids cannot be guaranteed.

    tiktoken merges any adjacent pair that forms a token, lowest id first. This matches applying the
    merge list if ids increase in merge order and every token is the encoding of its own bytes.
    """
    model = json.loads(tokenizer.to_str())["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return None
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    byte_ids = [
        token_id for token_id, token in enumerate(token_bytes) if len(token) == 1
    ]
    encodings = (
        tokenizer.model.tokenize(left + right) for left, right in model["merges"]
    )
    if (
        len(byte_ids) != 256
        or merged_ids != sorted(set(merged_ids))
        or any(len(e) > 1 for e in encodings)
    ):
        return None
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks={
            token_bytes[token_id]: token_id for token_id in byte_ids + merged_ids
        },
        special_tokens={_WORD_END: len(token_bytes)},
    )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by probing for n-best encoding, which BPE models do not support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays split by the ``is_first`` mask back into their original row order."""
    indices = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def _to_string_list(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()
