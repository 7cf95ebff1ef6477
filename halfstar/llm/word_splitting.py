"""Text normalisation and pre-tokenization, as specified by a byte-level tokenizer file."""

import json
import re
from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Tokenizer files map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_SYMBOL = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + i
    for i, byte in enumerate(byte for byte in range(0x100) if byte not in _PRINTABLE)
}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}
SYMBOLS = np.array([_BYTE_TO_SYMBOL[byte] for byte in range(0x100)], "<u2")

# Word pattern for byte-level tokenizers that do not define their own.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Word pattern for tokenizers that drop whitespace. Chunk boundaries affect neither pattern.
_NO_SPACE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The Latin blocks have no combining characters and behave the same in all Unicode versions.
_NON_LATIN = re.compile(r"[^\x00-\u024f]")

# Most chunks are a single word of Western European or Russian letters and need at most lowercasing.
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿА-яЁё]"

# Punctuation that ends a word. Brackets, pipes and the like are excluded, as added tokens use them.
_PUNCTUATION = '.,;:!?"#$%&*@'


def _build_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that may end one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_ENDS_WITH_WHITESPACE = _build_suffix_table(
    filter(str.isspace, map(chr, range(0x3001)))
)
_ENDS_WITH_LETTER = _build_suffix_table(
    re.findall(_PLAIN_LETTER, "".join(map(chr, range(0x800))))
)
_IS_DELIMITER = _build_suffix_table(_PUNCTUATION)[0]


def to_utf8_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    filled = strings.fill_null("").cast(pa.string())
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[filled.offset :][
        : len(filled) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, returning the chunks and each text's offset into them.

    Splits at a space that follows a non-whitespace character, and at punctuation that follows a
    plain letter, since no word spans either position.
    """
    data, offsets = to_utf8_buffer(texts)
    spaces = np.flatnonzero(data == ord(" "))
    spaces = spaces[
        ~_ENDS_WITH_WHITESPACE[data[np.maximum(spaces - 2, 0)], data[spaces - 1]]
    ]
    delimiters = np.flatnonzero(_IS_DELIMITER[data])
    delimiters = delimiters[
        _ENDS_WITH_LETTER[data[np.maximum(delimiters - 2, 0)], data[delimiters - 1]]
    ]
    starts = np.sort(
        np.concatenate([offsets, spaces, delimiters]), kind="stable"
    ).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(starts, offsets)


def is_never_split(token: str) -> bool:
    """Return whether ``split_into_chunks`` keeps ``token`` intact in any text."""
    return not re.search(f" |{_PLAIN_LETTER}[{_PUNCTUATION}]", token)


def to_bytes(symbols: str) -> bytes:
    """Decode a token or word from the vocabulary's byte-level alphabet to raw bytes."""
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Applies a tokenizer file's normaliser and pre-tokenizer.

    Latin text takes a fast path that is several times faster than the tokenizers library. All other
    chunks fall back to the library, because their word boundaries depend on its Unicode tables.
    """

    def __init__(self, spec: dict) -> None:
        empty_vocab_overrides = {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_vocab_overrides))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._steps = [
            _build_latin_normalizer(step)
            for step in _steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(_build_word_pattern(spec["pre_tokenizer"]))
        self._added_words = [
            t["content"] for t in spec["added_tokens"] if t["content"].isalpha()
        ]

    def plain_words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the single-word chunks with no added token, and their normalised words."""
        is_plain = pc.match_substring_regex(chunks, f"^ ?{_PLAIN_LETTER}+$")
        for added_token in self._added_words:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, added_token))
        words = chunks.filter(is_plain)
        if self._pattern.pattern == _NO_SPACE_WORD_PATTERN:
            words = pc.ascii_ltrim(words, " ")
        if str.lower in self._steps:
            words = pc.utf8_lower(words)
        return is_plain.to_numpy(zero_copy_only=False), words

    def words(self, text: str) -> list[str]:
        """Normalise a text and split it into words."""
        if not _NON_LATIN.search(text):
            for step in self._steps:
                text = step(text)
            return self._pattern.findall(text)
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            to_bytes(word).decode()
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]


def _steps(component: dict | None, key: str) -> list[dict]:
    return [] if component is None else component.get(key, [component])


def _build_latin_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return str
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile(r"[\t-\r \x85\xa0]+").sub, " ")
    raise ValueError(f"This normaliser is not supported: {step}")


def _build_word_pattern(pre_tokenizer: dict | None) -> str:
    match _steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _DEFAULT_WORD_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _NO_SPACE_WORD_PATTERN
        ):
            return pattern
    raise ValueError(f"This pre-tokenizer is not supported: {pre_tokenizer}")
