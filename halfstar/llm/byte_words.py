"""Split text into words on ASCII delimiters, operating directly on UTF-8 bytes."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordSplitter:
    """Splits text into runs of characters that are non-ASCII or match an ASCII ``character_class``.

    A-Z is lowercased; no other normalization is applied.
    """

    def __init__(self, character_class: str) -> None:
        self._parting = bytes(
            b for b in range(128) if not re.match(character_class, chr(b))
        )
        self._in_word = bytes(b not in self._parting for b in range(256))
        self._lowered = bytes(range(256)).lower()

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the words of each text, or an empty list for a null text."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        offsets, content = get_string_buffers(terminated)
        data = content.tobytes()
        starts, ends = self._edges(data)
        word_offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(ends - starts, out=word_offsets[1:])
        word_data = pa.py_buffer(data.translate(self._lowered, self._parting))
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(word_offsets), word_data
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)

    def places(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets, in code points, of each word in one UTF-8 text."""
        continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
        starts, ends = (
            pos - np.searchsorted(continuation_bytes, pos) for pos in self._edges(text)
        )
        return starts, ends

    def _edges(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        in_word = np.frombuffer(data.translate(self._in_word), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        return boundaries[::2], boundaries[1::2]


def get_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return views of a string array's offset and data buffers. The array must not be a slice."""
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(strings) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])
