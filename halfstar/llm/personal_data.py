"""Finding and redacting personal data by anchor expansion.

One Aho-Corasick automaton finds every at-sign, scheme, number and cue word of a text in a single
pass. Only there do the parsers of ``personal_parsers`` look closer. Nothing is shuffled.
"""

from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.batches import struct_udf
from halfstar.llm.columns import restore_columns, alias_by_position, expand_struct
from halfstar.llm.personal_parsers import KINDS, Anchor, PiiKind

_FINDINGS_SCHEMA = "findings array<struct<kind: string, start: bigint, end: bigint>>"
_SLICE_BYTES = 2 * 1024 * 1024

Finding = tuple[str, int, int]


def find_personal_data(docs: DataFrame, kinds: Sequence[PiiKind] = KINDS) -> DataFrame:
    """Add or replace a ``findings`` column listing the PII found anywhere in ``text``.

    Each finding has a ``kind`` and a half-open code point range. Findings are sorted by start, then
    by the order of ``kinds``. Within a kind, the leftmost candidate takes precedence and findings
    never overlap; a candidate that fails validation is dropped without retrying its substrings.
    Findings of different kinds may overlap.

    Returns one row per input row, including duplicates, so empty input gives empty output. Null and
    empty texts have no findings. Scan time is linear in the text length.
    """
    scanner = AnchorScanner(kinds)

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        return {"findings": [scanner.scan(text or "") for text in texts.to_pylist()]}

    return expand_struct(
        docs, struct_udf(scan_batch, _FINDINGS_SCHEMA, _SLICE_BYTES)("text")
    )


def redact(docs: DataFrame, kinds: Sequence[PiiKind] = KINDS) -> DataFrame:
    """Replace each PII finding in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping findings are merged and use the first one's placeholder. Adds or replaces
    ``n_redacted``, the placeholder count. Null texts stay null. See ``find_personal_data`` for
    the remaining behaviour.
    """
    scanner = AnchorScanner(kinds)

    def redact_batch(texts: pa.Array) -> dict[str, tuple]:
        results = [
            (None, 0) if text is None else scanner.redact(text)
            for text in texts.to_pylist()
        ]
        return dict(zip(("redacted", "n_redacted"), zip(*results)))

    redact_udf = struct_udf(
        redact_batch, "redacted string, n_redacted bigint", _SLICE_BYTES
    )
    redacted_docs = expand_struct(
        docs.select(*alias_by_position(docs), "text"), redact_udf("text")
    )
    return restore_columns(
        redacted_docs, docs, text="redacted", n_redacted="n_redacted"
    )


class AnchorScanner:
    """Scans text for PII using an Aho-Corasick automaton over the anchors of the given kinds."""

    def __init__(self, kinds: Sequence[PiiKind] = KINDS) -> None:
        if not kinds:
            raise ValueError("Need at least one kind of personal data to look for")
        self._kinds = tuple(kinds)
        kinds_by_anchor = defaultdict(list)
        for kind_index, kind in enumerate(kinds):
            for anchor in kind.anchors:
                kinds_by_anchor[anchor].append(kind_index)
        self._automaton = ahocorasick.Automaton()
        for anchor, kind_indices in kinds_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), tuple(kind_indices)))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        """Return the PII findings in one text."""
        # Each non-ASCII character becomes a single question mark, which preserves offsets.
        ascii_text = text.encode("ascii", "replace").lower().decode()
        min_starts, findings = [0] * len(self._kinds), []
        for last_index, (length, kind_indices) in self._automaton.iter(ascii_text):
            start = last_index + 1 - length
            for kind_index in kind_indices:
                if start < min_starts[kind_index]:
                    continue
                candidate = self._kinds[kind_index].parse(
                    Anchor(text, start, last_index + 1, min_starts[kind_index])
                )
                if candidate:
                    min_starts[kind_index] = candidate.end
                    if candidate.valid:
                        findings.append((candidate.start, kind_index, candidate.end))
        return [
            (self._kinds[kind_index].name, start, end)
            for start, kind_index, end in sorted(findings)
        ]

    def redact(self, text: str) -> tuple[str, int]:
        """Return the redacted text and the number of placeholders inserted."""
        parts, redacted_end = [], 0
        for kind, start, end in self.scan(text):
            if start >= redacted_end:
                parts.append(f"{text[redacted_end:start]}<{kind.upper()}>")
            redacted_end = max(redacted_end, end)
        return "".join(parts) + text[redacted_end:], len(parts)
