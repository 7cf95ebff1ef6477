"""Sentence-based license detection (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the identifiers of the known
license sentences they contain. The identifier sequence is then matched against ordered rules. A
vectorised legal keyword prefilter skips most documents, and no shuffle is required.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm import license_catalog as catalog
from halfstar.llm.batches import struct_udf
from halfstar.llm.columns import expand_struct
from halfstar.llm.spdx import Expression

_RESULT_SCHEMA = """licenses array<string>, license_category string, n_unmatched int,
    notices array<struct<license: string, start: bigint, end: bigint>>,
    choice_category string, expressions array<string>, unknown_ids array<string>"""

# A sentence ends at terminal punctuation (except in abbreviations), at a blank line, or around a
# license tag line. Other line breaks are treated as wrapping, as is one before an SPDX operator.
_SPDX_TAG = re.compile("(?i:SPDX-License-Identifier):")
_SPDX_TAG_CONTINUATION = re.compile(r"\n[^\w\n]*(?=(?:AND|OR|WITH)\b)")
_SENTENCE_END = re.compile(
    r"[.!?](?<!\b[vV]\.)(?<!\bInc\.)[\"')]*(?=\s)|\n[^\w\n]*(?=\n)|"
    r"\n(?=[^\w\n]*(?:SPDX-|Licen[cs]e:))|Licen[cs]e:[^\n]*|"
    rf"{_SPDX_TAG.pattern}[^\n]*(?:{_SPDX_TAG_CONTINUATION.pattern}[^\n]*)*|\Z"
)
_NON_WORD = re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+")
_LEGAL_KEYWORD = re.compile(catalog.LEGAL_KEYWORDS)
_WORD = re.compile(r"[^\W\d_]{2}")

# Identifiers for unrecognised sentences, with and without legal keywords respectively.
UNKNOWN, PROSE = "unknown", "prose"


class Sentence(NamedTuple):
    """A sentence's identifier and code point range, plus the parsed expression for an SPDX tag."""

    identifier: str
    start: int
    end: int
    expression: Expression | None = None


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with the licenses declared anywhere in ``text``.

    Adds the following columns, replacing existing columns of the same name:

    * ``licenses``: the distinct SPDX identifiers, sorted;
    * ``license_category``: their most restrictive category, or null if no license is found;
    * ``n_unmatched``: the number of unrecognised legal sentences and terms, which need review;
    * ``notices``: each license occurrence with its half-open code point range;
    * ``choice_category``: like ``license_category``, using the more permissive side of an SPDX OR;
    * ``expressions`` and ``unknown_ids``: the distinct SPDX tag values and the unknown IDs in them.

    Terms that a notice names but the catalog lacks are reported as ``LicenseRef-Unknown``, whose
    category 'unknown' is the most restrictive.

    Returns one row per input row, including duplicates, so empty input gives empty output. Null or
    empty texts have no licenses. If several rules match a sentence, the earlier rule takes
    precedence. Licenses that are only mentioned or are negated are ignored.
    """
    matcher = LicenseMatcher()
    empty_result = matcher.scan("")

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        keyword_mask = pc.match_substring_regex(
            texts, _LEGAL_KEYWORD.pattern, ignore_case=True
        ).to_pylist()
        results = [
            matcher.scan(text.as_py()) if hit else empty_result
            for text, hit in zip(texts, keyword_mask)
        ]
        return {name: [row[name] for row in results] for name in empty_result}

    return expand_struct(
        docs, struct_udf(scan_batch, _RESULT_SCHEMA, size=4 * 1024 * 1024)("text")
    )


def normalise(sentence: str) -> str:
    """Normalise a sentence to the form expected by the catalog patterns."""
    normalised = re.sub(
        r"(?<=\d)\+", " or later", sentence.lower().replace("licenc", "licens")
    )
    return _NON_WORD.sub(" ", normalised).strip()


class LicenseMatcher:
    """The compiled license catalog. Identifiers are encoded as single characters, so rules are regexes."""

    def __init__(self) -> None:
        self._texts = list(catalog.SENTENCE_PATTERNS)
        self._grants = [f"grant:{entry.identifier}" for entry in catalog.LICENSES]
        self._category = {
            entry.identifier: entry.category for entry in catalog.LICENSES
        }
        self._categories = catalog.CATEGORIES

        sentence_pattern = "|".join(
            f"({pattern})" for pattern in catalog.SENTENCE_PATTERNS.values()
        )
        name_pattern = "|".join(f"({entry.name})" for entry in catalog.LICENSES)
        self._opening = re.compile(rf"\b(?:{sentence_pattern}|{catalog.GRANT})")
        self._name = re.compile(rf"{catalog.NAME_PREFIX}(?:{name_pattern})\b")
        self._next_name = re.compile(catalog.NAME_CONJUNCTION + self._name.pattern)
        self._denial = re.compile(catalog.NEGATION)
        self._variant = re.compile(catalog.VARIANT_SUFFIX)
        self._further_terms = re.compile(catalog.ADDITIONAL_TERMS)

        tags = [f"tag:{identifier}" for identifier in self._category]
        identifiers = [PROSE, UNKNOWN, *self._texts, *self._grants, *tags]
        self._symbol = {
            name: chr(0x100 + index) for index, name in enumerate(identifiers)
        }
        self._rules = [
            (name, self._compile(name, rule)) for name, rule in catalog.RULES
        ]

    def scan(self, text: str) -> dict:
        """Scan one text and return its result values, keyed by column name."""
        sentences = list(self.sentences(text))
        unmatched = self._symbols(sentence.identifier for sentence in sentences)
        notices, choice_categories = [], []
        for identifier, rule in self._rules:
            matches = list(rule.finditer(unmatched))
            for matched_sentences in (
                sentences[match.start() : match.end()] for match in matches
            ):
                notices.append(
                    (identifier, matched_sentences[0].start, matched_sentences[-1].end)
                )
                tag_choices = [
                    sentence.expression.choice
                    for sentence in matched_sentences
                    if sentence.expression
                ]
                choice_categories += tag_choices or [self._category[identifier]]
            if matches:
                unmatched = rule.sub(
                    lambda match: self._symbol[PROSE] * len(match[0]), unmatched
                )
        license_ids = [identifier for identifier, _, _ in notices]
        expressions = {
            sentence.start: sentence.expression
            for sentence in sentences
            if sentence.expression
        }.values()
        n_unknown = license_ids.count(catalog.UNKNOWN_LICENSE.identifier)
        return {
            "licenses": sorted(set(license_ids)),
            "license_category": self._strictest(map(self._category.get, license_ids)),
            "n_unmatched": len(unmatched)
            - unmatched.count(self._symbol[PROSE])
            + n_unknown,
            "notices": sorted(notices, key=lambda notice: (notice[1], notice[0])),
            "choice_category": self._strictest(choice_categories),
            "expressions": sorted({expression.text for expression in expressions}),
            "unknown_ids": sorted(
                {name for expression in expressions for name in expression.unknown}
            ),
        }

    def sentences(self, text: str) -> Iterator[Sentence]:
        """Yield a ``Sentence`` for each identifier in the text, in order, skipping bare list numbers."""
        start = 0
        for boundary in _SENTENCE_END.finditer(text):
            tag = _SPDX_TAG.search(text, boundary.start(), boundary.end())
            end = tag.start() if tag else boundary.end()
            if word := _WORD.search(text, start, end):
                sentence = text[word.start() : end].rstrip()
                has_keyword = _LEGAL_KEYWORD.search(sentence.lower())
                identifiers = (
                    list(self._identify(normalise(sentence)))
                    if has_keyword
                    else [PROSE]
                )
                for identifier in identifiers or [UNKNOWN]:
                    yield Sentence(
                        identifier, word.start(), word.start() + len(sentence)
                    )
            if tag:
                value = text[tag.end() : boundary.end()].rstrip()
                expression = Expression.parse(_SPDX_TAG_CONTINUATION.sub(" ", value))
                unknown_licenses = [catalog.UNKNOWN_LICENSE.identifier] * len(
                    expression.unknown
                )
                for name in expression.licenses + unknown_licenses:
                    yield Sentence(
                        f"tag:{name}", tag.start(), tag.end() + len(value), expression
                    )
            start = boundary.end()

    def _identify(self, sentence: str) -> Iterator[str]:
        for match in self._opening.finditer(sentence):
            if match.lastindex:
                yield self._texts[match.lastindex - 1]
            elif not self._denial.search(
                sentence, max(0, match.start() - 30), match.start()
            ):
                yield from self._granted(sentence, match.end())

    def _granted(self, sentence: str, start: int) -> Iterator[str]:
        """Yield the licenses listed in a grant, reporting variants and additional terms as unknown."""
        unknown_grant = f"grant:{catalog.UNKNOWN_LICENSE.identifier}"
        name_match = self._name.match(sentence, start)
        while name_match:
            end = name_match.end()
            known_grant = self._grants[name_match.lastindex - 1]
            yield unknown_grant if self._variant.match(sentence, end) else known_grant
            name_match = self._next_name.match(sentence, end)
            if not name_match and self._further_terms.match(sentence, end):
                yield unknown_grant

    def _compile(self, identifier: str, rule: str) -> re.Pattern:
        rank = self._categories.index
        license_rank = rank(self._category[identifier])
        excluded = [
            f"grant:{name}"
            for name, category in self._category.items()
            if rank(category) < license_rank
        ]
        excluded += [
            name
            for name in self._symbol
            if re.search("^tag:|-(title|permission)$", name)
        ]
        wildcard = f"[^{self._symbols(excluded)}]*"
        parts = (
            (
                wildcard
                if token == "..."
                else self._symbol[token.rstrip("?")] + "?" * token.endswith("?")
            )
            for token in rule.split()
        )
        opening, closing = (
            self._symbols(names)
            for names in (catalog.OPENING_SENTENCES, catalog.CLOSING_SENTENCES)
        )
        return re.compile(f"[{opening}]?{''.join(parts)}[{closing}]*")

    def _strictest(self, categories: Iterable[str]) -> str | None:
        return min(categories, key=self._categories.index, default=None)

    def _symbols(self, names: Iterable[str]) -> str:
        return "".join(self._symbol[name] for name in names)
