"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Sequence

# Neutral English identity terms, grouped by attribute: religion, origin, orientation and gender
# identity, sex, and disability or age. A term is only swapped for another in the same tuple.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "nonbinary",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_LETTER = r"[^\W\d_]"


class IdentitySwapper:
    """Finds and rewrites sentences that contain identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.lower(): [other.lower() for other in group if other != term]
            for group in groups
            for term in group
            if len(group) > 1
        }
        alternation = "|".join(map(re.escape, self._others)) or "(?!)"
        self._term = re.compile(f"(?<!{_LETTER})(?:{alternation})(?!{_LETTER})")

    @property
    def terms(self) -> list[str]:
        """All swappable terms."""
        return list(self._others)

    def mentions(self, text: str) -> str:
        """Return the sentences of ``text`` that contain a term, lowercased, one per line."""
        sentences = _SENTENCE.finditer(text.lower() if self._others else "")
        return "\n".join(
            sentence[0] for sentence in sentences if self._term.search(sentence[0])
        )

    def swap(self, sentences: str, seed: int) -> str:
        """Replace each term in ``sentences`` with another from its group, selected by ``seed``."""

        def replace_term(match: re.Match) -> str:
            alternatives = self._others[match[0]]
            return alternatives[seed % len(alternatives)]

        return self._term.sub(replace_term, sentences)
