"""Parse SPDX licence expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0+ WITH Linux-syscall-note``.

Parsing is all-or-nothing. Unrecognised identifiers are reported and treated as the most
restrictive category.
"""

import re
from dataclasses import dataclass, field

from halfstar.llm import license_catalog as catalog

# A tag value ends at the delimiter that closes the enclosing comment or string.
_VALUE = re.compile(r"[\w.+:()\s-]*+")
_TOKEN = re.compile(r"[()]|[^\s()]+")
_OPERATORS = ("AND", "OR", "WITH")

_LICENSES = {entry.identifier.lower(): entry for entry in catalog.LICENSES}
_EXCEPTIONS = {name.lower(): name for name in catalog.EXCEPTIONS}


@dataclass
class Expression:
    """The parsed value of a licence tag.

    ``text`` is the expression with known identifiers in canonical form. ``choice`` is the most
    permissive category available to a user, taking the more permissive operand of each OR and the
    more restrictive operand of each AND.
    """

    text: str = ""
    choice: str = catalog.UNKNOWN_LICENSE.category
    licenses: list[str] = field(default_factory=list)
    unknown: list[str] = field(default_factory=list)

    @classmethod
    def parse(cls, value: str) -> "Expression":
        """Parse a tag value.

        A malformed value is marked unknown as a whole, but any known licences in it are still listed.
        """
        expression = cls()
        prefix_match = _VALUE.match(value)
        is_complete = not re.search(r"\w", value[prefix_match.end() :])
        if is_complete and expression._read(
            _TOKEN.findall(prefix_match[0].rstrip("-. \t\r"))
        ):
            return expression
        candidates = (
            _lookup_license(word.rstrip(".")) for word in re.findall(r"[\w.+-]+", value)
        )
        licenses = [entry.identifier for entry in candidates if entry]
        return cls(value.strip(), licenses=licenses, unknown=[value.strip()])

    def _read(self, tokens: list[str]) -> bool:
        """Parse the tokens into this expression and return whether they are syntactically valid.

        The stack has one list per nesting level, holding the category ranks of its OR alternatives.
        AND binds tighter than OR, so it can only make the last alternative more restrictive.
        """
        unrestricted_rank = len(catalog.CATEGORIES)
        stack = [[unrestricted_rank]]
        canonical_tokens = []
        prev_kind = "("
        for token in tokens:
            kind = (
                token.upper() if token.upper() in (*_OPERATORS, "(", ")") else "license"
            )
            follows_operand = prev_kind in (")", "license", "exception")
            if prev_kind == "WITH" and kind == "license":
                kind = "exception"
                name = _EXCEPTIONS.get(token.lower())
                rank = unrestricted_rank if name else 0
            elif follows_operand == (kind in ("(", "license")) or prev_kind == "WITH":
                return False
            elif kind == "license":
                entry = _lookup_license(token)
                name = entry and entry.identifier
                rank = catalog.CATEGORIES.index(entry.category) if entry else 0
                self.licenses += [name] if entry else []
            elif (kind == "WITH" and prev_kind != "license") or (
                kind == ")" and len(stack) == 1
            ):
                return False
            else:
                name = kind
                rank = max(stack.pop()) if kind == ")" else unrestricted_rank

            if kind == "(":
                stack.append([unrestricted_rank])
            elif kind == "OR":
                stack[-1].append(unrestricted_rank)
            stack[-1][-1] = min(stack[-1][-1], rank)
            self.unknown += [] if name else [token]
            canonical_tokens.append(name or token)
            prev_kind = kind
        if len(stack) > 1 or prev_kind not in (")", "license", "exception"):
            return False
        self.text = " ".join(canonical_tokens).replace("( ", "(").replace(" )", ")")
        self.choice = catalog.CATEGORIES[max(stack[0])]
        return True


def _lookup_license(token: str) -> catalog.License | None:
    """Look up a licence by identifier, ignoring case.

    A trailing ``+`` allows later versions. GNU licences now use explicit ``-or-later`` and
    ``-only`` identifiers, so those are tried first.
    """
    name = token.lower().removesuffix("+")
    suffix = "-or-later" if token.endswith("+") else "-only"
    return _LICENSES.get(name + suffix) or _LICENSES.get(name)
