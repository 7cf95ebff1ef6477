"""The kinds of personal data: the anchors that hint at each, and the parser that settles it.

A parser starts at an anchor, expands it to the left and right, and validates what it spans. It
never backtracks over more than a fixed distance, so a scan is linear in the text, however hostile.
"""

import ipaddress
import re
from collections.abc import Callable, Sequence
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_INTERNATIONAL_DOMAIN = re.compile(r"(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24}")
_MASKED_DOMAIN = re.compile(
    r" ?(?:[a-z0-9-]{1,63}+(?:\.| ?[\[({]dot[\])}] ?| dot )){1,8}[a-z]{2,24}\b",
    re.IGNORECASE,
)
_IPV4 = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE_CHARS = re.compile(r"[ ().0-9-]++")
_URL_CREDENTIALS = re.compile(r"[^\s/:@]*+:[^\s/@]++(?=@[\w\[])")
_CARD_BEFORE_DIGITS = (
    r"[0-9]{4}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})(?=[ -][0-9])"
)
_HEX_GROUPS = re.compile(r"(?<!\w)[0-9A-Fa-f:]{3,40}+(?:\.[0-9]{1,3}){0,3}+(?!\w)")
_MAC_ADDRESS = re.compile(r"\w\w(?::\w\w){5}")
_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?,?(?: (?:[A-Z][\w'.-]{0,20}+|[0-9]{1,3}(?:st|nd|rd|th))){1,3}\Z"
)
_KEYWORD_SEPARATOR = r"(?i:\.? ?(?:number|num|no|nr|id)\b)?(?i: is)?[ .:#=]{0,4}+"

_MAX_LOCAL_PART_LENGTH = 64
_MAX_ADDRESS_PREFIX_LENGTH = 80

# Country codes by IBAN length, covering SEPA and a few other large countries.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS VA",
    23: "AE GI IL",
    24: "AD CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}
_IBAN_PATTERNS = {
    country: re.compile(
        rf"(?<!\w){country}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?!\w)"
    )
    for length, countries in _IBAN_LENGTHS.items()
    for country in countries.split()
}


class Anchor(NamedTuple):
    """An anchor's position in a text. Characters before ``floor`` are already consumed for its kind."""

    text: str
    start: int
    end: int
    floor: int

    def back(self, predicate: Callable[[str], bool], limit: int | None = None) -> int:
        """Scan left while ``predicate`` holds, up to ``limit`` characters, and return the start offset."""
        min_start = self.floor if limit is None else max(self.floor, self.start - limit)
        position = self.start
        while position > min_start and predicate(self.text[position - 1]):
            position -= 1
        return position


class Candidate(NamedTuple):
    """The span expanded from an anchor. Its characters are consumed even if it is invalid."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[Anchor], Candidate | None]


class PiiKind(NamedTuple):
    """A kind of personal data. Its anchors are lower-case ASCII and match in any case."""

    name: str
    anchors: Sequence[str]
    parse: Parser


def _parse_email(anchor: Anchor) -> Candidate | None:
    domain = _DOMAIN.match(anchor.text, anchor.end)
    start = anchor.back(_LOCAL_PART_CHARS.__contains__) if domain else anchor.start
    return Candidate(start, domain.end()) if start < anchor.start else None


def _parse_ipv4(anchor: Anchor) -> Candidate | None:
    match = _IPV4.match(anchor.text, anchor.back(digits.__contains__))
    if not match:
        return None
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return Candidate(
        *match.span(), all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def _parse_card(anchor: Anchor) -> Candidate:
    match = _DIGIT_GROUPS.match(anchor.text, anchor.start)
    number = _strip_separators(match[0])
    return Candidate(*match.span(), 12 <= len(number) <= 19 and _passes_luhn(number))


def _parse_phone(anchor: Anchor) -> Candidate:
    number = _PHONE_CHARS.match(anchor.text, anchor.start + 1)[0].rstrip(" ().-")
    return Candidate(
        anchor.start,
        anchor.start + 1 + len(number),
        9 <= len(_strip_separators(number)) <= 15,
    )


def _parse_international_email(anchor: Anchor) -> Candidate | None:
    domain = _INTERNATIONAL_DOMAIN.match(anchor.text, anchor.end)
    start = anchor.back(
        lambda c: c.isalnum() or c in _LOCAL_PART_CHARS, _MAX_LOCAL_PART_LENGTH
    )
    if not domain or start == anchor.start:
        return None
    return Candidate(
        start, domain.end(), not anchor.text[start : domain.end()].isascii()
    )


def _parse_masked_email(anchor: Anchor) -> Candidate | None:
    domain = _MASKED_DOMAIN.match(anchor.text, anchor.end)
    padded_anchor = anchor._replace(start=anchor.back(" ".__eq__, 1))
    start = padded_anchor.back(_LOCAL_PART_CHARS.__contains__, _MAX_LOCAL_PART_LENGTH)
    return (
        Candidate(start, domain.end())
        if domain and start < padded_anchor.start
        else None
    )


def _parse_url_credentials(anchor: Anchor) -> Candidate | None:
    match = _URL_CREDENTIALS.match(anchor.text, anchor.end)
    return match and Candidate(*match.span())


def _parse_street_address(anchor: Anchor) -> Candidate | None:
    text, start, end, min_start = anchor
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return None
    prefix_match = _ADDRESS_PREFIX.search(
        text, max(min_start, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    return prefix_match and Candidate(prefix_match.start(), end)


def _parse_iban(anchor: Anchor) -> Candidate | None:
    pattern = _IBAN_PATTERNS.get(anchor.text[anchor.start : anchor.start + 2])
    match = pattern and pattern.match(anchor.text, anchor.start)
    if not match:
        return None
    iban = match[0].replace(" ", "")
    number = int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
    return Candidate(*match.span(), number % 97 == 1)


def _make_hex_group_parser(validator: Callable[[str], object]) -> Parser:
    """Build a parser for colon-separated groups of hexadecimal digits."""

    def parse(anchor: Anchor) -> Candidate | None:
        match = _HEX_GROUPS.match(anchor.text, anchor.back(hexdigits.__contains__, 4))
        if not match:
            return None
        value = match[0] if match[0].endswith("::") else match[0].removesuffix(":")
        return Candidate(
            match.start(), match.start() + len(value), bool(validator(value))
        )

    return parse


def _make_keyword_parser(
    value: str, validator: Callable[[str], object], gap: str = _KEYWORD_SEPARATOR
) -> Parser:
    """Build a parser for a ``value`` pattern that only counts as PII when it follows a keyword."""
    pattern = re.compile(rf"{gap}({value})(?!\w)")

    def parse(anchor: Anchor) -> Candidate | None:
        text, start, end, _ = anchor
        # A camelCase transition also counts as a word boundary, as in accessToken.
        previous_char = text[start - 1] if start else " "
        if previous_char.isalpha() and not (
            previous_char.islower() and text[start].isupper()
        ):
            return None
        match = pattern.match(text, end)
        return match and Candidate(*match.span(1), bool(validator(match[1])))

    return parse


def _strip_separators(value: str) -> str:
    return value.encode().translate(None, b" ().-/").decode()


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv6(value: str) -> bool:
    """Check for an IPv6 address with at least three groups.

    Shorter matches are more often a slice, a scope operator or a field separator.
    """
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(re.findall(r"\w+", value)) >= 3


def _is_issued_ssn(value: str) -> bool:
    number = _strip_separators(value)
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _is_literal_secret(value: str) -> bool:
    """Require a digit and six distinct characters, to exclude names, words and placeholders."""
    return any(map(str.isdigit, value)) and len(set(value)) >= 6


_COLON_ANCHORS = (
    "::",
    *(f"{left}:{right}" for left in hexdigits[:16] for right in hexdigits[:16]),
)
_STREET_SUFFIXES = (
    "street st avenue ave road rd lane boulevard blvd drive court square".split()
)

# PII kinds that can be detected from their format alone.
BASE_KINDS = (
    PiiKind("email", ["@"], _parse_email),
    PiiKind(
        "ip", [f"{left}.{right}" for left in digits for right in digits], _parse_ipv4
    ),
    PiiKind("card", list(digits), _parse_card),
    PiiKind("phone", [f"+{digit}" for digit in digits], _parse_phone),
)

KINDS = (
    *BASE_KINDS,
    PiiKind("international_email", ["@"], _parse_international_email),
    PiiKind("masked_email", ["[at]", "(at)", "{at}", "%40"], _parse_masked_email),
    PiiKind("url_login", ["://"], _parse_url_credentials),
    PiiKind("ipv6", _COLON_ANCHORS, _make_hex_group_parser(_is_ipv6)),
    PiiKind("mac", _COLON_ANCHORS, _make_hex_group_parser(_MAC_ADDRESS.fullmatch)),
    PiiKind(
        "street_address",
        [f" {word}" for word in _STREET_SUFFIXES],
        _parse_street_address,
    ),
    PiiKind(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax", "sms:", "callto:"],
        _make_keyword_parser(
            r"\(?[0-9][ ()./0-9-]{5,22}[0-9]",
            lambda value: 7 <= len(_strip_separators(value)) <= 15,
        ),
    ),
    PiiKind(
        "iban",
        [f"{country.lower()}{digit}" for country in _IBAN_PATTERNS for digit in digits],
        _parse_iban,
    ),
    PiiKind(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser("[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}", _is_issued_ssn),
    ),
    # A trailing expiry date is read as part of the card number, so format-only detection misses it.
    PiiKind(
        "cued_card",
        ["card", "visa", "mastercard", "amex"],
        _make_keyword_parser(
            _CARD_BEFORE_DIGITS, lambda value: _passes_luhn(_strip_separators(value))
        ),
    ),
    PiiKind(
        "account",
        ["account", "acct", "routing", "passport"],
        _make_keyword_parser(
            "[A-Z]{0,2}[0-9][0-9-]{4,20}[0-9]",
            lambda value: len(_strip_separators(value)) >= 6,
        ),
    ),
    PiiKind(
        "secret",
        [
            "token",
            "password",
            "passwd",
            "secret",
            "apikey",
            "api_key",
            "api-key",
            "access_key",
        ],
        _make_keyword_parser(
            r"[^\s\"',;()<>&]{8,}+", _is_literal_secret, gap=r"[\"']? ?[:=] ?[\"']?"
        ),
    ),
)
