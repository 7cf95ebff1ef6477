"""Catalogue of licence sentence patterns and the rules that map sentence sequences to licences.

Patterns match normalised text: lowercase, American spelling, and all punctuation replaced by single
spaces except the dots in version numbers. The phrases come from the public licence texts, and
licences are named by their SPDX identifiers.
"""

from dataclasses import dataclass

# Prefilter: every known sentence contains one of these, so texts without a match can be skipped.
LEGAL_KEYWORDS = (
    r"licen[cs]|copyright|rights|permission|warrant|redistribut|liable|domain|endorse|gpl|"
    r"end\W+of\W+terms|this\W+exhibit\W+a\b|"
    r"advertising|commons|\bcc[\W_]?(?:by|0)|under\W+(?:the\W+)?(?:mit|bsd|isc|[em]pl|apache)\b"
)

# Patterns for sentences from the licence texts, keyed by sentence identifier.
SENTENCE_PATTERNS = {
    "rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice (?:\w+ ){0,4}shall be included",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "boost-permission": "permission is hereby granted free of charge to any person or organization",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:(?:released|placed|dedicated) (?:in|into|to)|"
    "this (?:work|file|code|software) is in) the public domain",
    "apache-title": "apache license version 2.0 january 2004",
    "gpl-1-title": "gnu general public license version 1 february 1989",
    "gpl-2-title": "gnu general public license version 2 june 1991",
    "gpl-3-title": "gnu general public license version 3 29 june 2007",
    "lgpl-2-title": "gnu library general public license version 2 june 1991",
    "lgpl-2.1-title": "gnu lesser general public license version 2.1 february 1999",
    "lgpl-3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl-3-title": "gnu affero general public license version 3 19 november 2007",
    "gfdl-1.2-title": "gnu free documentation license version 1.2 november 2002",
    "gfdl-1.3-title": "gnu free documentation license version 1.3 3 november 2008",
    "mpl-1.1-title": "^mozilla public license version 1.1$",
    "mpl-2-title": "^mozilla public license version 2.0$",
    "cc0-title": "^cc0 1.0 universal$",
    "artistic-heading": "^the artistic license(?: 2.0)?$",
    "artistic-1-title": "the intent of this document is to state the conditions under which a "
    "package may be copied",
    "artistic-2-title": "this license establishes the terms under which a given free software "
    "package may be copied",
    "end-of-terms": "end of terms and conditions",
    "gnu-ending": "hereby disclaims all copyright interest in the|why not lgpl|"
    "general public license instead of this license|how to apply and follow the gnu a?gpl|"
    "authorization for you to choose that version for the library",
    "gfdl-ending": "to permit their use in free software",
    "mpl-ending": "use the text of this exhibit a rather than|"
    "incompatible with secondary licenses as defined by",
    "cc0-ending": "no duty or obligation with respect to this cc0",
    "artistic-ending": "package is provided (?:\\w+ ){0,6}as is",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "compliance": "you may not use this file except in compliance with the license",
    "where-to-get": "you (?:may obtain|should have received) a copy of the",
    "see-license": "see the (?:\\w+ ){0,4}license (?:file )?for (?:the specific|(?:more )?details)",
    "no-warranty": "software is provided (?:\\w+ ){0,12}as is|is distributed on an as is basis|"
    "is distributed in the hope that it will be useful",
    "no-liability": "in no event (?:shall|will) (?:\\w+ ){1,16}liable",
}

# A grant is one of these phrases followed by the name of a licence.
GRANT = (
    "(?:(?:licensed|released|distributed|published|available|provided|offered|modify it|to you) "
    "under|(?:governed|covered) by|subject to|spdx license identifier|^license) "
)
NAME_PREFIX = "(?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
NAME_CONJUNCTION = "(?: style)?(?: licenses?)? (?:and or|or|and) (?:under )?"

# Suffixes that change the meaning of a known licence name: variant qualifiers or additional terms.
VARIANT_SUFFIX = " (?:no|non|not|modif\\w+|clear|patent|plus|variant)\\b"
ADDITIONAL_TERMS = (
    "(?: style)?(?: licenses?)? (?:and|or|with|but|except) (?:[\\w.]+ ){0,5}?"
    "(?:licenses?|clause|exceptions?|restrictions?|(?:non)?commercial|\\d\\.\\d)\\b"
)
NEGATION = r"(?:\bnot|\bnever|\bno longer|n t) (?:\w+ )?$"


@dataclass(frozen=True)
class License:
    """A licence identifier, its category, and a regex that matches its names."""

    identifier: str
    category: str
    name: str = "(?!)"


# Licence categories, from most to least restrictive.
CATEGORIES = ("unknown", "restricted", "copyleft", "permissive", "public-domain")

# Placeholder for notices whose terms are not in this catalogue.
UNKNOWN_LICENSE = License("LicenseRef-Unknown", "unknown")


def _build_version_pattern(version: str) -> str:
    digits = (
        version[0] + r"(?:\.0)?"
        if version.endswith(".0")
        else version.replace(".", r"\.")
    )
    return rf" ?(?:version |v ?)?{digits}(?![.\d])"


def _build_gnu_licenses(
    short_name: str, long_name: str, versions: tuple[str, ...]
) -> list[License]:
    name = f"(?:gnu )?(?:{long_name} license(?: {short_name.lower()})?|{short_name.lower()})"
    publisher = (
        "(?: license)?(?: as published by the free software foundation)?(?: either)?"
    )
    or_later = " (?:of the license )?or (?:at your option )?(?:any )?(?:later|newer)"
    return [
        License(
            f"{short_name}-{version}-{scope}",
            "copyleft",
            name + publisher + _build_version_pattern(version) + suffix,
        )
        for version in versions
        for scope, suffix in (("or-later", or_later), ("only", ""))
    ] + [License(f"LicenseRef-{short_name}", "copyleft", name)]


def _build_cc_licenses() -> list[License]:
    term_patterns = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "SA": "(?:sa|share ?alike)",
        "ND": "(?:nd|no ?deriv(?:s|atives))",
    }
    licenses = []
    for variant in ("BY-NC-SA", "BY-NC-ND", "BY-NC", "BY-SA", "BY-ND", "BY"):
        name = "(?:cc|creative commons) " + " ".join(
            term_patterns[term] for term in variant.split("-")
        )
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(variant, "restricted")
        licenses += [
            License(
                f"CC-{variant}-{version}",
                category,
                f"{name}(?: license)?{_build_version_pattern(version)}",
            )
            for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        ]
        licenses.append(License(f"LicenseRef-CC-{variant}", category, name))
    return licenses


def _build_spdx_licenses(category: str, identifiers: str) -> list[License]:
    """Build licences that are matched only by their SPDX identifier."""
    to_pattern = str.maketrans({"-": " ", ".": r"\."})
    return [
        License(spdx_id, category, spdx_id.lower().translate(to_pattern))
        for spdx_id in identifiers.split()
    ]


# If one name is a prefix of another, the longer one must come first.
LICENSES = (
    License("MIT-0", "permissive", "mit (?:0|no attribution)"),
    License("MIT", "permissive", "(?:mit|expat)(?= (?:style )?licenses?| or | and |$)"),
    License(
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?(?: license)?{_build_version_pattern('2.0')}",
    ),
    License("LicenseRef-Apache", "permissive", "apache(?: software)? license"),
    License("BSD-4-Clause", "permissive", "bsd 4 clause|(?:4 clause|original) bsd"),
    License(
        "BSD-3-Clause",
        "permissive",
        "bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    License("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    License("0BSD", "permissive", "0bsd|zero clause bsd"),
    License("LicenseRef-BSD", "permissive", "bsd"),
    License("ISC", "permissive", "isc"),
    License("Zlib", "permissive", "zlib"),
    License("BSL-1.0", "permissive", "boost software license|bsl 1.0"),
    License(
        "Artistic-1.0",
        "permissive",
        f"artistic(?: license)?{_build_version_pattern('1.0')}",
    ),
    License(
        "Artistic-2.0",
        "permissive",
        f"artistic(?: license)?{_build_version_pattern('2.0')}",
    ),
    License("LicenseRef-Artistic", "permissive", "artistic license"),
    License(
        "MPL-1.1",
        "copyleft",
        f"(?:mozilla public license|mpl){_build_version_pattern('1.1')}",
    ),
    License(
        "MPL-2.0",
        "copyleft",
        f"(?:mozilla public license|mpl){_build_version_pattern('2.0')}",
    ),
    License(
        "EPL-2.0",
        "copyleft",
        f"(?:eclipse public license|epl){_build_version_pattern('2.0')}",
    ),
    *_build_gnu_licenses("AGPL", "affero general public", ("3.0",)),
    *_build_gnu_licenses(
        "LGPL", "(?:lesser|library) general public", ("2.0", "2.1", "3.0")
    ),
    *_build_gnu_licenses("GPL", "general public", ("1.0", "2.0", "3.0")),
    *_build_gnu_licenses("GFDL", "free documentation", ("1.1", "1.2", "1.3")),
    *_build_cc_licenses(),
    License("CC0-1.0", "public-domain", "cc ?0|creative commons (?:zero|cc0)"),
    License("Unlicense", "public-domain", "unlicense"),
    License("LicenseRef-Public-Domain", "public-domain"),
    License("LicenseRef-All-Rights-Reserved", "restricted"),
    *_build_spdx_licenses(
        "restricted", "BUSL-1.1 Elastic-2.0 PolyForm-Noncommercial-1.0.0 SSPL-1.0"
    ),
    *_build_spdx_licenses(
        "copyleft", "CDDL-1.0 CDDL-1.1 EPL-1.0 EUPL-1.2 ODbL-1.0 OFL-1.1 OSL-3.0"
    ),
    *_build_spdx_licenses(
        "permissive", "Apache-1.1 NCSA PostgreSQL PSF-2.0 Python-2.0 UPL-1.0 X11"
    ),
    UNKNOWN_LICENSE,
)

# Common SPDX exceptions. Each only adds permissions to the licence that it follows.
EXCEPTIONS = (
    "Autoconf-exception-3.0",
    "Bison-exception-2.2",
    "Classpath-exception-2.0",
    "Font-exception-2.0",
    "GCC-exception-3.1",
    "Linux-syscall-note",
    "LLVM-exception",
)

_GNU_TITLES = {
    "GPL-1.0-only": "gpl-1-title",
    "GPL-2.0-only": "gpl-2-title",
    "GPL-3.0-only": "gpl-3-title",
    "LGPL-2.0-only": "lgpl-2-title",
    "LGPL-2.1-only": "lgpl-2.1-title",
    "LGPL-3.0-only": "lgpl-3-title",
    "AGPL-3.0-only": "agpl-3-title",
    "GFDL-1.2-only": "gfdl-1.2-title",
    "GFDL-1.3-only": "gfdl-1.3-title",
}

# Each rule pairs a licence with a sequence of consecutive sentences; "?" marks optional ones.
# "..." matches the body of a full licence text, including its sample notices and mentions of other
# licences. It stops before another licence's text, a tag, or a grant of stricter terms. Each
# sentence is consumed by the first rule that matches it.
RULES = (
    *(
        (identifier, f"{title} {suffix}")
        for identifier, title in _GNU_TITLES.items()
        for suffix in (
            "... gnu-ending",
            "... gfdl-ending",
            "... end-of-terms",
            "gnu-verbatim?",
        )
    ),
    ("Apache-2.0", "apache-title ... see-license"),
    ("Apache-2.0", "apache-title ... end-of-terms"),
    ("MPL-1.1", "mpl-1.1-title ... mpl-ending"),
    ("MPL-2.0", "mpl-2-title ... mpl-ending"),
    ("Artistic-1.0", "artistic-heading? artistic-1-title ... artistic-ending"),
    ("Artistic-2.0", "gnu-verbatim? artistic-2-title ... artistic-ending"),
    ("CC0-1.0", "cc0-title ... cc0-ending"),
    (
        "BSD-4-Clause",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement?",
    ),
    ("BSD-3-Clause", "bsd-permission bsd-source bsd-binary bsd-endorsement"),
    ("BSD-2-Clause", "bsd-permission bsd-source bsd-binary"),
    ("MIT", "mit-permission mit-notice"),
    ("MIT-0", "mit-permission no-warranty"),
    ("ISC", "isc-permission isc-notice"),
    ("0BSD", "isc-permission no-warranty"),
    ("Zlib", "no-warranty no-liability zlib-permission"),
    ("BSL-1.0", "boost-permission"),
    ("Unlicense", "unlicense-release"),
    ("Apache-2.0", "apache-title"),
    ("MPL-1.1", "mpl-1.1-title"),
    ("MPL-2.0", "mpl-2-title"),
    *((entry.identifier, f"grant:{entry.identifier}") for entry in LICENSES),
    *((entry.identifier, f"tag:{entry.identifier}") for entry in LICENSES),
    ("LicenseRef-Public-Domain", "public-domain"),
    ("LicenseRef-All-Rights-Reserved", "rights-reserved"),
)

# Optional leading and trailing sentences for any notice. An "all rights reserved" that opens a
# licence notice is not reported separately.
OPENING_SENTENCES = ("rights-reserved",)
CLOSING_SENTENCES = (
    "compliance",
    "where-to-get",
    "see-license",
    "no-warranty",
    "no-liability",
)
