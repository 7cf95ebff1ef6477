"""Tests for detecting license notices and headers. Copyright holders and years are fictitious."""

import random
import re
from pathlib import Path

import pytest

from halfstar.llm.licenses import LicenseMatcher, scan_licenses
from halfstar.llm.spdx import Expression
from tests.llm.support import collect_sorted_by_doc_id, create_documents_df, prose

BSD_OPENING = """/* Copyright (c) 2031 Example Works, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation provided with the distribution.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Works nor the names of its contributors may
 *    be used to endorse or promote products derived from this software.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software without restriction:
#
# The above copyright notice and this permission notice shall be included in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL = """; This program is free software: you can redistribute it and/or modify
; it under the terms of the GNU General Public License as published by
; the Free Software Foundation, either version 3 of the License, or
; (at your option) any later version."""

CASES = [
    ("Released under the MIT License.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 Licence",
        ["CC-BY-SA-3.0"],
    ),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    (
        "int x;\n// SPDX-License-Identifier: LGPL-2.1+ OR MIT\nint y;",
        ["LGPL-2.1-or-later", "MIT"],
    ),
    ("Distributed under the GPL.", ["LicenseRef-GPL"]),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"]),
    (BSD_OPENING + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT, ["BSD-3-Clause"]),
    (BSD_OPENING + BSD_BINARY + BSD_SOURCE, ["LicenseRef-All-Rights-Reserved"]),
    (MIT, ["MIT"]),
    (GPL, ["GPL-3.0-or-later"]),
    (f"{MIT}\n\n{GPL}\n\n{MIT}", ["GPL-3.0-or-later", "MIT"]),
    ("This is not licensed under the MIT License.", []),
    ("The MIT License is shorter than the Apache License, Version 2.0.", []),
    (
        "Er kam mit der Bahn. A driving licence is available under certain conditions.",
        [],
    ),
]


@pytest.mark.parametrize("text, expected", CASES, ids=range(len(CASES)))
def test_detects_license_notices(text, expected):
    assert LicenseMatcher().scan(text)["licenses"] == expected


def test_distinguishes_ordinary_prose_from_license_notices():
    assert LicenseMatcher().scan("Er kam mit der Bahn. Mit wem?")["n_unmatched"] == 0
    assert LicenseMatcher().scan("Released under MIT.")["licenses"] == ["MIT"]


def test_reports_notice_offsets_in_long_text(spark):
    notice = "Licensed under CC BY-NC 4.0."
    long_text = (
        f"😀 {prose(1, 50_000)}\n{notice}\n{prose(2)}\nReleased under the MIT License."
    )
    texts = [
        long_text,
        "Licensed under the Made-Up Terms.",
        None,
        *(text for text, _ in CASES),
    ]
    long_row, unknown_row, null_row, *case_rows = collect_sorted_by_doc_id(
        scan_licenses(create_documents_df(spark, texts))
    )

    assert (
        long_text[long_row["notices"][0]["start"] : long_row["notices"][0]["end"]]
        == notice
    )
    assert (long_row["licenses"], long_row["license_category"]) == (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    )
    assert (unknown_row["licenses"], unknown_row["n_unmatched"]) == ([], 1)
    assert (
        null_row["licenses"],
        null_row["license_category"],
        null_row["n_unmatched"],
    ) == ([], None, 0)
    assert [row["licenses"] for row in case_rows] == [expected for _, expected in CASES]


UNKNOWN = "LicenseRef-Unknown"
NO_NUCLEAR = "BSD-3-Clause-No-Nuclear-License"


@pytest.mark.parametrize(
    "value, licenses, category, choice, unknown_ids",
    [
        ("MIT AND SSPL-1.0", ["MIT", "SSPL-1.0"], "restricted", "restricted", []),
        ("mit or GPL-2.0 */", ["GPL-2.0-only", "MIT"], "copyleft", "permissive", []),
        (
            "Apache-2.0 WITH LLVM-exception -->",
            ["Apache-2.0"],
            "permissive",
            "permissive",
            [],
        ),
        (NO_NUCLEAR, [UNKNOWN], "unknown", "unknown", [NO_NUCLEAR]),
        (
            "MIT AND Made-Up-1.0",
            [UNKNOWN, "MIT"],
            "unknown",
            "unknown",
            ["Made-Up-1.0"],
        ),
        (
            "(MIT OR Made-Up-1.0)",
            [UNKNOWN, "MIT"],
            "unknown",
            "permissive",
            ["Made-Up-1.0"],
        ),
        (
            "MIT WITH Made-Up-Clause",
            [UNKNOWN, "MIT"],
            "unknown",
            "unknown",
            ["Made-Up-Clause"],
        ),
        *(
            (malformed, [UNKNOWN, "MIT"], "unknown", "unknown", [malformed])
            for malformed in (
                "MIT, Other",
                "MIT AND",
                "(MIT",
                "MIT)",
                "MIT MIT",
                "(MIT) WITH x",
            )
        ),
    ],
)
def test_parses_full_spdx_expression(value, licenses, category, choice, unknown_ids):
    result = LicenseMatcher().scan(f"/* SPDX-License-Identifier: {value}\nint x;")
    assert (result["licenses"], result["unknown_ids"]) == (licenses, unknown_ids)
    assert (result["license_category"], result["choice_category"]) == (category, choice)
    assert result["n_unmatched"] == len(unknown_ids)


def test_spdx_tag_continues_on_lines_starting_with_operator():
    tag = "SPDX-License-Identifier: (MIT\r\n *   OR Apache-2.0)\n * AND Made-Up-1.0"
    result = LicenseMatcher().scan(f"/* {tag}\n * ORDER of includes matters. */")
    assert result["expressions"] == ["(MIT OR Apache-2.0) AND Made-Up-1.0"]
    assert (result["choice_category"], result["unknown_ids"]) == (
        "unknown",
        ["Made-Up-1.0"],
    )
    assert {notice[1:] for notice in result["notices"]} == {(3, 3 + len(tag))}


@pytest.mark.parametrize(
    "text",
    [
        f"License: {NO_NUCLEAR}",
        "License: MIT AND Made-Up-1.0",
        "Released under the MIT License and the Made-Up Public License.",
        "Licensed under the Apache License, Version 2.0 with the Commons Clause.",
    ],
)
def test_classifies_known_license_with_extra_terms_as_unknown(text):
    result = LicenseMatcher().scan(text)
    assert (result["license_category"], result["n_unmatched"]) == ("unknown", 1)


def test_spdx_expressions_match_python_boolean_evaluation():
    categories = {
        "X": "unknown",
        "SSPL-1.0": "restricted",
        "MPL-2.0": "copyleft",
        "MIT": "permissive",
    }
    rng, n_valid = random.Random(1), 0

    def generate_tokens(depth):
        if depth == 0 or rng.random() < 0.3:
            return [rng.choice(list(categories))]
        inner = [
            *generate_tokens(depth - 1),
            rng.choice(["and", "or"]),
            *generate_tokens(depth - 1),
        ]
        return ["(", *inner, ")"] if rng.random() < 0.4 else inner

    for _ in range(2000):
        tokens = generate_tokens(3)
        if rng.random() < 0.3:
            del tokens[rng.randrange(len(tokens))]
        expected = "unknown"
        try:
            for min_rank, category in enumerate(categories.values()):
                truth_values = {
                    f"t{rank}": rank >= min_rank for rank in range(len(categories))
                }
                var_names = dict(zip(categories, truth_values))
                if eval(
                    " ".join(var_names.get(token, token) for token in tokens),
                    truth_values,
                ):
                    expected = category
            n_valid += 1
        except (SyntaxError, TypeError):
            expected = "unknown"
        # Function call syntax is valid in Python but not in SPDX expressions.
        if re.search(r"(?<!and)(?<!or)(?<!\() \(", " ".join(tokens)):
            expected = "unknown"
        assert Expression.parse(" ".join(tokens)).choice == expected, tokens
    assert n_valid > 1000
    assert Expression.parse("(" * 5000 + "MIT" + ")" * 5000).choice == "permissive"


def test_reports_licenses_and_offsets_for_random_notice_sequences():
    rng, matcher = random.Random(2), LicenseMatcher()
    for seed in range(200):
        text, expected = "", []
        for notice, licenses in rng.sample(CASES, 4):
            text += f"{prose(seed, 10)}\n\n"
            expected += [
                (name, len(text), len(text) + len(notice)) for name in licenses
            ]
            text += f"{notice}\n\n"
        result = matcher.scan(text)
        assert result["licenses"] == sorted({name for name, _, _ in expected})
        for name, start, end in result["notices"]:
            assert any(
                name == n and lower <= start < end <= upper
                for n, lower, upper in expected
            )


def test_full_license_match_includes_appendix_but_not_other_notices():
    title = "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n"
    body = (
        "Some software is covered by the GNU Lesser General Public License instead.\n\n"
    )
    appendix = f"END OF TERMS AND CONDITIONS\n\n{GPL}\n\n"
    ending = (
        "If so, use the GNU Lesser General Public License instead of this License.\n\n"
    )
    restricted_notice = "Licensed under CC BY-NC 4.0.\n\n"

    def find_licenses(*parts):
        return LicenseMatcher().scan("".join(parts))["licenses"]

    assert find_licenses(title, body, appendix, ending) == ["GPL-2.0-only"]
    assert find_licenses(title, body, appendix, ending, GPL) == [
        "GPL-2.0-only",
        "GPL-3.0-or-later",
    ]
    assert find_licenses(title, restricted_notice, ending) == [
        "CC-BY-NC-4.0",
        "GPL-2.0-only",
    ]
    assert find_licenses(title, MIT, "\n\n", ending) == ["GPL-2.0-only", "MIT"]


@pytest.mark.parametrize(
    "file, identifier",
    {
        "Apache-2.0": "Apache-2.0",
        "Artistic": "Artistic-1.0",
        "BSD": "BSD-3-Clause",
        "CC0-1.0": "CC0-1.0",
        "GFDL-1.2": "GFDL-1.2-only",
        "GFDL-1.3": "GFDL-1.3-only",
        "GPL-1": "GPL-1.0-only",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2": "LGPL-2.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
        "MPL-1.1": "MPL-1.1",
        "MPL-2.0": "MPL-2.0",
    }.items(),
)
def test_system_license_file_yields_single_notice(file, identifier):
    path = Path("/usr/share/common-licenses", file)
    if not path.exists():
        pytest.skip("This system does not ship that licence")
    notices = LicenseMatcher().scan(path.read_text())["notices"]
    assert [name for name, _, _ in notices] == [identifier]
