"""Finding personal data. Every address, number and credential here is made up for the tests."""

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest

from halfstar.llm.personal_data import AnchorScanner, find_personal_data, redact
from halfstar.llm.personal_parsers import BASE_KINDS
from halfstar.llm.queries import personal_data_scan
from tests.llm.support import collect_sorted_by_doc_id, create_documents_df, prose
from tests.support import get_sample_data_dir

SCANNER = AnchorScanner()


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_luhn_valid(value):
    total = 0
    for position, digit in enumerate(reversed(extract_digits(value))):
        weighted = digit * (1 + position % 2)
        total += weighted - 9 * (weighted > 9)
    return total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 11 < len(extract_digits(value)) < 20 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_findings(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_base_kinds_match_reference_regexes_on_adversarial_texts():
    rng = random.Random(1)
    fragments = [
        *"0125@@..+- ()a_%é😀٣\n",
        "255",
        "256",
        "1.2",
        "007",
        "4111 1111",
        "b.c",
        "+1 (555)",
    ]
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(30)))
        expected = reference_pii_findings(text)
        assert [
            finding for finding in SCANNER.scan(text) if finding[0] in PATTERNS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


def test_scan_matches_reference_regexes_on_sample_documents(spark):
    docs = pq.read_table(f"{get_sample_data_dir('sf0.01')}/documents.parquet").sort_by(
        "doc_id"
    )
    actual = collect_sorted_by_doc_id(
        personal_data_scan(spark, get_sample_data_dir("sf0.01"))
    )
    for row, text in zip(actual, docs["text"].to_pylist(), strict=True):
        expected = reference_pii_findings(text)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in PATTERNS
        ] == expected_spans
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(finding[0] == kind for finding in expected)


@pytest.mark.parametrize(
    "kind, before, value, after",
    [
        ("international_email", "an ", "jürgen@bücher.example", "."),
        ("masked_email", "mail ", "jo.doe [at] example [dot] org", " now"),
        ("masked_email", "mailto:", "jo%40example.org", "?subject=x"),
        ("url_login", "ftp://", "jo:hunter2", "@localhost/x"),
        ("url_login", "ftp://", "jo:hunter2", "@[::1]/x"),
        pytest.param(
            "url_login", "https://", "jo:" + "a1b2" * 500, "@localhost", id="long login"
        ),
        ("ipv6", "host [", "2001:db8::8a2e:370:7334", "]:80"),
        ("ipv6", "from ", "2001:db8::1", ": refused"),
        ("mac", "ether ", "00:00:5E:00:53:AF", "."),
        ("street_address", "at ", "221B Old Mill Street", ", Exampleton"),
        ("street_address", "", "12 5th Ave", "."),
        ("local_phone", "Tel. ", "(030) 555-0100", "."),
        ("local_phone", '<a href="tel:', "5550100123", '">'),
        ("iban", "pay to ", "GB82 WEST 1234 5698 7654 32", " today"),
        ("ssn", "My SSN is ", "078-05-1120", "."),
        ("cued_card", "Card number: ", "4111 1111 1111 1111", " 12/27"),
        ("cued_card", "Amex ", "3782-822463-10005", " 04 2030 1234"),
        ("account", "Account no. ", "0012-345678", ""),
        ("secret", 'accessToken: "', "a1b2c3d4e5f6", '"'),
        pytest.param(
            "secret", "token=", "a1b2c3d4e5f6" * 1000, " ok", id="long secret"
        ),
    ],
)
def test_expands_anchor_to_full_value(kind, before, value, after):
    start = len(f"😀 {before}")
    assert SCANNER.scan(f"😀 {before}{value}{after}") == [
        (kind, start, start + len(value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        prose(1, 2000),
        "std::vector at 12:30:45, x[1::2] and 17::731::4.5::1500000000",
        "@handle, a@b and https://example.org:8080/a@b",
        "the hotel 5550100123 and 12 angry men on the road",
        "GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, account 42",
        "password = get_password(), token: xxxxxxxxxxx1, version 1.2.3.456",
        "card 4111 1111 1111 1112 12/27, discard 4111 1111 1111 1111 12/27",
    ],
    ids=range(7),
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.scan(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "a",
        "+1 ",
        "a:",
        "token=",
        " St",
        "://",
        "1 ",
        "://a:b",
        "card 1",
    ],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    findings = SCANNER.scan(unit * 50_000 + "\njo@example.org")
    assert findings[-1] == ("email", len(unit) * 50_000 + 1, len(unit) * 50_000 + 15)
    assert time.process_time() - start_time < 10


def test_findings_with_same_start_offset_preserve_kind_order(spark):
    texts = [None, "", "4111111111111111@example.org"]
    actual = collect_sorted_by_doc_id(
        find_personal_data(create_documents_df(spark, texts), BASE_KINDS)
    )
    kinds = [[finding["kind"] for finding in row["findings"]] for row in actual]
    assert kinds == [[], [], ["email", "card"]]


def test_redact_merges_overlapping_spans_and_preserves_columns(spark):
    texts = [None, "", "é zoë.x@example.org, +1 555 010 0100.", "nothing here"]
    docs_df = create_documents_df(spark, texts)
    redacted_df = redact(docs_df)
    assert redacted_df.columns == [*docs_df.columns, "n_redacted"]
    assert [
        (row["text"], row["n_redacted"])
        for row in collect_sorted_by_doc_id(redacted_df)
    ] == [
        (None, 0),
        ("", 0),
        ("é <INTERNATIONAL_EMAIL>, <PHONE>.", 2),
        ("nothing here", 0),
    ]
