"""Test the source audit against a dense reference implementation in pure Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from halfstar.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from halfstar.llm.source_audit import SourceAudit
from tests.llm.support import create_df, prose, run_sql
from tests.support import assert_tables_equal, get_sample_data_dir, collect_sorted


def reference_audit_report(rows, min_documents=10):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_distribution(counts, vocab):
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def compute_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    report = []
    for lang, counts_by_source in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q = compute_smoothed_distribution(
            sum(counts_by_source.values(), Counter()), vocab
        )
        source_dists = {
            source: compute_smoothed_distribution(counts, vocab)
            for source, counts in counts_by_source.items()
        }
        for source, p in source_dists.items():
            other_dists = {
                name: dist for name, dist in source_dists.items() if name != source
            }
            parts = {
                "pair": {
                    name: sum(compute_divergence(p[t], dist[t]) for t in vocab)
                    for name, dist in other_dists.items()
                },
                "term": {
                    t: compute_divergence(p[t], q[t])
                    for t in vocab
                    if counts_by_source[source][t] and p[t] > q[t]
                },
            }
            for part, values in parts.items():
                items = sorted(values, key=lambda item: (-values[item], item.encode()))
                for rank, item in enumerate(
                    items[: 10 if part == "term" else None], start=1
                ):
                    report.append((lang, source, part, item, values[item], rank))
    return sorted(report)


def make_edge_case_rows():
    rng = random.Random(1)
    sources = ["a", "a", "a", "b", "c", "é", "😀", "\uffff", "", None]
    langs = ["aa", "aa", "bb", "", None]
    rows = [
        (n, prose(n % 45, 20), rng.choice(langs), rng.choice(sources))
        for n in range(120)
    ]
    tied_terms_text = "Zeta ZETA É é x1y 😀 \uffff " + " ".join("abcdefghijklm")
    rows += [(200 + n, tied_terms_text, "aa", "tied") for n in range(10)]
    rows += [(300, "la la rare", "aa", source) for source in sources]
    return [
        *rows,
        *rows[:5],
        (None, None, "aa", "without terms"),
        (None, "123 ...", "aa", "also without"),
        (400, "la " * 100_000 + "x" * 100_000, "aa", "long"),
        (401, "too rare to keep", "cc", "a"),
        (402, "", "cc", "b"),
        (403, "alone", "dd", "a"),
    ]


def test_edge_case_rows_match_python_reference(spark):
    rows = make_edge_case_rows()
    extra_columns = (
        "'mine' AS digest",
        "1 AS term",
        "2 AS tag",
        "3 AS sources",
        "4 AS value",
    )
    docs_df = create_df(spark, "documents", rows).selectExpr("*", *extra_columns)
    assert collect_sorted(SourceAudit().report(docs_df)) == reference_audit_report(rows)


def test_report_is_unaffected_by_block_size_sharding_and_missing_ids(spark, as_if_huge):
    rows = make_edge_case_rows()
    docs_df = create_df(spark, "documents", rows).drop("doc_id")
    audit = SourceAudit(min_documents=3, block_size=3)
    assert collect_sorted(audit.report(docs_df)) == reference_audit_report(
        rows, min_documents=3
    )


@pytest.mark.parametrize("tables", ["sample", "odd_texts", "no_texts"])
def test_source_divergence_matches_sql(spark, request, tables):
    data_dir = (
        get_sample_data_dir("sf0.01")
        if tables == "sample"
        else request.getfixturevalue(tables)
    )
    assert_tables_equal(
        source_divergence(spark, data_dir), run_sql(data_dir, SOURCE_DIVERGENCE_SQL)
    )


def test_shares_stay_exact_for_trillions_of_occurrences(spark):
    n = 3 * 10**12 + 1
    total = 2 * 10**13 + 7
    n_terms = 10**8
    counts_df = spark.sql(f"SELECT {n}L AS n, {total}L AS total, {n_terms}L AS n_terms")
    (share,) = counts_df.selectExpr(SourceAudit()._share("n", "total")).first()
    assert share == 1 + 10**9 * (n + 2) // (total + 2 * n_terms)
