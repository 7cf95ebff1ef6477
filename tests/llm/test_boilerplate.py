"""Tests that lines are removed as boilerplate only when repeated within the same site."""

import random
import re

import pytest

from halfstar.llm.boilerplate import strip_boilerplate, drop_boilerplate
from tests.llm.support import collect_sorted_by_doc_id, create_documents_df, create_df
from tests.support import LARGE_TABLE_CONF, get_physical_plan, settings

# (source, input text, expected text) with max_ratio=0.5 and min_pages=2.
PAGES = [
    ("a", "Menu\none\n\nHalf\n Menu\r", "one\n\nHalf"),
    ("a", "two\n\nMenu\nHalf\n", "two\n\nHalf\n"),
    ("a", "Menu", ""),
    ("a", "echo\necho\necho\n\nmenu", "echo\necho\necho\n\nmenu"),
    ("a", None, None),
    ("b", "Menu\nthree", "Menu\nthree"),
    *[("c", "fetched\nagain", "fetched\nagain")] * 5,
    ("c", "", ""),
    (None, "Menu\nfour", "Menu\nfour"),
    (None, "Menu\nfive", "Menu\nfive"),
]


@pytest.fixture
def pages(spark):
    rows = [
        (doc_id, text, None, source) for doc_id, (source, text, _) in enumerate(PAGES)
    ]
    return create_df(spark, "documents", rows)


@pytest.mark.parametrize("plan", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"])
def test_strips_expected_lines_without_python_udfs(spark, pages, plan):
    with settings(spark, plan):
        stripped_df = strip_boilerplate(pages, max_ratio=0.5, min_pages=2)
        actual = collect_sorted_by_doc_id(stripped_df)
    assert [row["text"] for row in actual] == [expected for _, _, expected in PAGES]
    counts = [(row["n_lines"], row["n_removed"]) for row in actual[:5]]
    assert counts == [(5, 2), (5, 1), (1, 1), (5, 0), (0, 0)]
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(stripped_df))


def test_drops_only_pages_that_are_entirely_boilerplate(pages):
    filtered_df = drop_boilerplate(pages, max_ratio=0.5, min_pages=2)
    assert filtered_df.columns == pages.columns
    assert set(range(len(PAGES))) - {
        row["doc_id"] for row in collect_sorted_by_doc_id(filtered_df)
    } == {2}


def test_handles_pages_with_many_shared_lines(spark):
    boilerplate = "\n".join(f"link {number}" for number in range(20_000))
    actual = collect_sorted_by_doc_id(
        strip_boilerplate(
            create_documents_df(spark, [f"{boilerplate}\nown {n}" for n in range(5)])
        )
    )
    assert [row["text"] for row in actual] == [f"own {n}" for n in range(5)]


def test_random_sites_match_python_reference(spark):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        *(f"{pad}line {n}{pad}" for n in range(25) for pad in ("", " ", "\t\r")),
    ]
    rows = [
        (
            n,
            "\n".join(rng.choices(lines, k=rng.randrange(9))),
            None,
            rng.choice("aaaabc"),
        )
        for n in range(150)
    ]
    rows += [(150 + n, *row[1:]) for n, row in enumerate(rows[:1] * 40)]

    def is_frequent(line, source):
        pages = {text for _, text, _, host in rows if host == source}
        n_pages = sum(
            line.strip() in map(str.strip, page.split("\n")) for page in pages
        )
        return line.strip() and n_pages >= 6 and n_pages / len(pages) > 0.15

    expected = [
        "\n".join(line for line in text.split("\n") if not is_frequent(line, source))
        for _, text, _, source in rows
    ]
    actual = collect_sorted_by_doc_id(
        strip_boilerplate(
            create_df(spark, "documents", rows), max_ratio=0.15, min_pages=6
        )
    )
    assert [row["text"] for row in actual] == expected != [row[1] for row in rows]


@pytest.mark.parametrize("plan", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"])
def test_keep_one_copy_preserves_repeated_body_on_one_distinct_page(spark, plan):
    body = "the first long line of an article\nand the second long line of it"
    texts = [f"Menu\n{body}\ncopy {n}" for n in range(5)] + [f"Menu\n{body}\ncopy 0"]
    texts += [f"Menu\nother page number {n}" for n in range(7)] + ["Menu", None]
    with settings(spark, plan):
        actual = collect_sorted_by_doc_id(
            drop_boilerplate(create_documents_df(spark, texts), keep_one_copy=True)
        )
    assert [row["doc_id"] for row in actual] == [*range(13), 14]
    (text_with_body,) = {row["text"] for row in actual if "line" in (row["text"] or "")}
    assert text_with_body.startswith(f"{body}\ncopy")
    assert not any("Menu" in (row["text"] or "") for row in actual)
