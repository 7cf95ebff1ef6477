"""Tests that benchmark contamination detection matches a brute-force search."""

import random
import re

import pytest

from halfstar.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import (
    collect_sorted_by_doc_id,
    with_read_counter,
    create_documents_df,
    create_df,
    prose,
)


def plain_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(text, items, window):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        width = min(window, len(item_words))
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if width
        ]
        for i in range(len(words)):
            if words[i : i + width] in ngrams:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 400, 60])
def test_matches_brute_force_with_single_or_sharded_automaton(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(n_words):
        words = rng.choices(["a", "A", "ab", "É", "é", "7", "b c"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ",\n", "\0"]) for word in words)

    items = [
        (item_id, generate_text(rng.randrange(9)))
        for item_id in [*range(8, 28), 9, None]
    ]
    items += [(40, None), (41, "?!"), items[0]]
    texts = [generate_text(rng.randrange(40)) for _ in range(150)] + [None, "", "..."]
    texts += texts[:3]
    benchmark_df = create_df(spark, "benchmark", items)
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, ["text"], 4, automaton_bytes
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_by_doc_id(result_df)
    ] == [reference_contamination(text, items, 4) for text in texts]


def test_span_offsets_refer_to_original_text(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "Which river flows through the old town?", "the Öre")],
        "item_id string, question string, answer string",
    )
    text = "😀 Quiz:  WHICH river -- flows through\nthe old town? Surely The Öre, not the Ören."
    (row,) = collect_sorted_by_doc_id(
        find_contamination(
            create_documents_df(spark, [text]), benchmark_df, ["question", "answer"]
        )
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHICH river -- flows through\nthe old town",
        "The Öre",
    ]


def test_detects_ten_word_overlap_but_not_nine_at_end_of_long_text(spark):
    item_words = [f"w{number}" for number in range(30)]
    texts = [f"{prose(1, 100_000)} {' '.join(item_words[5:end])}" for end in (14, 15)]
    benchmark_df = create_df(spark, "benchmark", [(1, " ".join(item_words))])
    clean_df = decontaminate(create_documents_df(spark, texts), benchmark_df)
    assert [row["doc_id"] for row in collect_sorted_by_doc_id(clean_df)] == [0]


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = create_documents_df(spark, ["a b", None])
    assert decontaminate(docs_df, create_df(spark, "benchmark", [])).count() == 2


@pytest.mark.parametrize("window", [1, 2, 7])
def test_finds_overlapping_patterns_across_scan_lanes(spark, window):
    rng = random.Random(window)
    items = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(4, 12)))) for n in range(12)
    ]
    texts = [
        " ".join(rng.choices("abcd", [9, 9, 9, 1], k=n)) for n in range(0, 400, 13)
    ]
    benchmark_df = create_df(spark, "benchmark", items)
    actual = collect_sorted_by_doc_id(
        find_contamination(
            create_documents_df(spark, texts), benchmark_df, window=window
        )
    )
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in actual] == [
        reference_contamination(text, items, window) for text in texts
    ]


def test_scans_documents_once_for_ten_megabyte_benchmark(spark):
    rng = random.Random(2)
    vocabulary = [f"w{number}" for number in range(50_000)]
    items = [(n, " ".join(rng.choices(vocabulary, k=75))) for n in range(20_000)]
    assert sum(len(text) for _, text in items) > 10_000_000
    texts = [
        f"{prose(n)} {' '.join(items[n * 500][1].split()[: 9 + n % 2])}"
        for n in range(40)
    ]
    docs_df, read_counter = with_read_counter(create_documents_df(spark, texts))
    actual = collect_sorted_by_doc_id(
        find_contamination(docs_df, create_df(spark, "benchmark", items))
    )
    assert [row["item_ids"] for row in actual] == [
        [str(n * 500)] * (n % 2) for n in range(40)
    ]
    assert read_counter.value == len(texts)


def test_scans_documents_once_with_sharded_automaton(spark):
    benchmark_df = create_df(spark, "benchmark", [(n, prose(n, 20)) for n in range(9)])
    docs_df, read_counter = with_read_counter(
        create_documents_df(spark, [prose(n, 20) for n in range(12)])
    )
    clean_rows = collect_sorted_by_doc_id(
        decontaminate(docs_df, benchmark_df, automaton_bytes=300)
    )
    assert ([row["doc_id"] for row in clean_rows], read_counter.value) == (
        [9, 10, 11],
        12,
    )
