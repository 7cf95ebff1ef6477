"""Tests for the additive quality model and its text features."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.additive import CyclicBoosting
from halfstar.llm.quality import QualityModel, text_features
from halfstar.llm.tables import sample_labelled_docs
from tests.llm.support import (
    collect_sorted_by_doc_id,
    create_documents_df,
    create_df,
    prose,
    words,
)


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def fit_and_evaluate(n_pairs):
        model = CyclicBoosting(n_pairs=n_pairs).fit(
            features[:3000], labels[:3000].astype(float)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(n_pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.85 and fit_and_evaluate(n_pairs=0)[1] < 0.6


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array(["Go go #1\nGo go #1", "", None]))
    first_row = {name: values[0] for name, values in features.items()}
    assert first_row["word_length"] == 2
    assert first_row["distinct_word_share"] == pytest.approx(2 / 6)
    assert first_row["stutter_share"] == pytest.approx(2 / 6)
    assert first_row["repeated_line_share"] == 0.5
    assert (
        first_row["symbol_share"]
        == first_row["capital_share"]
        == first_row["digit_share"]
        == 2 / 18
    )
    assert all(
        values[1] == values[2] and np.isfinite(values[1])
        for values in features.values()
    )


def test_separates_corrupted_text_from_prose_on_held_out_data(spark):
    # Every fourth text is corrupted on purpose.
    def make_text(n):
        return prose(n) if n % 4 else (" | ", "!! ", "### ")[n % 3].join(words(n, 80))

    docs_df = create_documents_df(spark, map(make_text, range(300)))
    labels_df = create_df(spark, "labels", [(n, int(n % 4 > 0)) for n in range(200)])
    for row in collect_sorted_by_doc_id(
        QualityModel.fit(docs_df, labels_df, max_rows=150).score(docs_df)
    )[200:]:
        assert (row["score"] >= 0.7) == (row["doc_id"] % 4 > 0)


def test_training_sample_is_bounded_and_deduplicated(spark):
    doc_rows = [
        (1, "b"),
        (1, "a"),
        (2, "same"),
        (3, "same"),
        (4, None),
        (None, "c"),
        (5, "d"),
    ]
    label_rows = [(1, 1), (1, 0), (2, 1), (3, 1), (4, 0), (None, 1), (5, None), (6, 1)]
    docs_df = create_df(spark, "documents", doc_rows)
    labels_df = create_df(spark, "labels", label_rows)
    sample = collect_sorted_by_doc_id(
        sample_labelled_docs(docs_df, labels_df, "quality", max_rows=10)
    )
    assert [(row["text"], row["label"]) for row in sample] == [
        ("a", 0.5),
        ("same", 1),
        (None, 0),
    ]
    assert sample_labelled_docs(docs_df, labels_df, "quality", max_rows=1).count() == 1


def reference_text_features(text):
    tokens = text.lower().split()
    lines = [line for line in text.split("\n") if line]
    n_words = max(len(tokens), 1)
    n_lines = max(len(lines), 1)
    char_predicates = (
        str.islower,
        str.isupper,
        str.isdigit,
        str.isspace,
        ".".count,
        ",-".count,
        "!?".count,
    )
    char_counts = [sum(map(predicate, f"{text}\n")) for predicate in char_predicates]
    word_totals = (
        sum(map(len, tokens)),
        sum(len(word) == 1 for word in tokens),
        sum(len(word) in (2, 3) for word in tokens),
        sum(len(word) > 20 for word in tokens),
        len(set(tokens)),
        sum(n * (n - 1) for n in Counter(tokens).values()) / n_words,
        sum(first == second for first, second in pairwise(tokens)),
    )
    return [
        math.log1p(len(tokens)),
        *(
            n / (len(text) + 1)
            for n in [*char_counts, len(text) + 1 - sum(char_counts)]
        ),
        *(total / n_words for total in word_totals),
        math.log1p(len(tokens) / n_lines),
        (len(lines) - len(set(lines))) / n_lines,
    ]


def test_features_and_scores_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "go ",
        "Go ",
        "a ",
        "é7, ",
        "longer" * 4,
        "\n",
        "go\n",
        ". ",
        "!",
        "#",
        " - ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    expected = [reference_text_features(text) for text in texts]
    np.testing.assert_allclose(
        list(zip(*text_features(pa.array(texts)).values())), expected
    )

    docs_df = create_documents_df(spark, texts)
    labels = [(n, int(text.count("#") < 3)) for n, text in enumerate(texts)]
    model = QualityModel.fit(docs_df, create_df(spark, "labels", labels))
    for row, values in zip(collect_sorted_by_doc_id(model.score(docs_df)), expected):
        log_odds = model.tables.intercept
        for term in model.tables.terms:
            bins = [
                sum(bin_edges < values[n])
                for n, bin_edges in zip(term.features, term.edges)
            ]
            log_odds += term.table[*bins]
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))
