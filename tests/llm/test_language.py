"""Tests for language identification using two synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from halfstar.llm.language import DIMENSIONS, LanguageModel, trigram_vectors
from tests.llm.support import (
    LANGUAGES,
    collect_sorted_by_doc_id,
    create_documents_df,
    create_df,
    prose,
)


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, prose(n, 100, lang), lang) for n in range(20) for lang in LANGUAGES]
    return create_df(
        spark,
        "documents",
        [*rows, (50, "zzz", None), (51, None, "cc"), (52, "1", "dd")],
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training)


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [
        (prose(100 + n, n, lang), lang) for n in (3, 10, 100_000) for lang in LANGUAGES
    ]
    cases += [
        (prose(7, 30, "bb").upper(), "bb"),
        (None, "und"),
        ("", "und"),
        ("12 ?! 😀", "und"),
    ]
    predictions = collect_sorted_by_doc_id(
        model.identify(create_documents_df(spark, [text for text, _ in cases]))
    )
    assert [row["lang_pred"] for row in predictions] == [lang for _, lang in cases]
    assert predictions[0]["score"] < predictions[4]["score"] <= 1
    assert [row["score"] for row in predictions[-3:]] == [0, 0, 0]


def test_filters_out_unknown_scripts_and_unwanted_languages(spark, model):
    cyrillic_text = "это совсем другой язык и другие буквы"
    docs_df = create_documents_df(
        spark, [prose(200), prose(201, lang="bb"), cyrillic_text, "42", None]
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_by_doc_id(model.keep_recognised(docs_df))
    ] == [0, 1]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_doc_id(
            model.keep_recognised(docs_df, wanted=["bb"])
        )
    ] == [1]


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = LanguageModel.fit(training.repartition(7))
    assert refitted_model.languages == model.languages == ("aa", "bb")
    np.testing.assert_array_equal(refitted_model.prototypes, model.prototypes)


def test_breaks_ties_alphabetically_by_language(spark):
    tied_df = create_df(
        spark, "documents", [(1, "same words", "y"), (2, "same words", "x")]
    )
    assert {
        row["lang_pred"]
        for row in collect_sorted_by_doc_id(
            LanguageModel.fit(tied_df).identify(tied_df)
        )
    } == {"x"}


def test_distinct_trigram_vectors_are_nearly_orthogonal():
    packed = [
        ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in ("abc", "cba", "abd", "aaa")
    ]
    vectors = trigram_vectors(np.array(packed), DIMENSIONS)
    np.testing.assert_allclose(vectors @ vectors.T / DIMENSIONS, np.eye(4), atol=0.1)


def reference_letter_vector(letter, dimensions):
    """Build a +1/-1 vector from SplitMix64 hashes of (code point, block index), 64 signs each."""
    signs = []
    for block in range(dimensions // 64):
        state = ((ord(letter) << 32 | block) + 0x9E3779B97F4A7C15) % 2**64
        state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
        signs += [1 - 2 * ((state ^ state >> 31) >> bit & 1) for bit in range(64)]
    return np.array(signs)


def reference_language_profile(texts, dimensions):
    words = [
        f"\0{word}\0"
        for text in texts
        for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        w[i : i + 3] for w in words for i in range(len(w) - 2)
    ).items():
        vectors = [
            reference_letter_vector(letter, dimensions) for letter in reversed(trigram)
        ]
        trigram_vector = math.prod(
            np.roll(vector, 64 * pos) for pos, vector in enumerate(vectors)
        )
        profile += round(4 * math.sqrt(count)) * trigram_vector
    return profile / np.linalg.norm(profile)


def test_scores_match_reference_binding_and_bundling(spark):
    training_texts = {
        lang: [prose(n // 2, 30, lang) for n in range(5)] for lang in LANGUAGES
    }
    rows = [
        (None, text, lang) for lang, texts in training_texts.items() for text in texts
    ]
    prototypes = {
        lang: reference_language_profile(texts, 256)
        for lang, texts in training_texts.items()
    }
    texts = [prose(9, n, lang) for n in (1, 8, 40) for lang in LANGUAGES]
    model = LanguageModel.fit(create_df(spark, "documents", rows), dimensions=256)
    for row in collect_sorted_by_doc_id(
        model.identify(create_documents_df(spark, texts))
    ):
        profile = reference_language_profile([row["text"]], 256)
        score, lang = max(
            (profile @ prototype, lang) for lang, prototype in prototypes.items()
        )
        assert (row["lang_pred"], row["score"]) == (lang, pytest.approx(score))
