"""Tests that text features are independent of chunk size and use bounded memory on large texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import bag_minhash, characters, toxicity
from halfstar.llm.bag_minhash import ShingleBags
from halfstar.llm.language import LanguageModel
from halfstar.llm.overlap import OverlapVerifier
from halfstar.llm.quality import text_features
from tests.llm.support import prose


def language(texts):
    prototypes = np.random.default_rng(1).normal(size=(40, 128)) / 12
    return list(
        LanguageModel(tuple(map(str, range(40))), prototypes)._predict(texts).values()
    )


def abuse(texts):
    feature_ids = np.concatenate(
        [chunk.columns for chunk in toxicity._extract_features(pa.array([prose(1)]))]
    )
    model = toxicity.ToxicityModel(
        -3.0, np.sort(feature_ids), np.linspace(0, 0.02, len(feature_ids))
    )
    return model._score(texts)["score"]


def tokens(texts):
    return sorted(
        pair for chunk in ShingleBags(texts, 3).tokens() for pair in zip(*chunk)
    )


FEATURE_EXTRACTORS = {
    "language": language,
    "toxicity": abuse,
    "quality": text_features,
    "signature": lambda texts: ShingleBags(texts, 5).sketch(32),
}


@pytest.mark.parametrize("piece_bytes", [1, 7, 100])
@pytest.mark.parametrize(
    "compute",
    [*FEATURE_EXTRACTORS.values(), tokens],
    ids=[*FEATURE_EXTRACTORS, "tokens"],
)
def test_features_are_independent_of_chunk_size(compute, piece_bytes, monkeypatch):
    rng = random.Random(piece_bytes)
    fragments = ["la ", "La ", "de\n", "lamori", "é😀", " ", "\n", "x" * 30, "."]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(12)]
    texts = pa.array([prose(1, 30), None, "", "la " * 40, *texts, "two words"])
    expected = compute(texts)
    monkeypatch.setattr(characters, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(bag_minhash, "_TOKENS_AT_ONCE", piece_bytes)
    np.testing.assert_equal(compute(texts), expected)


@pytest.fixture(scope="module", params=["words", "one word"])
def huge_text(request):
    alphabet = b"abcdefghijklmnop" + b"   \n" * (request.param == "words")
    random_bytes = np.random.default_rng(2).choice(
        np.frombuffer(alphabet, np.uint8), 20_000_000
    )
    return pa.array([random_bytes.tobytes().decode()])


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", FEATURE_EXTRACTORS)
def test_feature_extraction_uses_bounded_memory_on_large_text(huge_text, name):
    assert measure_peak_memory_mb(lambda: FEATURE_EXTRACTORS[name](huge_text)) < 200


def test_overlap_verification_uses_bounded_memory_on_large_texts(huge_text):
    def verify_overlap():
        text_pair = pa.concat_arrays([huge_text, huge_text])
        assert OverlapVerifier(0.8, 5, 256)._roots(
            text_pair, np.array([0, 2])
        ).tolist() == [0, 0]

    assert measure_peak_memory_mb(verify_overlap) < 250
