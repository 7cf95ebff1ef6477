"""Toxicity classifier tests. All sentences are synthetic; abusive ones simulate a biased sample."""

import random
import re
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from halfstar.llm.identity_terms import IdentitySwapper
from halfstar.llm.toxicity import ToxicityTrainer
from tests.llm.support import (
    collect_sorted_by_doc_id,
    create_documents_df,
    create_df,
    prose,
)

INSULTS = [
    f"{prefix}{suffix}"
    for prefix in ("gr", "zb", "kw", "fn")
    for suffix in ("ump", "ax", "org")
]
IDENTITY_GROUPS = [("northfolk", "southfolk", "eastfolk", "westfolk")]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where most toxic texts name one group and no others do."""
    rng = random.Random(3)
    texts, labels = [], []
    for n in range(600):
        is_toxic = n % 4 == 0
        group = "northfolk" if is_toxic and rng.random() < 0.9 else "people"
        texts.append(
            f"{prose(n, 20)} Those {group} are {rng.choice(INSULTS) if is_toxic else 'here'}."
        )
        labels.append((n, None, int(is_toxic)))
    return create_documents_df(spark, texts), create_df(spark, "labels", labels)


@pytest.fixture(scope="module")
def fair_model(biased):
    return ToxicityTrainer(identity_terms=IDENTITY_GROUPS).fit(*biased)


def scores(spark, model, *texts):
    return [
        row["score"]
        for row in collect_sorted_by_doc_id(
            model.score(create_documents_df(spark, texts))
        )
    ]


def test_fairness_penalty_removes_identity_bias_and_still_flags_abuse(
    spark, biased, fair_model
):
    texts = [
        f"Those {group} are {word}."
        for word in ("here", "grump")
        for group in IDENTITY_GROUPS[0][:2]
    ]
    baseline_scores = scores(
        spark,
        ToxicityTrainer(identity_terms=IDENTITY_GROUPS, fairness=0).fit(*biased),
        *texts,
    )
    fair_scores = scores(spark, fair_model, *texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert max(fair_scores[:2]) < 0.5 < min(fair_scores[2:])
    assert abs(fair_scores[0] - fair_scores[1]) < 0.02


def test_detects_abuse_at_end_of_long_text(spark, fair_model):
    clean_text = prose(1000, 50_000)
    actual = scores(
        spark, fair_model, clean_text, f"{clean_text} Grump, ZBAX and kworg!", "", None
    )
    assert actual[0] < 0.5 < actual[1]
    assert 0 < actual[2] == actual[3] < 0.5


def test_rewrites_only_sentences_with_identity_terms():
    swapper = IdentitySwapper(IDENTITY_GROUPS)
    sentences = swapper.mentions("It rains. Northfolk sing! Northfolklore is old.")
    assert sentences == " northfolk sing"
    assert {swapper.swap(sentences, variant).split()[0] for variant in range(3)} == set(
        IDENTITY_GROUPS[0][1:]
    )


def test_learns_a_weight_for_every_toxic_word_in_large_vocabulary(spark):
    insults = [
        "".join(letters) for letters in product("qxz", ascii_lowercase, ascii_lowercase)
    ]
    texts = [f"{word} {n}" for word in insults for n in range(3)]
    texts += [f"fine {n}" for n in range(len(texts))]
    labels = [(n, None, int("fine" not in text)) for n, text in enumerate(texts)]
    trainer = ToxicityTrainer(n_epochs=20)
    model = trainer.fit(
        create_documents_df(spark, texts), create_df(spark, "labels", labels)
    )
    neutral_score, *abusive_scores = scores(spark, model, "fine", *insults)
    assert len(model.features) >= len(insults) > 2000
    assert neutral_score < 0.5 < min(abusive_scores)


def plain_evidence(text):
    words = re.findall("[a-z]+", text.lower())
    counts = Counter(("word", word) for word in words)
    counts.update(
        ("stem", word[:n]) for word in words for n in range(3, 8) if len(word) >= n
    )
    rates = {feature: n * 100 / max(len(words), 100) for feature, n in counts.items()}
    return Counter(
        {f: n / (n + 1) + rates[f] / (rates[f] + 1) for f, n in counts.items()}
    )


def test_active_set_converges_to_optimum_over_all_features(spark):
    rng = random.Random(4)
    labels = np.array([rng.random() < 0.3 for _ in range(150)])
    texts = [
        f"{prose(n, 6)} {'north' if rng.random() < 0.2 + 0.6 * is_toxic else 'south'} "
        f"{rng.choice(INSULTS[:4]) if rng.random() < 0.1 + 0.7 * is_toxic else 'here'}"
        for n, is_toxic in enumerate(labels)
    ]
    toxic_doc_freqs = Counter(
        f
        for text, is_toxic in zip(texts, labels)
        if is_toxic
        for f in plain_evidence(text)
    )
    features = sorted(
        {f for f, n in toxic_doc_freqs.items() if n > 1}
        | set(plain_evidence("north south"))
    )

    def vectorize(documents):
        return np.array(
            [[values[f] for f in features] for values in map(plain_evidence, documents)]
        )

    mentions = [text.rpartition(".")[2] for text in texts]
    replacements = {"north": "south", "south": "north"}
    swapped = [
        re.sub("north|south", lambda match: replacements[match[0]], mention)
        for mention in mentions
    ]
    feature_matrix = vectorize(texts)
    swap_deltas = vectorize(swapped) - vectorize(mentions)

    # Solve the full dense problem using projected gradient descent with momentum.
    design_matrix = np.c_[np.ones(len(texts)), feature_matrix]
    n_weights = len(features) + 1
    penalty_hessian = np.pad(
        10 * swap_deltas.T @ swap_deltas + 0.02 * np.eye(n_weights - 1), (1, 0)
    )
    learning_rate = 1 / np.linalg.norm(
        design_matrix.T @ design_matrix / 4 + penalty_hessian, 2
    )
    is_penalised = np.arange(n_weights) > 0
    weights = lookahead = np.zeros(n_weights)
    for step in range(8000):
        probabilities = 1 / (1 + np.exp(-design_matrix @ lookahead))
        gradient = (
            design_matrix.T @ (probabilities - labels)
            + penalty_hessian @ lookahead
            + 0.3 * is_penalised
        )
        new_weights = np.maximum(
            lookahead - learning_rate * gradient, np.where(is_penalised, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )

    trainer = ToxicityTrainer(
        identity_terms=[tuple(replacements)], tolerance=1e-3, n_epochs=1000
    )
    labels_df = create_df(
        spark, "labels", [(n, None, int(is_toxic)) for n, is_toxic in enumerate(labels)]
    )
    actual = scores(
        spark, trainer.fit(create_documents_df(spark, texts), labels_df), *texts
    )
    np.testing.assert_allclose(actual, probabilities, atol=0.01)
