"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression over words and word stems. Identity terms are frequent in abusive
text, so a baseline model learns to flag every mention of them. To counter this, each labelled
sentence with an identity term is also rewritten for other groups, and the squared change in its
log-odds is added to the loss. This shifts weight from the identity terms to the abusive language.

An L1 penalty selects features from all words and stems. The weights are fitted on an active set,
then Spark computes the gradient of every inactive feature. Features that would reduce the loss are
added to the set, and the process repeats until none remain.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import double, aliased_columns
from halfstar.llm.additive import logistic
from halfstar.llm.batches import slice_array, struct_udf
from halfstar.llm.characters import (
    KeyCounter,
    WordScanner,
    letter,
    iter_code_point_chunks,
)
from halfstar.llm.columns import expand_struct
from halfstar.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from halfstar.llm.tables import sample_labelled_docs
from halfstar.sources.scratch import checkpoint

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SPARSE_MATRIX_TYPE = "array<struct<row: int, column: int, value: float>>"
_COUNT_SLICE_BYTES = 4 * 1024 * 1024

# Maximum number of features added by the first gradient check. The limit doubles on each check.
_INITIAL_ACTIVE_FEATURES = 1024

# Zero weights tend to stay zero, so they are only updated once every this many epochs.
_EPOCHS_PER_SWEEP = 10


class _SparseEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of the words and stems that predict toxicity, and their weights."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` to ``docs``: the probability of label 1, based only on the full ``text``.

        Returns one row per input row and replaces any existing ``score`` column. Identical texts
        get identical scores. A null or empty text scores the same as one with no matching features,
        and empty input gives empty output. Requires no shuffle.
        """
        return expand_struct(docs, struct_udf(self._score, "score double")("text"))

    def _score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        rows, columns, values = _build_feature_matrix(texts, self.features)
        weighted_sums = np.bincount(rows, values * self.weights[columns], len(texts))
        return {"score": logistic(self.intercept + weighted_sums)}


@dataclass
class _ActiveSet:
    """Optimiser state: the active features, their values and their counterfactual deltas."""

    labels: np.ndarray
    log_odds: np.ndarray
    gaps: np.ndarray
    intercept: float
    features: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    evidence: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    changes: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a ``ToxicityModel`` with the given hyperparameters.

    Uses at most ``max_rows`` labelled texts, without truncation. Any word or stem that occurs in
    more than one toxic text is a candidate feature, and only the active set's columns are collected
    to the driver. ``fairness`` weights the counterfactual penalty against the label loss, using
    ``n_swaps`` counterfactuals per text; 0 disables the penalty. Weights are non-negative, so
    padding abuse with friendly words cannot cancel it out. Each active set is optimised until its
    gradients fall below ``tolerance``, for at most ``n_epochs``.
    """

    max_rows: int = 20_000
    fairness: float = 10.0
    n_swaps: int = 4
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    l1: float = 0.3
    l2: float = 0.02
    tolerance: float = 0.02
    n_epochs: int = 100

    def fit(
        self, docs: DataFrame, labels: DataFrame, label: str = "toxic"
    ) -> ToxicityModel:
        """Fit the binary column ``label`` on a deduplicated sample from ``sample_labelled_docs``.

        If there are no labelled rows, every score equals the prior of 0.1.
        """
        sample = checkpoint(sample_labelled_docs(docs, labels, label, self.max_rows))
        label_table = sample.select("doc_id", "label").toArrow().sort_by("doc_id")
        y_true = label_table["label"].to_numpy()
        prior = float(np.log((y_true.sum() + 0.1) / ((1 - y_true).sum() + 0.9)))
        logit_gaps = np.zeros(len(y_true) * self.n_swaps)
        active = _ActiveSet(y_true, np.full(len(y_true), prior), logit_gaps, prior)

        def select_candidates(limit: int) -> np.ndarray:
            residuals = pd.Series(
                y_true - logistic(active.log_odds), label_table["doc_id"].to_pylist()
            )
            return self._promising(
                sample, residuals, np.array(active.features, np.int64), limit
            )

        # Swaps only affect identity-term features, so all other gradients depend on the labels alone.
        terms = pa.array(IdentitySwapper(self.identity_terms).terms, pa.string())
        limit = _INITIAL_ACTIVE_FEATURES
        candidates = np.concatenate(
            [
                select_candidates(limit),
                *(part.columns for part in _extract_features(terms)),
            ]
        )
        while len(candidates):
            self._admit(active, sample, pd.unique(candidates))
            self._descend(active)
            limit *= 2
            candidates = select_candidates(limit)
        features = np.array(active.features, np.int64)
        weights = np.array(active.weights)
        return ToxicityModel(
            active.intercept, features[weights > 0], weights[weights > 0]
        )

    def _promising(
        self,
        sample: DataFrame,
        residuals: pd.Series,
        active_features: np.ndarray,
        limit: int,
    ) -> np.ndarray:
        """Return up to ``limit`` features to activate, or none if no gradient exceeds the L1 penalty.

        Features close to the threshold are included with those above it, to save later checks.
        """

        def compute_partial_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[rows]
                    for rows in slice_array(batch["text"], _COUNT_SLICE_BYTES)
                ):
                    yield from _compute_inactive_gradients(
                        chunk,
                        residuals.loc[chunk["doc_id"].to_pylist()].values,
                        active_features,
                    )

        threshold = self.l1 + self.tolerance
        top_features = (
            sample.mapInArrow(
                compute_partial_gradients,
                "feature bigint, pull double, scale double, toxic double",
            )
            .groupBy("feature")
            .agg(
                *aliased_columns(
                    **{
                        name: f"round(sum({name}), 6)"
                        for name in ("pull", "scale", "toxic")
                    }
                )
            )
            .where(f"toxic > 1 AND pull > {double(self.l1 / 2)}")
            .orderBy(
                F.expr(f"(pull - {double(threshold)}) / sqrt(scale)").desc(), "feature"
            )
            .limit(limit)
            .toArrow()
        )
        is_optimal = (top_features["pull"].to_numpy() <= threshold).all()
        return top_features["feature"].to_numpy()[: 0 if is_optimal else limit]

    def _admit(
        self, active: _ActiveSet, sample: DataFrame, features: np.ndarray
    ) -> None:
        """Compute the columns for ``features`` on the executors and activate them with weight 0."""
        swapper = IdentitySwapper(() if active.features else self.identity_terms)

        def build_sparse_rows(texts: pa.Array) -> dict[str, pa.Array]:
            deltas = self._changes(texts, swapper, features)
            return {
                "evidence": _sparse_to_lists(
                    len(texts), 1, _build_feature_matrix(texts, features)
                ),
                "changes": _sparse_to_lists(len(texts), self.n_swaps, deltas),
            }

        matrices_udf = struct_udf(
            build_sparse_rows,
            f"evidence {_SPARSE_MATRIX_TYPE}, changes {_SPARSE_MATRIX_TYPE}",
        )
        table = (
            expand_struct(sample, matrices_udf("text"))
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
        active.features += features.tolist()
        active.weights += [0.0] * len(features)
        active.evidence += _lists_to_columns(table["evidence"], 1, len(features))
        active.changes += _lists_to_columns(
            table["changes"], self.n_swaps, len(features)
        )

    def _changes(
        self, texts: pa.Array, swapper: IdentitySwapper, features: np.ndarray
    ) -> _SparseEntries:
        """Return the feature deltas for sentences with identity terms, one row per text and swap."""
        sentences = [swapper.mentions(text or "") for text in texts.to_pylist()]
        original = _build_feature_matrix(pa.array(sentences), features)
        signed_entries = []
        if not any(sentences):
            return original
        for swap_idx in range(self.n_swaps):
            swapped = [
                swapper.swap(sentence, crc32(sentence.encode()) + swap_idx)
                for sentence in sentences
            ]
            for sign, matrix in (
                (1, _build_feature_matrix(pa.array(swapped), features)),
                (-1, original),
            ):
                rows = matrix.rows * self.n_swaps + swap_idx
                signed_entries.append(
                    (rows * len(features) + matrix.columns, sign * matrix.values)
                )
        flat_indices, values = map(np.concatenate, zip(*signed_entries))
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        deltas = np.bincount(inverse, values).astype(np.float32)
        return _SparseEntries(
            *np.divmod(unique_indices[deltas != 0], len(features)), deltas[deltas != 0]
        )

    def _descend(self, active: _ActiveSet) -> None:
        """Minimise the penalised loss by coordinate descent with damped Newton steps."""
        for epoch in range(self.n_epochs):
            is_full_sweep = epoch % _EPOCHS_PER_SWEEP == 0
            columns = [
                i
                for i, weight in enumerate(active.weights)
                if is_full_sweep or weight > 0
            ]
            max_gradient = max(
                (self._step(active, column) for column in columns), default=0
            )
            probs = logistic(active.log_odds)
            gradient = (probs - active.labels).sum()
            step = np.clip(-gradient / (probs @ (1 - probs) + 1), -1, 1)
            active.intercept += float(step)
            active.log_odds += step
            if is_full_sweep and max(max_gradient, abs(gradient)) < self.tolerance:
                return

    def _step(self, active: _ActiveSet, column: int) -> float:
        """Update one weight and return the magnitude of its projected gradient."""
        (rows, values), (pairs, deltas) = (
            active.evidence[column],
            active.changes[column],
        )
        weight = active.weights[column]
        pair_penalty = self.fairness / self.n_swaps
        probs = logistic(active.log_odds[rows])
        gradient = values @ (probs - active.labels[rows]) + self.l1 + self.l2 * weight
        curvature = values**2 @ (probs * (1 - probs)) + self.l2
        if len(pairs):
            gradient += pair_penalty * deltas @ active.gaps[pairs]
            curvature += pair_penalty * deltas @ deltas
        step = max(min(-gradient / curvature, 1), -1, -weight)
        if step == 0:
            return 0
        active.weights[column] += step
        active.log_odds[rows] += step * values
        active.gaps[pairs] += step * deltas
        return abs(gradient)


def _extract_features(
    texts: pa.Array, feature_index: pd.Index | None = None
) -> Iterator[_SparseEntries]:
    """Yield each text's feature values, limited to ``feature_index`` if given. Columns are hashes.

    Each value sums two saturating terms: one for the raw count, so that abuse in a long text is not
    diluted, and one for the count per hundred words, which separates frequent from incidental use.
    """
    scanner = WordScanner(letter, _STEM_LENGTHS)
    counter = KeyCounter()
    n_words = np.zeros(len(texts))
    for words in map(scanner.feed, iter_code_point_chunks(texts)):
        n_words += np.bincount(words.text_of, minlength=len(texts))
        exists = words.lengths >= np.array([0, *_STEM_LENGTHS])[:, None]
        hashes = np.vstack([~words.hashes, words.stems])[exists].view(np.int64)
        selected = (
            slice(None)
            if feature_index is None
            else feature_index.get_indexer(hashes) >= 0
        )
        counter.add(
            np.broadcast_to(words.text_of, exists.shape)[exists][selected],
            hashes[selected],
        )
    for rows, features, counts in counter.parts():
        rates = counts * 100 / np.maximum(n_words[rows], 100)
        values = counts / (counts + 1) + rates / (rates + 1)
        yield _SparseEntries(rows, features, values.astype(np.float32))


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> _SparseEntries:
    """Build a sparse matrix with one column per feature, sorted so that sums are deterministic."""
    feature_index = pd.Index(features)
    empty = _SparseEntries(np.zeros(0, np.int64), features[:0], np.zeros(0, np.float32))
    rows, hashes, values = map(
        np.concatenate, zip(empty, *_extract_features(texts, feature_index))
    )
    columns = feature_index.get_indexer(hashes)
    order = np.lexsort((columns, rows))
    return _SparseEntries(rows[order], columns[order], values[order])


def _compute_inactive_gradients(
    batch: pa.RecordBatch, residuals: np.ndarray, active_features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the negative loss gradient of each inactive feature over a batch of labelled texts."""
    labels = batch["label"].to_numpy()
    for rows, hashes, values in _extract_features(batch["text"]):
        feature_codes, features = pd.factorize(hashes)
        terms = {
            "pull": values * residuals[rows],
            "scale": values**2,
            "toxic": labels[rows],
        }
        sums = {
            name: np.bincount(feature_codes, term).astype(float)
            for name, term in terms.items()
        }
        is_inactive = ~pd.Index(features).isin(active_features)
        yield pa.record_batch({"feature": features, **sums}).filter(is_inactive)


def _sparse_to_lists(
    n_texts: int, rows_per_text: int, matrix: _SparseEntries
) -> pa.Array:
    """Convert a row-sorted sparse matrix to one list of entries per text."""
    rows, columns, values = matrix
    fields = [(rows % rows_per_text).astype(np.int32), columns.astype(np.int32), values]
    entries = pa.StructArray.from_arrays(fields, ["row", "column", "value"])
    offsets = np.searchsorted(rows, np.arange(n_texts + 1) * rows_per_text)
    return pa.ListArray.from_arrays(offsets, entries)


def _lists_to_columns(
    lists: pa.ChunkedArray, rows_per_text: int, n_columns: int
) -> list[tuple]:
    """Convert the output of ``_sparse_to_lists`` to a ``(rows, values)`` pair per column."""
    combined = lists.combine_chunks()
    rows, columns, values = (part.to_numpy() for part in combined.flatten().flatten())
    rows = rows + pc.list_parent_indices(combined).to_numpy() * rows_per_text
    order = np.argsort(columns, kind="stable")
    bounds = np.searchsorted(columns[order], np.arange(n_columns + 1))
    return [
        (rows[order[a:b]], values[order[a:b]].astype(float))
        for a, b in pairwise(bounds)
    ]
