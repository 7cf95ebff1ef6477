"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector. The vectors of three consecutive letters, each rotated by
its position, are bound into a trigram vector by multiplication. The profile of a text or language
is the bundle (weighted sum) of its trigram vectors, and the prediction is the language with the
highest cosine similarity. Trigrams are weighted by the square root of their count, so that repeated
words and heavily duplicated texts do not dominate a profile.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import slice_array, struct_udf
from halfstar.llm.characters import (
    KeyCounts,
    KeyCounter,
    letter,
    map_code_points,
    iter_code_point_chunks,
    hash64,
)
from halfstar.llm.columns import expand_struct

UNDETERMINED = "und"

# Unrelated profiles have a cosine similarity of 0 +/- 1 / sqrt(dimensions), which is 0.022.
DIMENSIONS = 2048
MIN_SCORE = 0.07

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_BATCH = 1024
_COUNT_SLICE_BYTES = 1024 * 1024
_MAX_LANGUAGES = 8192


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-length prototype per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageModel":
        """Train on all rows that have a ``lang`` and a ``text`` containing letters.

        Spark counts trigrams per language and sums their vectors as integers, so the model does
        not depend on partitioning. Duplicate texts are counted, but dampened by the square root
        weighting. Raises ``ValueError`` if there are more labels than the world has languages.
        """
        if dimensions <= 0 or dimensions % 64:
            raise ValueError(
                "The number of dimensions must be a positive multiple of 64"
            )
        counts_df = (
            docs.select("lang", "text")
            .dropna()
            .mapInArrow(_count_trigrams, "lang string, trigram bigint, n bigint")
            .groupBy("lang", "trigram")
            .agg(*aliased_columns(n="sum(n)"))
        )

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs = batch["lang"].dictionary_encode()
                arrays = (
                    column.to_numpy() for column in (langs.indices, *batch.columns[1:])
                )
                partial_sums = _sum_trigram_vectors(
                    *arrays, len(langs.dictionary), dimensions
                ).astype(np.int64)
                yield pa.record_batch(
                    [langs.dictionary, list(partial_sums)], ["lang", "part"]
                )

        profile_table = (
            counts_df.mapInArrow(
                compute_partial_sums, "lang string, part array<bigint>"
            )
            .selectExpr("lang", "posexplode(part) AS (dimension, value)")
            .groupBy("lang", "dimension")
            .agg(*aliased_columns(value="sum(value)"))
            .groupBy("lang")
            .agg(
                *aliased_columns(
                    bundle="sort_array(collect_list(struct(dimension, value))).value"
                )
            )
            .orderBy("lang")
            .limit(_MAX_LANGUAGES + 1)
            .toArrow()
        )
        if profile_table.num_rows > _MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has more than {_MAX_LANGUAGES} distinct values"
            )
        profiles = (
            profile_table["bundle"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        return cls(
            tuple(profile_table["lang"].to_pylist()),
            _l2_normalise(profiles.astype(float)),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its cosine similarity ``score``, based only on the full ``text``.

        Returns one row per input row, replacing existing columns of the same name. A text that is
        null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
        Negative similarities are clipped to 0, and ties go to the first language in sort order.
        Empty input gives empty output.
        """
        return expand_struct(docs, self._prediction())

    def keep_recognised(
        self,
        docs: DataFrame,
        wanted: Sequence[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score`` in a ``wanted`` language (default: any).

        Texts without letters are always dropped. An empty model keeps all other rows.
        """
        if not self.languages:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        prediction = self._prediction()
        allowed_langs = list(self.languages if wanted is None else wanted)
        return docs.where(
            prediction["lang_pred"].isin(allowed_langs)
            & (prediction["score"] >= min_score)
        )

    def _prediction(self) -> Column:
        return struct_udf(self._predict, "lang_pred string, score double")("text")

    def _predict(self, texts: pa.Array) -> dict[str, Sequence]:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        profiles = np.zeros((len(texts), self.prototypes.shape[1]))
        has_letter = np.zeros(len(texts), bool)
        for counts in _iter_trigram_counts(texts, np.arange(len(texts))):
            profiles += _sum_trigram_vectors(*counts, *profiles.shape)
            middle_code_points = (
                counts.keys >> _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
            )
            has_letter[
                counts.owners[map_code_points(middle_code_points, str.isalpha) > 0]
            ] = True
        similarities = (_l2_normalise(profiles) @ self.prototypes.T).round(12)
        predicted_langs = np.array(self.languages, object)[similarities.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predicted_langs, UNDETERMINED),
            "score": similarities.max(axis=1).clip(0, 1) * has_letter,
        }


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bipolar vector for each trigram, given as three code points packed into an integer.

    Letter vectors are hashes of the code point, so any script is supported without a lookup table.
    They are stored as bits, so binding is an XOR.
    """
    bound_vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for position in range(3):
        code_points = (
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        )
        letter_indices, letters = pd.factorize(code_points)
        letter_vectors = hash64(letters[:, None] << 32 | np.arange(dimensions // 64))
        bound_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_indices]
    bits = np.unpackbits(
        bound_vectors.astype("<u8", copy=False).view(np.uint8), axis=1
    ).view(np.int8)
    return (1 - 2 * bits).astype(np.float32)


def _iter_trigram_counts(texts: pa.Array, group_ids: np.ndarray) -> Iterator[KeyCounts]:
    """Count the trigrams centred on each letter, per group. Word boundaries are encoded as 0."""
    counter = KeyCounter()
    letters = np.zeros(2, np.int64)
    for chunk in iter_code_point_chunks(texts):
        letters = np.append(letters[-2:], map_code_points(chunk.points, letter))
        packed = (
            letters[:-2] << 2 * _CODE_POINT_BITS
            | letters[1:-1] << _CODE_POINT_BITS
            | letters[2:]
        )
        is_letter = letters[1:-1] != 0
        counter.add(group_ids[chunk.text_of[is_letter]], packed[is_letter])
    return counter.parts()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_array(batch["text"], _COUNT_SLICE_BYTES):
            langs = batch["lang"][row_slice].dictionary_encode()
            for trigram_counts in _iter_trigram_counts(
                batch["text"][row_slice], langs.indices.to_numpy()
            ):
                columns = [
                    langs.dictionary.take(trigram_counts.owners),
                    trigram_counts.keys,
                    trigram_counts.counts,
                ]
                yield pa.record_batch(columns, ["lang", "trigram", "n"])


def _sum_trigram_vectors(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Return the weighted sum of trigram vectors per group. Integer weights keep the sum exact."""
    trigram_indices, unique_trigrams = pd.factorize(trigrams)
    weights = np.rint(4 * np.sqrt(counts))
    exact_dtype = (
        np.float32
        if np.bincount(group_ids, weights).max(initial=0) < 2**24
        else np.float64
    )
    sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BATCH):
        vectors = trigram_vectors(
            unique_trigrams[start : start + _TRIGRAMS_PER_BATCH], dimensions
        )
        in_batch = (trigram_indices >= start) & (trigram_indices < start + len(vectors))
        weight_matrix = np.zeros((n_groups, len(vectors)), exact_dtype)
        weight_matrix[group_ids[in_batch], trigram_indices[in_batch] - start] = weights[
            in_batch
        ]
        sums += weight_matrix @ vectors
    return sums


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
