"""Text quality classifier: an additive model over language-agnostic surface features."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.additive import AdditiveModel, CyclicBoosting
from halfstar.llm.batches import struct_udf
from halfstar.llm.characters import (
    KeyCounter,
    WordScanner,
    map_code_points,
    iter_code_point_chunks,
    hash64,
    visible,
)
from halfstar.llm.columns import expand_struct
from halfstar.llm.tables import sample_labelled_docs

TRAINING_ROWS = 20_000

_CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "pause",
    "exclamation",
    "symbol",
)


@dataclass(frozen=True)
class QualityModel:
    """Scores texts using lookup tables over ``text_features``."""

    tables: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = TRAINING_ROWS,
        boosting: CyclicBoosting = CyclicBoosting(),
    ) -> "QualityModel":
        """Fit the binary column ``label`` on at most ``max_rows`` ids from ``sample_labelled_docs``.

        Features are computed from the full texts on the executors, so no text is collected to the
        driver. If there are no labelled rows, every score is 0.5.
        """
        features_udf = struct_udf(
            lambda texts: {"row": list(_build_feature_matrix(texts))},
            "row array<double>",
        )
        sample_df = expand_struct(
            sample_labelled_docs(docs, labels, label, max_rows), features_udf("text")
        )
        table = sample_df.select("doc_id", "label", "row").toArrow().sort_by("doc_id")
        features = table["row"].combine_chunks().flatten().to_numpy()
        features = features.reshape(table.num_rows, len(feature_names()))
        return cls(boosting.fit(features, table["label"].to_numpy()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column: the probability of label 1, based only on the full ``text``.

        Returns one row per input row without a shuffle, so empty input gives empty output.
        Identical texts get identical scores, null text is treated as empty, and an existing
        ``score`` column is replaced.
        """
        predict_proba = self.tables.probabilities
        score_udf = struct_udf(
            lambda texts: {"score": predict_proba(_build_feature_matrix(texts))},
            "score double",
        )
        return expand_struct(docs, score_udf("text"))


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the named features of each text. All values are finite, even for empty texts."""
    n_texts = len(texts)
    class_counts, word_stats = np.zeros((n_texts, len(_CHAR_CLASSES))), np.zeros(
        (6, n_texts)
    )
    word_scanner = WordScanner(visible)
    line_scanner = WordScanner(_encode_line_char)
    word_counter = KeyCounter()
    line_counter = KeyCounter()
    word_keys = np.zeros(1, np.uint64)
    for chunk in iter_code_point_chunks(texts):
        flat_idx = chunk.text_of * len(_CHAR_CLASSES) + map_code_points(
            chunk.points, _classify_char
        )
        class_counts += np.bincount(flat_idx, minlength=class_counts.size).reshape(
            class_counts.shape
        )
        words, lines = word_scanner.feed(chunk), line_scanner.feed(chunk)
        word_counter.add(words.text_of, words.hashes)
        line_counter.add(lines.text_of, lines.hashes)
        word_keys = np.append(word_keys[-1:], words.hashes ^ hash64(~words.text_of))
        lengths = words.lengths
        repeats_previous = word_keys[1:] == word_keys[:-1]
        stat_weights = (
            None,
            lengths,
            lengths == 1,
            np.isin(lengths, (2, 3)),
            lengths > 20,
            repeats_previous,
        )
        word_stats += [
            np.bincount(words.text_of, weights, n_texts) for weights in stat_weights
        ]

    n_chars = class_counts.sum(axis=1)
    n_words = word_stats[0]
    safe_n_words = np.maximum(n_words, 1)
    mean_word_length, one_letter_share, short_share, long_share, repeat_share = (
        word_stats[1:] / safe_n_words
    )
    n_distinct_words, _, sum_squared_counts = _compute_count_moments(
        word_counter, n_texts
    )
    n_distinct_lines, n_lines, _ = _compute_count_moments(line_counter, n_texts)
    return {
        "log_words": np.log1p(n_words),
        **{
            f"{name}_share": counts / n_chars
            for name, counts in zip(_CHAR_CLASSES, class_counts.T)
        },
        "word_length": mean_word_length,
        "one_letter_word_share": one_letter_share,
        "short_word_share": short_share,
        "long_word_share": long_share,
        "distinct_word_share": n_distinct_words / safe_n_words,
        "word_concentration": (sum_squared_counts - n_words) / safe_n_words**2,
        "stutter_share": repeat_share,
        "log_words_per_line": np.log1p(n_words / np.maximum(n_lines, 1)),
        "repeated_line_share": (n_lines - n_distinct_lines) / np.maximum(n_lines, 1),
    }


def feature_names() -> list[str]:
    """Return the feature names in the order the model's terms index them."""
    return list(text_features(pa.array([""])))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def _compute_count_moments(counter: KeyCounter, n_texts: int) -> np.ndarray:
    """Return each text's number of distinct keys, total count and sum of squared counts."""
    moments = np.zeros((3, n_texts))
    for text_idx, _, counts in counter.parts():
        moments += [np.bincount(text_idx, counts**power, n_texts) for power in range(3)]
    return moments


def _encode_line_char(character: str) -> int:
    return 0 if character == "\n" else ord(character) + 1


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    class_matches = (
        category[0] in "LM" and not character.isupper(),
        category[0] == "L",
        category[0] == "N",
        character.isspace(),
        character in ".。।",
        character in ",;:'\"，、" or category in ("Pd", "Pi", "Pf"),
        character in "!?¡¿！？",
        True,
    )
    return class_matches.index(True)
