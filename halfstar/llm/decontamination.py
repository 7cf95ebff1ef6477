"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Both sides get the same normalisation: A-Z is lowercased, and a word is a run of ASCII letters,
digits and non-ASCII characters. The patterns are all word n-grams of the benchmark. Documents are
scanned once, without a shuffle, regardless of the size of the benchmark.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import struct_udf
from halfstar.llm.byte_words import WordSplitter
from halfstar.llm.columns import restore_columns, alias_by_position, expand_struct
from halfstar.llm.word_automaton import WordAutomaton
from halfstar.sources.scratch import checkpoint_with_metrics

WINDOW_WORDS = 10

# Bytes of benchmark text compiled per shard. The resulting automaton is about 20 times as large.
AUTOMATON_BYTES = 16 * 1024 * 1024

_WORD_SPLITTER = WordSplitter("[0-9A-Za-z]")
_SCAN_SLICE_BYTES = 4 * 1024 * 1024

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the spans of ``text`` that match an n-gram of a benchmark item.

    ``benchmark`` must have an ``item_id`` and the ``text_columns``, such as a question and an
    answer. N-grams are ``window`` words long. A shorter benchmark text is a single n-gram, and one
    without words is ignored. The added columns replace existing columns of the same name:

    * ``n_words``, and ``n_hit``, the number of words covered by any match;
    * ``item_ids``, the distinct ids of the matched items, sorted as strings;
    * ``word_spans`` and ``spans``, the matched passages as half-open ranges of words and of code
      points in the original text.

    Returns one row per input row, including duplicates. Null and empty texts have no words. An item
    with a null id still matches but is not listed. An empty benchmark matches nothing, and empty
    input gives empty output. Texts are never truncated.

    The driver compiles about ``automaton_bytes`` of benchmark text at a time. A larger benchmark
    is split into several automaton shards, which all run in the same scan and give the same result.
    """
    scanned_df = _scan_documents(
        docs, _compile(benchmark, text_columns, window, automaton_bytes), window
    )
    result_columns = scanned_df.schema["found"].dataType.names
    return restore_columns(
        scanned_df, docs, **{name: f"found.{name}" for name in result_columns}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    scanned_df = _scan_documents(
        docs, _compile(benchmark, text_columns, window, automaton_bytes), window
    )
    return restore_columns(scanned_df.where("found.n_hit = 0"), docs)


def _compile(
    benchmark: DataFrame, text_columns: Sequence[str], window: int, automaton_bytes: int
) -> list[str]:
    """Build and distribute the automaton one shard at a time, and return the shard names."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_columns)).alias("text")
    )
    texts_df, metrics = checkpoint_with_metrics(
        texts_df.distinct(), n_bytes="sum(octet_length(text))"
    )
    n_shards = math.ceil((metrics["n_bytes"] or 0) / automaton_bytes)
    shard_names = []
    for shard_id in range(n_shards):
        items = texts_df.where(
            f"pmod(xxhash64(item_id, text), {n_shards}) = {shard_id}"
        ).toArrow()
        item_ids, texts = (column.combine_chunks() for column in items.columns)
        words = _WORD_SPLITTER.split(texts)
        shard_names.append(
            WordAutomaton.build(words, item_ids, window).share(texts_df.sparkSession)
        )
    return shard_names


def _scan_documents(docs: DataFrame, shard_names: list[str], window: int) -> DataFrame:
    """Return ``docs`` aliased by position, with each row's matches in a ``found`` struct."""

    def scan(texts: pa.Array) -> dict[str, Sequence]:
        return _find_matches(
            [WordAutomaton.open(name) for name in shard_names], texts, window
        )

    matches = struct_udf(scan, _RESULT_SCHEMA, _SCAN_SLICE_BYTES)("text")
    return expand_struct(
        docs.select(*alias_by_position(docs), "text"), F.struct(matches.alias("found"))
    )


def _find_matches(
    shards: list[WordAutomaton], texts: pa.Array, window: int
) -> dict[str, Sequence]:
    words = _WORD_SPLITTER.split(texts)
    encoded_words = words.values.dictionary_encode()
    offsets = words.offsets.to_numpy()
    is_doc_start = np.zeros(len(encoded_words) + 1, bool)
    is_doc_start[offsets] = True

    max_match_lengths = np.zeros(len(encoded_words), np.int32)
    item_ids_by_doc: dict[int, set[str]] = {}
    for shard in shards:
        states = shard.scan(encoded_words, is_doc_start[:-1], window)
        match_lengths = shard.matched[states]
        np.maximum(max_match_lengths, match_lengths, out=max_match_lengths)
        for doc_index in np.unique(
            np.searchsorted(offsets, np.flatnonzero(match_lengths), "right") - 1
        ):
            matched_ids = shard.items_at(
                states[offsets[doc_index] : offsets[doc_index + 1]]
            )
            item_ids_by_doc.setdefault(int(doc_index), set()).update(matched_ids)

    results = {name: [[]] * len(texts) for name in ("item_ids", "word_spans", "spans")}
    results |= {"n_words": np.diff(offsets), "n_hit": np.zeros(len(texts), np.int64)}
    for doc_index, item_ids in item_ids_by_doc.items():
        starts, ends = _merge_match_spans(
            max_match_lengths[offsets[doc_index] : offsets[doc_index + 1]]
        )
        word_starts, word_ends = _WORD_SPLITTER.places(
            texts[doc_index].as_buffer().to_pybytes()
        )
        results["n_hit"][doc_index] = (ends - starts).sum()
        results["item_ids"][doc_index] = sorted(item_ids)
        results["word_spans"][doc_index] = list(zip(starts, ends))
        results["spans"][doc_index] = list(
            zip(word_starts[starts], word_ends[ends - 1])
        )
    return results


def _merge_match_spans(max_match_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of merged spans, given the longest match ending at each word."""
    positions = np.arange(len(max_match_lengths))
    earliest_start = np.minimum.accumulate((positions + 1 - max_match_lengths)[::-1])[
        ::-1
    ]
    boundaries = np.flatnonzero(
        np.diff(earliest_start <= positions, prepend=False, append=False)
    )
    return boundaries[::2], boundaries[1::2]
