"""Pairwise distances between the sources of a corpus, and each source's overrepresented terms.

Texts are first deduplicated within each language, keeping a copy count per source. Each distinct
text is tokenised once, and its document frequencies and term counts are weighted by those copy
counts. Sources are then compared by the triangular discrimination of their smoothed term shares
(relative frequencies). Shares are fixed-point integers scaled by 1e9, so results are exact and
reproducible on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.sql import aliased_columns
from halfstar.llm.batches import slice_by_sizes, slice_array
from halfstar.llm.byte_words import WordSplitter
from halfstar.llm.copies import add_dedup_keys, deduplicate_texts, find_duplicate_texts
from halfstar.llm.source_pairs import compute_pairwise_distances
from halfstar.operators.cooccurrence import expand_ranges
from halfstar.operators.lookup import Lookup, attach
from halfstar.operators.ordering import top_k_per_group
from halfstar.sources.scratch import stage

SCALE = 1_000_000_000

_TERM_SPLITTER = WordSplitter("[A-Za-z]")
_TERM_COUNTS_SCHEMA = "lang string, source string, term string, n bigint, n_docs bigint"
_COUNT_SLICE_BYTES = 8 * 1024 * 1024
_CELLS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class SourceProfiles:
    """Term shares for each ``(lang, source)`` group.

    ``shares`` is backed by staged data and has a ``(lang, source, term, share, lang_share)`` row for
    each vocabulary term that occurs in a group. ``groups`` has one row per group, with the number of
    such terms (``n_held``), the language's vocabulary size (``n_terms``), and the default share for
    terms that do not occur in the group (``absent_share``).
    """

    shares: DataFrame
    groups: Lookup


@dataclass(frozen=True)
class SourceAudit:
    """Compares the sources in a DataFrame with ``text``, ``lang`` and ``source`` columns.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the V terms that appear in at least ``min_documents`` of its rows. Given N total
    occurrences of those terms, a term with count c has the share
    ``1 + floor(SCALE * (c + smoothing) / (N + smoothing * V))``. The distance between two shares
    p and q is ``floor((p - q)^2 / (p + q))``.

    Nulls in the three columns are treated as empty strings. Duplicate rows are all counted, texts
    are never truncated, other columns are ignored, and empty input gives empty output.
    ``block_size`` is the number of sources processed together in one task; it does not affect results.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    block_size: int = 256

    def __post_init__(self) -> None:
        if self.smoothing < 1 or self.block_size < 1:
            raise ValueError("The smoothing and the block size must be 1 or more")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``(lang, source, part, item, value, rank)``, ranked by descending value, then item.

        Rows with part 'pair' give the distance to every other source of the language, summed over
        the vocabulary. Rows with part 'term' give the ``top_terms`` terms that occur in the group
        with a higher share than in the language overall. A group with no terms still gets pair rows.
        """
        profiles = self.profiles(docs)
        pair_rank_expr = (
            "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)"
        )
        pairs_df = compute_pairwise_distances(
            profiles.shares, profiles.groups, self.block_size
        )
        distance_expr = (
            "(share - lang_share) * (share - lang_share) DIV (share + lang_share)"
        )
        overrepresented_df = profiles.shares.where("share > lang_share").select(
            "lang", "source", *aliased_columns(item="term", value=distance_expr)
        )
        top_terms_df = top_k_per_group(
            overrepresented_df, "lang, source", ("-value", "item"), self.top_terms
        )

        def select_part(df: DataFrame, part_name: str, rank_expr: str) -> DataFrame:
            columns = aliased_columns(
                part=repr(part_name), item="item", value="value", rank=rank_expr
            )
            return df.select("lang", "source", *columns)

        return select_part(pairs_df, "pair", pair_rank_expr).union(
            select_part(top_terms_df, "term", "place")
        )

    def profiles(self, docs: DataFrame) -> SourceProfiles:
        """Compute the term shares that ``report`` compares."""
        coalesce_exprs = {
            name: f"coalesce({name}, '')" for name in ("lang", "source", "text")
        }
        keyed_docs = add_dedup_keys(docs, **coalesce_exprs)
        keys_df = stage(keyed_docs.drop("text"))
        # Each window partition has at most one row per source, so frequent terms cause no skew.
        term_window = "OVER (PARTITION BY term, lang)"
        term_counts_df = stage(
            self._collapsed(keyed_docs, keys_df)
            .mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
            .groupBy("lang", "source", "term")
            .agg(*aliased_columns(n="sum(n)", n_docs="sum(n_docs)"))
            .select(
                "*",
                *aliased_columns(
                    lang_n=f"sum(n) {term_window}",
                    lang_docs=f"sum(n_docs) {term_window}",
                ),
                *aliased_columns(is_first=f"source = min(source) {term_window}"),
            )
            .where(f"lang_docs >= {int(self.min_documents)}")
            .drop("n_docs", "lang_docs")
        )

        placeholders_df = keys_df.selectExpr(
            "lang", "source", "CAST(NULL AS BIGINT) AS n"
        )
        group_totals = (
            term_counts_df.select("lang", "source", "n")
            .union(placeholders_df)
            .groupBy("lang", "source")
        )
        group_totals = Lookup.build(
            group_totals.agg(
                *aliased_columns(total="coalesce(sum(n), 0)", n_held="count(n)")
            )
        )
        lang_totals_df = term_counts_df.groupBy("lang").agg(
            *aliased_columns(n_terms="count_if(is_first)", lang_total="sum(n)")
        )
        groups = attach(group_totals.rows, Lookup.build(lang_totals_df, "lang")).fillna(
            0
        )
        groups = Lookup.build(
            groups.select(
                "*", *aliased_columns(absent_share=self._share("0", "total"))
            ),
            "lang",
            "source",
        )
        shares = attach(term_counts_df, groups, how="inner").select(
            "lang",
            "source",
            "term",
            *aliased_columns(
                share=self._share("n", "total"),
                lang_share=self._share("lang_n", "lang_total"),
            ),
        )
        return SourceProfiles(
            shares, groups.select("n_held", "n_terms", "absent_share")
        )

    def _collapsed(self, keyed_docs: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Deduplicate on ``(lang, text)``, adding parallel ``sources`` and ``copies`` arrays.

        A text gets multiple rows only if it appears in more than ``block_size`` sources, in which
        case it gets one row per block of sources.
        """
        duplicates = Lookup.build(find_duplicate_texts(keys_df), "digest")
        copy_counts_df = keys_df.groupBy("digest", "source").agg(
            *aliased_columns(copies="count(*)")
        )
        copy_counts_df = stage(
            attach(copy_counts_df, duplicates.select(), how="left_semi")
        )
        list_counts_df = copy_counts_df.groupBy("digest").agg(
            *aliased_columns(n_lists=f"ceil(count(*) / {self.block_size})")
        )
        source_lists_df = (
            attach(copy_counts_df, Lookup.build(list_counts_df, "digest"))
            .groupBy("digest", *aliased_columns(list_no="pmod(hash(source), n_lists)"))
            .agg(
                *aliased_columns(
                    held="sort_array(collect_list(struct(source, copies)))"
                )
            )
            .select(
                "digest", *aliased_columns(sources="held.source", copies="held.copies")
            )
        )
        return deduplicate_texts(
            keyed_docs, attach(source_lists_df, duplicates)
        ).select(
            "lang",
            "text",
            *aliased_columns(sources="coalesce(sources, array(source))"),
            *aliased_columns(copies="coalesce(copies, array(1L))"),
        )

    def _share(self, count_expr: str, total_expr: str) -> str:
        """Build the SQL expression for a smoothed share.

        Uses DECIMAL because the product overflows 64 bits once a term has ten billion occurrences.
        """
        numerator = (
            f"CAST({count_expr} + {int(self.smoothing)} AS DECIMAL(20, 0)) * {SCALE}"
        )
        return f"1 + ({numerator}) DIV greatest({total_expr} + {int(self.smoothing)} * n_terms, 1)"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_array(batch["text"], _COUNT_SLICE_BYTES):
            yield from _count_weighted_terms(batch[row_slice])


def _count_weighted_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count each text's terms once, then aggregate by source, weighted by the text's copy count."""
    words = _TERM_SPLITTER.split(batch["text"])
    terms = words.values.dictionary_encode()
    packed_keys = (
        words.value_parent_indices().to_numpy() << 32 | terms.indices.to_numpy()
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    text_offsets = np.searchsorted(unique_keys, np.arange(len(batch) + 1) << 32)

    text_idx = np.repeat(
        np.arange(len(batch)), batch["sources"].value_lengths().to_numpy()
    )
    langs = batch["lang"].take(text_idx).dictionary_encode()
    sources = batch["sources"].flatten().dictionary_encode()
    copies = batch["copies"].flatten().to_numpy()
    for chunk in slice_by_sizes(np.diff(text_offsets)[text_idx], _CELLS_PER_BATCH):
        text_source_idx, key_idx = expand_ranges(
            text_offsets[text_idx[chunk]], text_offsets[text_idx[chunk] + 1]
        )
        text_source_idx += chunk.start
        weighted_counts = {
            "lang": langs.indices.take(text_source_idx),
            "source": sources.indices.take(text_source_idx),
            "term": unique_keys[key_idx].astype(np.int32),
            "n": counts[key_idx] * copies[text_source_idx],
            "n_docs": copies[text_source_idx],
        }
        grouped = pa.table(weighted_counts).group_by(
            ["lang", "source", "term"], use_threads=False
        )
        for sums in grouped.aggregate([("n", "sum"), ("n_docs", "sum")]).to_batches():
            encoded_cols = zip(("lang", "source", "term"), (langs, sources, terms))
            decoded_cols = [
                encoded.dictionary.take(sums[name]) for name, encoded in encoded_cols
            ]
            yield pa.record_batch(
                [*decoded_cols, sums["n_sum"], sums["n_docs_sum"]],
                list(weighted_counts),
            )
