"""Quality rules that compare documents with per-language references, using only the DataFrame API.

Each reference is two histograms computed from the corpus: character class frequencies and common
word frequencies. Symbol noise and all-caps text shift the first; menus, keyword lists and repeated
words shift the second. Documents are scored within their partitions, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import (
    array,
    bigint_array,
    double,
    double_array,
    aliased_columns,
)
from halfstar.llm.columns import let, restore_columns, alias_by_position, expand_struct
from halfstar.llm.copies import add_dedup_keys, deduplicate_texts, find_duplicate_texts
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import checkpoint

# Lowercase or caseless letters, whitespace, uppercase letters, digits and prose punctuation. All
# other characters form a final class. Most frequent first, as each is stripped before the next.
_CHAR_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\x20\x09-\x0D]+",
    r"\p{L}+",
    r"\p{N}+",
    r"[\p{P}&&[^#*%&@/\\_]]+",
)
_WORDS = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"

# Each text emits one share per character class (kind = class index), then its words as a last kind.
_WORD_KIND = len(_CHAR_CLASSES) + 1
_IS_WORD = f"kind = {_WORD_KIND} AND lang IS NOT NULL"

# Longer words are first counted by hash bin. This is an optimisation and does not affect results.
_SHORT_WORD_LENGTH = 4
_WORD_BINS = 4096

# Up to this many repeated n-grams are looked up individually; above it, all n-grams are sorted.
_SMALL_REPEAT_LIMIT = 64

_WINDOW = 5
_WINDOW_AT_START = ", ".join(f"words[start + {offset}]" for offset in range(_WINDOW))
_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class References:
    """Reference distributions per ``lang``: ``class_shares``, ``common_words``, ``word_shares``."""

    by_language: Lookup
    overall_class_shares: list[float]

    @classmethod
    def of(
        cls, docs: DataFrame, min_word_share: float = 0.005, min_documents: int = 10
    ) -> "References":
        """Compute references for the languages with at least ``min_documents`` distinct texts.

        A class's share is its median across documents, which is robust to outliers. A common word
        is alphabetic and makes up at least ``min_word_share`` of the language's words, so there are
        at most ``1 / min_word_share`` per language. The last word share covers all other words.

        Texts are deduplicated per language, so duplicates cannot skew a reference.
        """
        keyed_df = add_dedup_keys(docs.where("text <> ''"), lang="lang", text="text")
        features_df = _extract_reference_features(
            deduplicate_texts(keyed_df, find_duplicate_texts(keyed_df))
        )
        by_value = features_df.groupBy(
            "lang", "kind", "bin", *aliased_columns(value="IF(bin < 0, value, '')")
        )
        counts_df = checkpoint(by_value.count())

        median = "percentile(int(value), 0.5, count)"
        class_shares_df = checkpoint(
            counts_df.where(f"kind < {_WORD_KIND}")
            .groupingSets([["kind", "lang"], ["kind"]], "kind", "lang")
            .agg(
                *aliased_columns(
                    overall="grouping(lang) = 1", n="sum(count)", median=median
                )
            )
            .where(f"n >= {int(min_documents)}")
            .groupBy("lang", "overall")
            .agg(
                *aliased_columns(
                    medians="sort_array(collect_list(struct(kind, median))).median"
                )
            )
            .select(
                "lang",
                "overall",
                *aliased_columns(class_shares=_normalise_array("medians")),
            )
        )
        overall_row = class_shares_df.where("overall").first()

        common_words_df = (
            _find_common_words(
                features_df.where(_IS_WORD), counts_df.where(_IS_WORD), min_word_share
            )
            .groupBy("lang")
            .agg(
                *aliased_columns(
                    top="sort_array(collect_list(struct(share, word)), false)"
                )
            )
            .select(
                "lang",
                *aliased_columns(
                    common_words="array_join(top.word, ',')",
                    word_shares=f"array_append(top.share, greatest(1 - {_array_sum('top.share')}, 0))",
                ),
            )
        )
        languages_df = (
            class_shares_df.where("lang IS NOT NULL")
            .drop("overall")
            .join(common_words_df, "lang", "left")
        )
        return cls(
            Lookup.build(languages_df, "lang"),
            overall_row and overall_row.class_shares or [],
        )


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds on the Jensen-Shannon distance (0 to 1) between a document and its reference.

    A histogram of fewer than ``min_chars`` characters or ``min_words`` words is not scored. For
    larger ones, the threshold is widened to allow for sampling noise at that sample size.
    """

    max_class_distance: float = 0.16
    max_word_distance: float = 0.25
    min_chars: int = 50
    min_words: int = 30

    def apply(self, docs: DataFrame, references: References | None = None) -> DataFrame:
        """Add quality metrics and a ``kept`` flag to ``docs``, which need ``text`` and ``lang``.

        Words are split on ASCII whitespace. The added columns replace any of the same name:

        * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``);
        * ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
        * ``n_repeat_words``, the number of words covered by a 5-gram that occurs more than once;
        * ``base_failed``: fewer than ten words, or more than 20% of them repeated;
        * ``class_distance`` and ``word_distance``, null if not scored;
        * ``kept``: not ``base_failed``, and no distance above its threshold.

        Returns one row per input row, including duplicates, so empty input gives empty output. Null
        texts are treated as empty, long texts are not truncated, and thresholds are inclusive.
        ``references`` are computed from ``docs`` by default. If the language is null or has no
        reference, characters are compared with the whole corpus and words are not scored.
        """
        references = references or References.of(docs)
        df = docs.select(
            *alias_by_position(docs),
            "lang",
            *aliased_columns(text="coalesce(text, '')"),
        )
        df = _add_char_class_counts(attach(df, references.by_language))

        lines = r"filter(split(text, '\n'), line -> line RLIKE r'\S')"
        features = aliased_columns(
            windows=f"""IF(size(words) > {_WINDOW}, transform(sequence(0, size(words) - {_WINDOW}),
                start -> xxhash64({_WINDOW_AT_START})), array())""",
            ranks="array_remove(transform(words, word -> find_in_set(word, common_words)), 0)",
            n_dup_lines=let(
                "bigint(size(lines) - size(array_distinct(lines)))", lines=lines
            ),
        )
        df = expand_struct(
            df.select("*", *aliased_columns(words=_WORDS)), F.struct(*features)
        )

        class_shares = (
            f"coalesce(class_shares, {double_array(references.overall_class_shares)})"
        )
        word_counts = """array_append(
            transform(sequence(1, size(word_shares) - 1),
                      rank -> size(ranks) - size(array_remove(ranks, rank))),
            size(words) - size(ranks))"""
        metrics = aliased_columns(
            n_words="bigint(size(words))",
            n_repeat_words=_repeated_words_expr(),
            class_distance=f"""IF(n_chars >= {max(self.min_chars, 1)},
                {_js_distance("classes", "n_chars", class_shares)}, NULL)""",
            word_distance=f"""IF(size(words) >= {max(self.min_words, 1)},
                {_js_distance(word_counts, "size(words)", "word_shares")}, NULL)""",
        )
        df = df.select("*", *aliased_columns(firsts="array_distinct(windows)"))
        df = expand_struct(df, F.struct(*metrics))

        base_failed = f"(n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEATED_PERCENT} * n_words)"
        distance_violations = (
            _exceeds_limit("class_distance", self.max_class_distance, "size(classes)"),
            _exceeds_limit(
                "word_distance", self.max_word_distance, "size(word_shares)"
            ),
        )
        return restore_columns(
            df,
            docs,
            n_words="n_words",
            word_chars="n_chars - classes[1]",
            n_symbols="n_symbols",
            n_dup_lines="n_dup_lines",
            n_repeat_words="n_repeat_words",
            base_failed=base_failed,
            kept=f"NOT ({base_failed} OR {' OR '.join(distance_violations)})",
            class_distance="class_distance",
            word_distance="word_distance",
        )


def _extract_reference_features(docs: DataFrame) -> DataFrame:
    """Explode class shares and words into ``(lang, value, kind, bin)``, so one scan counts both.

    Shares are rounded to thousandths, so an exact median needs at most 1001 counters per class.
    """
    shares = array(
        f"string(int(classes[{k}] * 1000 / n_chars + 0.5))" for k in range(_WORD_KIND)
    )
    explode_expr = f"posexplode(concat({shares}, {_WORDS})) AS (place, value)"
    bin_expr = (
        f"IF(length(value) > {_SHORT_WORD_LENGTH}, hash(value) & {_WORD_BINS - 1}, -1)"
    )
    exploded_df = _add_char_class_counts(docs).selectExpr("lang", explode_expr)
    return exploded_df.select(
        "lang",
        "value",
        *aliased_columns(kind=f"least(place, {_WORD_KIND})", bin=bin_expr),
    )


def _find_common_words(
    words_df: DataFrame, counts_df: DataFrame, min_share: float
) -> DataFrame:
    """Return exact ``(lang, word, share)`` rows for common words without shuffling the vocabulary.

    Short words have low cardinality and are counted individually; the rest are counted by hash bin.
    A common word's bin is also common, so a second scan is needed only if such a bin exists.
    """
    totals = Lookup.build(
        counts_df.groupBy("lang").agg(*aliased_columns(total="sum(count)")), "lang"
    )
    is_common = f"count >= total * {double(min_share)}"
    common_df = attach(counts_df, totals).where(is_common)
    common_bins = Lookup.build(common_df.where("bin >= 0"), "lang", "bin").select(
        "total"
    )
    common_df = common_df.where("bin < 0").drop("kind", "bin")
    if common_bins.n_rows:
        by_word = attach(words_df, common_bins, how="inner").groupBy(
            "lang", "value", "total"
        )
        common_df = common_df.unionByName(by_word.count().where(is_common))
    alphabetic_df = common_df.where(r"value RLIKE r'^[\p{L}\p{M}]+\z'")
    return alphabetic_df.selectExpr("lang", "value AS word", "count / total AS share")


def _add_char_class_counts(df: DataFrame) -> DataFrame:
    """Add ``n_chars``, ``n_symbols`` and ``classes``, the number of characters in each class.

    Spaces and a-z are stripped first, in long single-byte runs, which leaves little text for the
    other patterns to scan.
    """
    remainders = {"rest_0": "regexp_replace(text, '[a-z ]+', '')"}
    counts = []
    for k, pattern in enumerate(_CHAR_CLASSES):
        remainders[f"rest_{k + 1}"] = f"regexp_replace(rest_{k}, r'{pattern}', '')"
        counts.append(f"length(rest_{k}) - length(rest_{k + 1})")
    n_stripped = "octet_length(text) - octet_length(rest_0)"
    other_chars = f"rest_{len(_CHAR_CLASSES)}"
    counts[0] += f" + {n_stripped} - n_spaces"
    counts[1] += " + n_spaces"
    metrics = f"""struct(
        bigint({n_stripped} + length(rest_0)) AS n_chars,
        bigint(length(regexp_replace({other_chars}, '[^#*$%&|<>]+', ''))) AS n_symbols,
        {array([*counts, f"bigint(length({other_chars}))"])} AS classes)"""
    n_spaces = "octet_length(text) - octet_length(replace(text, ' '))"
    return expand_struct(df, F.expr(let(metrics, n_spaces=n_spaces, **remainders)))


def _repeated_words_expr() -> str:
    """Build SQL to count words in repeated n-grams: find candidates by hash, then sort to verify."""
    all_starts = "sequence(0, size(windows) - 1)"
    # ``firsts`` preserves the order of ``windows``, so a mismatch between the two marks a repeat.
    repeated_hashes = f"""aggregate({all_starts}, {bigint_array([])}, (found, start) -> IF(
        windows[start] <=> get(firsts, start - size(found)),
        found, array_append(found, windows[start])))"""
    filtered_starts = let(
        f"filter({all_starts}, at -> array_contains(again, windows[at]))",
        again=repeated_hashes,
    )
    candidates = f"IF(size(windows) - size(firsts) <= {_SMALL_REPEAT_LIMIT}, {filtered_starts}, {all_starts})"
    ngram = f"concat_ws(' ', {_WINDOW_AT_START})"
    sorted_ngrams = f"""sort_array(transform({candidates}, start ->
        named_struct('hash', windows[start], 'run', {ngram}, 'start', start)))"""
    repeated_starts = """sort_array(filter(runs, (one, place) ->
        one.run IN (get(runs, place - 1).run, get(runs, place + 1).run)).start)"""
    covered_lengths = f"""transform(starts, (start, place) ->
        least({_WINDOW}, get(starts, place + 1) - start))"""
    exact_count = let(
        _array_sum(covered_lengths), runs=sorted_ngrams, starts=repeated_starts
    )
    return f"bigint(IF(size(firsts) = size(windows), 0, {exact_count}))"


def _js_distance(counts: str, total: str, shares: str) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance, which is null if ``shares`` is null."""
    terms = f"""zip_with(transform({counts}, n -> n / {total}), {shares}, (p, q) ->
        IF(p = 0, 0, p * log2(2 * p / (p + q))) + IF(q = 0, 0, q * log2(2 * q / (p + q))))"""
    return f"sqrt(abs({_array_sum(terms)}) / 2)"


def _exceeds_limit(distance: str, limit: float, n_bins: str) -> str:
    """Build a SQL predicate for ``distance`` exceeding ``limit``, allowing for sampling noise.

    The allowance is twice the expected squared distance of n samples, 0.18 (bins - 1) / n.
    Characters come in runs of the same class, so n is the word count for both histograms.
    """
    squared_threshold = (
        f"{double(limit**2)} + 0.36D * ({n_bins} - 1) / greatest(n_words, 1)"
    )
    return f"(pow({distance}, 2) > {squared_threshold}) IS TRUE"


def _normalise_array(values: str) -> str:
    return f"IF({_array_sum(values)} > 0, transform({values}, value -> value / {_array_sum(values)}), NULL)"


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"
