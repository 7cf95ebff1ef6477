"""Queries that run the text operators on a data directory, with SQL equivalents where possible."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.llm.alignment import TokenAligner, score_links
from halfstar.llm.boilerplate import MAX_RATIO, MIN_PAGES, strip_boilerplate
from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.chat import ChatFormat, compute_conversation_digests, text_parts
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.divergence import DivergenceRules
from halfstar.llm.language import LanguageModel
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.near_duplicates import NearDeduplicator
from halfstar.llm.personal_data import find_personal_data
from halfstar.llm.personal_parsers import BASE_KINDS
from halfstar.llm.quality import QualityModel
from halfstar.llm.source_audit import SourceAudit
from halfstar.llm.tables import in_fold, read_documents, read_table
from halfstar.llm.toxicity import ToxicityTrainer


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY n ORDER BY at_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT n, item_id, is_item, unnest(words) AS word,
                 unnest(generate_series(1, len(words))) AS at_word FROM texts)),
windows AS (
    SELECT item_id, len(next_words) AS width, array_to_string(next_words, ' ') AS run
    FROM ahead WHERE is_item AND (at_word = 1 OR len(next_words) = 10)),
runs AS (
    SELECT n, at_word, width, array_to_string(next_words[:width], ' ') AS run
    FROM ahead, (SELECT DISTINCT width FROM windows) WHERE NOT is_item),
hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT n, item_id, unnest(range(at_word, at_word + width)) AS word
          FROM runs JOIN windows USING (width, run))
    GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (n) WHERE NOT is_item"""


def chat_audit(conversations: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows and return digests of the round-tripped content."""
    turns = conversations.select(
        "conv_id", "turn", "role", text_parts("text").alias("parts")
    )
    return compute_conversation_digests(ChatFormat().format(turns))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, divergences from its language, and keep flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return DivergenceRules().apply(docs).drop("text", "lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, holding out a fifth of the ids from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, threshold=0.5)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the ids when fitting prototypes."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions_df = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer or default_tokenizer())
    return codec.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality probability, holding out a quarter of the ids from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(model.score(docs), held_out, threshold=0.7)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return (
        NearDeduplicator()
        .classify(read_documents(spark, data_dir))
        .select("doc_id", "class_id")
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that repeat across many pages of its source."""
    stripped_df = strip_boilerplate(read_documents(spark, data_dir))
    return stripped_df.select("doc_id", "text", "n_lines", "n_removed")


BOILERPLATE_REMOVAL_SQL = f"""
WITH pages AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS host_pages
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)),
frequent AS (
    SELECT source, line
    FROM (SELECT source, host_pages, unnest(list_distinct(
              [trim(l, ' ' || chr(9) || chr(13)) FOR l IN string_split(text, chr(10))])) AS line
          FROM pages)
    WHERE line <> ''
    GROUP BY source, line, host_pages
    HAVING count(*) >= {MIN_PAGES} AND count(*) / host_pages > {MAX_RATIO}),
sifted AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines,
           [l FOR l IN lines
            IF NOT list_contains(coalesce(listed, []), trim(l, ' ' || chr(9) || chr(13)))] AS kept
    FROM documents
    LEFT JOIN (SELECT source, list(line) AS listed FROM frequent GROUP BY source) USING (source))
SELECT doc_id, IF(len(kept) = 0, '', array_to_string(kept, chr(10))) AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(len(lines) - len(kept), 0) AS n_removed
FROM sifted"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their strictest category, and their positions."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align two tokenizers' tokens for each document and score the links by frequency."""
    aligner = TokenAligner(
        a_path or tokenizer_file("byte_bpe_50k.json"),
        b_path or tokenizer_file("piece_bpe_32k.model"),
    )
    base_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    digest_cols = aliased_columns(
        groups_sha256="IF(n_groups = 0, '', sha2(groups, 256))"
    )
    aligned_df = aligner.align(read_documents(spark, data_dir)).select(
        *base_cols, *digest_cols, "links"
    )
    return score_links(aligned_df).select(
        *base_cols, "n_best", "count_sum", "groups_sha256"
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and a digest of the four basic kinds of personal data, and all spans."""

    def format_spans(findings_expr: str) -> str:
        spans_expr = (
            f"transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({spans_expr}, ',')"

    base_kinds = tuple(kind.name for kind in BASE_KINDS)
    count_exprs = {
        f"n_{k}": f"bigint(size(filter(findings, f -> f.kind = '{k}')))"
        for k in base_kinds
    }
    base_spans = format_spans(f"filter(findings, f -> f.kind IN {base_kinds})")
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *aliased_columns(
            **count_exprs,
            base_sha256=f"sha2({base_spans}, 256)",
            spans=format_spans("findings"),
        ),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's top overrepresented terms, by language."""
    return SourceAudit().report(read_documents(spark, data_dir))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS MATERIALIZED (
    SELECT n, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 2)
                           // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM words GROUP BY lang, term HAVING count(DISTINCT n) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS MATERIALIZED (
    SELECT lang, source, term, held, q, 1 + 1000000000::HUGEINT * (coalesce(held, 0) + 2)
               // sum(coalesce(held, 0) + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS held FROM words GROUP BY ALL)
        USING (lang, source, term)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE held > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10"""


def default_tokenizer() -> str:
    """Return the path of the word-level vocabulary in ``TOKENIZER_DIR``."""
    return tokenizer_file("word_bpe_49k.json")


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
