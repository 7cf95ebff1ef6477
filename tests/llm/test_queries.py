"""Test text queries on sample, edge-case and empty tables, and operators on column collisions."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.llm import queries
from halfstar.llm.alignment import TokenAligner, score_links
from halfstar.llm.boilerplate import strip_boilerplate
from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.divergence import DivergenceRules
from halfstar.llm.language import LanguageModel
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.near_duplicates import NearDeduplicator
from halfstar.llm.personal_data import find_personal_data, redact
from halfstar.llm.quality import QualityModel
from halfstar.llm.tables import read_table
from halfstar.llm.toxicity import ToxicityTrainer
from tests.llm.support import prose, run_sql, write_tables
from tests.support import assert_tables_equal, get_sample_data_dir

QUERY_NAMES = [
    "benchmark_contamination",
    "quality_rules",
    "toxicity_scores",
    "language_predictions",
    "token_round_trip",
    "quality_scores",
    "near_duplicate_classes",
    "boilerplate_removal",
    "license_scan",
    "token_alignment",
    "personal_data_scan",
]
WITH_SQL = [name for name in QUERY_NAMES if hasattr(queries, f"{name.upper()}_SQL")]

ALIGNER = TokenAligner(
    *map(queries.tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
)

OPERATORS = {
    "contamination": lambda df, load_table: find_contamination(
        df, load_table("benchmark")
    ),
    "divergence": lambda df, load_table: DivergenceRules().apply(df),
    "toxicity": lambda df, load_table: ToxicityTrainer()
    .fit(df, load_table("labels"))
    .score(df),
    "language": lambda df, load_table: LanguageModel.fit(df).identify(df),
    "tokens": lambda df, load_table: BytePairCodec(
        queries.default_tokenizer()
    ).round_trip(df),
    "quality": lambda df, load_table: QualityModel.fit(df, load_table("labels")).score(
        df
    ),
    "duplicates": lambda df, load_table: NearDeduplicator().classify(df),
    "boilerplate": lambda df, load_table: strip_boilerplate(df),
    "licenses": lambda df, load_table: scan_licenses(df),
    "alignment": lambda df, load_table: score_links(ALIGNER.align(df)),
    "personal data": lambda df, load_table: find_personal_data(df),
    "redaction": lambda df, load_table: redact(df),
}
# For each operator, an input column name that collides with one of its output columns.
COLLIDING_COLUMN_BY_OPERATOR = {
    "contamination": "n_words",
    "divergence": "kept",
    "toxicity": "Score",
    "language": "lang_pred",
    "tokens": "ids",
    "quality": "Score",
    "duplicates": "class_id",
    "boilerplate": "n_lines",
    "licenses": "licenses",
    "alignment": "n_best",
    "personal data": "Findings",
    "redaction": "n_redacted",
}
OUTPUT_COLUMN_NAMES = sorted(
    {*COLLIDING_COLUMN_BY_OPERATOR.values(), "links", "groups"}
)
INTERNAL_COLUMN_NAMES = (
    "doc digest found host lines words label size node rest toxic a.b `c`".split()
)
INTERNAL_COLUMN_NAMES += ["row_no", "tag"]


def run_concurrently(action, names):
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action, name) for name in names}


def run_queries(spark, data_dir, names=QUERY_NAMES):
    return run_concurrently(
        lambda name: getattr(queries, name)(spark, data_dir).toArrow(), names
    )


@pytest.fixture(scope="module")
def on_sample(spark):
    return run_queries(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_odd(spark, odd_texts):
    return run_queries(spark, odd_texts)


@pytest.fixture(scope="module")
def on_empty(spark, no_texts):
    return run_queries(spark, no_texts)


@pytest.fixture(scope="module")
def beside_clashes(spark, odd_texts):
    def load_table(name):
        return read_table(spark, odd_texts, name)

    extra_columns = [
        F.lit("mine").alias(name)
        for name in OUTPUT_COLUMN_NAMES + INTERNAL_COLUMN_NAMES
    ]
    docs_df = load_table("documents").select("*", *extra_columns)
    return run_concurrently(
        lambda name: OPERATORS[name](docs_df, load_table).toArrow(), OPERATORS
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_results_match_sql(name, on_sample, on_odd, odd_texts):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_tables_equal(
        on_sample[name].result(), run_sql(get_sample_data_dir("sf0.01"), sql)
    )
    assert_tables_equal(on_odd[name].result(), run_sql(odd_texts, sql))


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_returns_one_row_per_edge_case_input_row(name, on_odd, odd_texts):
    actual = on_odd[name].result()
    docs = pq.read_table(f"{odd_texts}/documents.parquet")
    assert Counter(actual["doc_id"].to_pylist()) == Counter(docs["doc_id"].to_pylist())
    if "score" in actual.column_names:
        assert all(0 <= score <= 1 for score in actual["score"].to_pylist())


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_tables_return_no_rows(name, on_empty, on_odd):
    assert on_empty[name].result().num_rows == 0
    assert on_empty[name].result().column_names == on_odd[name].result().column_names


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_colliding_columns_and_preserves_others(name, beside_clashes):
    actual = beside_clashes[name].result()
    assert len({column.lower() for column in actual.column_names}) == actual.num_columns
    assert all(
        actual[column].unique().to_pylist() == ["mine"]
        for column in INTERNAL_COLUMN_NAMES
    )
    assert "mine" not in actual[COLLIDING_COLUMN_BY_OPERATOR[name].lower()].to_pylist()


@pytest.mark.parametrize(
    "name, table, predicted, truth, n_folds, fold",
    [
        ("toxicity_scores", "labels", "predicted", "toxic", 5, 0),
        ("quality_scores", "labels", "predicted", "quality", 4, 2),
        ("language_predictions", "documents", "lang_pred", "lang", 5, 0),
    ],
)
def test_held_out_accuracy(on_sample, name, table, predicted, truth, n_folds, fold):
    labels_pdf = pd.read_parquet(f"{get_sample_data_dir('sf0.01')}/{table}.parquet")
    joined_pdf = on_sample[name].result().to_pandas().merge(labels_pdf)
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold
        for doc_id in joined_pdf.doc_id
    ]
    assert joined_pdf.held_out.tolist() == in_fold
    assert (joined_pdf[predicted] == joined_pdf[truth])[
        joined_pdf.held_out
    ].mean() > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def run_model_queries(held_out_label):
        def get_label(doc_id, n_folds, fold):
            is_held_out = zlib.crc32(str(doc_id).encode()) % n_folds == fold
            return held_out_label if is_held_out else doc_id % 2

        langs = ("aa", "bb")
        data_dir = write_tables(
            tmp_path_factory.mktemp("folds"),
            documents=[
                (n, prose(n, 30, langs[n % 2]), langs[get_label(n, 5, 0)])
                for n in range(50)
            ],
            labels=[(n, get_label(n, 4, 2), get_label(n, 5, 0)) for n in range(50)],
        )
        return run_queries(
            spark,
            data_dir,
            ["toxicity_scores", "quality_scores", "language_predictions"],
        )

    for first, second in zip(
        run_model_queries(0).values(), run_model_queries(1).values()
    ):
        assert_tables_equal(first.result(), second.result())
