"""Test that each corpus pipeline stage processes the output of the previous stage."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from halfstar.llm.queries import default_tokenizer
from halfstar.llm.tables import read_table
from halfstar.sources.scratch import shared_folder
from tests.llm.support import collect_sorted_by_doc_id, prose, write_tables


def test_drops_bad_documents_and_keeps_clean_documents(spark, tmp_path):
    benchmark_text = prose(900, 30)
    banner = prose(901, 40)
    clean_texts = [prose(n, 200) for n in range(20)]
    texts = [
        f"{banner}\n{text}" if n % 2 else text for n, text in enumerate(clean_texts)
    ]
    texts += [
        "12345 67890",
        "это совсем другой язык и совсем другие буквы",
        banner,
        clean_texts[0],
        clean_texts[1] + " Lamori nesalu.",
        f"{prose(50)} {benchmark_text.upper()}",
    ]
    rows = [(n, text, "aa" if n < 20 else None, "site") for n, text in enumerate(texts)]
    actual = collect_sorted_by_doc_id(
        run(
            spark,
            write_tables(tmp_path, documents=rows, benchmark=[(1, benchmark_text)]),
        )
    )

    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = tokenizer.encode_batch(clean_texts, add_special_tokens=False)
    assert [row["doc_id"] for row in actual] == list(range(20))
    assert [row["ids"] for row in actual] == [encoding.ids for encoding in expected]


def test_keeps_one_intact_article_and_removes_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    article, banner = prose(800, 400), prose(801, 10)
    texts = [f"{banner}\n{prose(n, 100)}" for n in range(100)]
    texts += [f"{banner}\n{article}\n{prose(500 + n, 4)}" for n in range(5)]
    data_dir = write_tables(
        tmp_path, documents=[(n, t, "aa", "site") for n, t in enumerate(texts)]
    )

    def get_isolated_staging_dir(session):
        shared_folder(session)
        return f"{tmp_path}/staged"

    # Use an isolated directory, as other applications may be writing to the shared one.
    for module in ("corpus_pipeline", "halfstar.sources.scratch"):
        monkeypatch.setattr(f"{module}.shared_folder", get_isolated_staging_dir)
    conf_before = spark.conf.getAll
    actual = collect_sorted_by_doc_id(run(spark, data_dir))
    assert spark.conf.getAll == conf_before
    assert [file.parent.name for file in tmp_path.glob("staged/*/*/_SUCCESS")] == [
        "bpe_encoding"
    ]

    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected_ids = [
        tokenizer.encode(text[len(banner) :], add_special_tokens=False).ids
        for text in texts
    ]
    assert [row["ids"] for row in actual[:100]] == expected_ids[:100]
    assert sum(row["ids"] == expected_ids[row["doc_id"]] for row in actual[100:]) == 1


def test_empty_corpus_returns_no_rows(spark, no_texts):
    assert run(spark, no_texts).collect() == []


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    colliding_columns = (
        "score lang_pred n_removed class_id n_hit doc digest ids n_tokens".split()
    )
    docs_df = read_table(spark, odd_texts, "documents")
    return docs_df.withColumns(dict.fromkeys(colliding_columns, F.lit("mine")))


@pytest.fixture(scope="module")
def stage_results(spark, odd_docs, odd_texts):
    def run_stage(stage):
        return stage(spark, odd_docs, odd_texts).toArrow()

    with ThreadPoolExecutor(len(STAGES)) as pool:
        return {name: pool.submit(run_stage, stage) for name, stage in STAGES}


@pytest.mark.parametrize(
    "name, n_dropped",
    [("language_id", 4), ("line_dedup", 1), ("near_dedup", 3), ("decontamination", 3)],
)
def test_filter_stages_handle_edge_case_rows(odd_docs, stage_results, name, n_dropped):
    filtered = stage_results[name].result()
    assert filtered.column_names == odd_docs.columns
    assert filtered.num_rows == odd_docs.count() - n_dropped
    assert all(
        column.unique().to_pylist() == ["mine"] for column in filtered.columns[5:]
    )


def test_bpe_encoding_handles_edge_case_rows(odd_docs, stage_results):
    n_tokens = stage_results["bpe_encoding"].result()["n_tokens"].to_pylist()
    assert (len(n_tokens), n_tokens.count(0)) == (odd_docs.count(), 4)
