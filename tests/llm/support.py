"""Synthetic text and small document tables for testing the text operators."""

import random
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

# Two synthetic languages, each defined as (stop words, syllables).
LANGUAGES = {
    "aa": ("la de mo su en".split(), "la mo ri ne sa lu mi do ra ve no si".split()),
    "bb": ("och til ik fur ag".split(), "sk ov tr ät ik gå st ök py jk uf ez".split()),
}

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "utf8",
            "lang": "utf8",
            "source": "utf8",
            "n_chars": "int64",
        }
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "utf8"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
}


def words(seed: int, n_words: int, lang: str = "aa") -> list[str]:
    """Generate words in a synthetic language, about a third of them stop words."""
    rng = random.Random(seed)
    stop_words, syllables = LANGUAGES[lang]
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Generate synthetic text with ten words per sentence and two sentences per line."""
    tokens = words(seed, n_words, lang)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema for ``name``. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema for ``name``. Omitted trailing columns are null."""
    return spark.createDataFrame(table(name, rows))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with a fixed language and source, using each text's index as its id."""
    return create_df(
        spark, "documents", [(n, text, "aa", "site") for n, text in enumerate(texts)]
    )


def with_read_counter(docs: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts the rows read by subsequent jobs."""
    rows_read = docs.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return docs.mapInArrow(count_rows, docs.schema), rows_read


def collect_sorted_by_doc_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the text tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
