"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's output and the data directory. It fits any state
it needs on its input, so it can also run standalone. All stages but the last preserve the input
columns, including extra ones, and empty input yields empty output. Duplicate rows are treated
identically until the third stage deduplicates them. Nulls in columns other than ``text`` never
cause a row to be dropped, and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import with_small_batches
from halfstar.llm.boilerplate import drop_boilerplate
from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.decontamination import decontaminate
from halfstar.llm.language import LanguageModel
from halfstar.llm.near_duplicates import NearDeduplicator
from halfstar.llm.queries import default_tokenizer
from halfstar.llm.tables import read_documents, read_table
from halfstar.sources.filesystem import TemporaryFolder
from halfstar.sources.scratch import releasing_staged_tables, shared_folder

_ROW_GROUP_BYTES = 32 * 1024 * 1024

# By the last stage the executor heaps are fully grown, leaving less memory for Python workers.
_ENCODER_CACHE_BYTES = 6 * 1024 * 1024


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    docs = with_small_batches(docs)
    return LanguageModel.fit(docs).keep_recognised(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip lines repeated within a source, drop boilerplate pages, and recompute ``n_chars``.

    Near-duplicates have not been removed yet, so repeated lines that form the body of their pages
    are kept in one copy.
    """
    cleaned_df = drop_boilerplate(docs, keep_one_copy=True)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster. Null texts are kept."""
    return NearDeduplicator().drop(with_small_batches(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts are kept."""
    return decontaminate(
        with_small_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and a SHA-256 digest of the decoded text.

    A null text has no tokens. Only ``doc_id``, ``lang`` and ``source`` are kept from the input.
    """
    codec = BytePairCodec(default_tokenizer(), _ENCODER_CACHE_BYTES)
    encoded_df = codec.round_trip(with_small_batches(docs))
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    decoded_hash = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids", decoded_hash)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared folder.

    A stage's intermediate input and staged tables are released as soon as its output is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage_fn in STAGES:
        folder = TemporaryFolder(spark, shared_folder(spark))
        path = f"{folder.location}/{name}"
        with releasing_staged_tables():
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(path)
        previous_folder = folder
    return docs
