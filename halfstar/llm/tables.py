"""Read text tables from a data directory and sample labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_columns
from halfstar.sources.filesystem import get_file_size

_BYTES_PER_CORE = 16 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if its files are too few and small to use every core."""
    docs = read_table(spark, data_dir, "documents")
    files = docs.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if len(files) * 2 > n_cores:
        return docs
    is_small = (
        sum(get_file_size(spark, file) for file in files) < n_cores * _BYTES_PER_CORE
    )
    return docs.repartition(n_cores) if is_small else docs


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``; false for null ids."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {int(n_folds)} <=> {int(fold)}")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``max_rows`` labelled ids, sampled by id hash.

    Null ids and labels are dropped. An id with multiple texts keeps the first in sort order.
    Identical texts are deduplicated, and conflicting labels are averaged. Only the sampled labels
    are broadcast, and only their texts are shuffled.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="avg(label)"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*aliased_columns(text="min(text)"))
        .groupBy("text")
        .agg(*aliased_columns(doc_id="min(doc_id)", label="avg(label)"))
    )
