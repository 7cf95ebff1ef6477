"""Tests for limiting the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from halfstar.llm.batches import BATCH_BYTES_KEY, with_small_batches
from tests.support import LARGE_TABLE_CONF, settings


def test_limits_batch_size_without_changing_session_conf(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"n_rows": [batch.num_rows]}) for batch in batches)

    original_conf = spark.conf.getAll
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes_df = with_small_batches(texts_df).mapInArrow(
        count_batch_rows, "n_rows bigint"
    )
    batch_sizes = [row.n_rows for row in sizes_df.collect()]
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 50
    assert spark.conf.getAll == original_conf


def test_inherits_other_settings_from_session(spark):
    def get_effective_conf():
        conf = with_small_batches(spark.range(1)).sparkSession.conf.getAll
        return {key: value for key, value in conf.items() if key != BATCH_BYTES_KEY}

    with settings(spark, LARGE_TABLE_CONF):
        assert get_effective_conf() == spark.conf.getAll
    assert get_effective_conf() == spark.conf.getAll


def test_preserves_explicitly_configured_batch_size(spark):
    with settings(spark, {BATCH_BYTES_KEY: "12345678"}):
        assert (
            with_small_batches(spark.range(1)).sparkSession.conf.get(BATCH_BYTES_KEY)
            == "12345678"
        )
