"""Test the size limit on Arrow batches of text sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lpad

from wordtide.llm.shipping import BATCH_BYTES_SETTING, TEXT_BATCH_BYTES, small_batches


def test_batch_size_limit_applies_only_inside_context_manager(spark):
    batch_bytes = arrow_udf(lambda texts: pa.repeat(texts.nbytes, len(texts)), "long")
    sizes = spark.range(2000, numPartitions=1).select(
        batch_bytes(lpad(col("id").cast("string"), 10_000, "x"))
    )
    with small_batches(spark):
        assert max(size for (size,) in sizes.collect()) < 1.1 * TEXT_BATCH_BYTES
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure(BATCH_BYTES_SETTING, "1m")
    with small_batches(spark):
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1m"
