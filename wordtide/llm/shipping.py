"""Helpers for broadcasting models and indexes to Python workers and limiting Arrow batch sizes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 * 2**20


class SelfContainedBroadcast:
    """A broadcast value serialized with its class definitions, so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, *values: object):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(values))

    def unpack(self) -> tuple:
        return cloudpickle.loads(self._packed.value)

    def close(self) -> None:
        self._packed.destroy()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the Arrow batch size for sending full texts to Python, unless the session already sets it.

    Spark's default is 64 MiB, and each task holds several off-heap copies of a batch. There is no per-operation limit,
    so the session config is set for the duration of the ``with`` block. Results are unaffected.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, TEXT_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
