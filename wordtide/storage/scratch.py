"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from wordtide.errors import StorageError
from wordtide.settings import is_local_mode
from wordtide.storage.filesystem import SharedPath, TemporaryFolder, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    In local mode only, this falls back to a temporary folder that is deleted on exit if none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise StorageError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = str(
            TemporaryFolder(
                SharedPath(spark, f"file:{tempfile.gettempdir()}"), "wordtide"
            )
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared folder. It is deleted no later than Spark application exit."""
    return str(_create_temp_folder(spark, prefix))


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    folder = TemporaryFolder(
        SharedPath(spark, f"{get_shared_folder(spark)}/wordtide"), prefix
    )
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(folder.remove)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created inside the block when it exits. Intended for long-running applications."""
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            yield
        finally:
            _CLEANUP_STACK.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, unless the session already configures it.

    Shuffle files otherwise accumulate until the driver runs garbage collection. This does not affect results.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


class WorkingTable:
    """A scratch table that retains only its latest version. As a context manager, it drops that version on exit."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def __enter__(self) -> "WorkingTable":
        return self

    def __exit__(self, *_: object) -> None:
        self._drop()

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize and return ``df``. It may depend on the previous version, which is dropped after the write."""
        folder = _create_temp_folder(df.sparkSession, "table")
        materialized_df = write_table(df, f"{folder}/rows")
        self._drop()
        self._folder = folder
        return materialized_df

    def _drop(self) -> None:
        if self._folder:
            self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder, where it survives executor loss.

    Use this for large tables that are read several times: Parquet is compact and supports column pruning.
    """
    return write_table(df, f"{create_scratch_folder(df.sparkSession, 'table')}/rows")


def materialize_and_aggregate(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and compute the named aggregates during the write. Aggregate results must be small."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, Row(**observation.get)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads from it."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(location))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitions and the row order within them.

    This has less startup overhead than ``materialize``, so it also suits the state of iterative algorithms.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_summary(df: DataFrame) -> DataFrame:
    """Checkpoint a typically small DataFrame to the shared folder, without guaranteeing row order.

    Only Spark can delete a checkpoint, so inside ``short_lived_scratch`` this writes a Parquet table instead.
    """
    return materialize(df) if _CLEANUP_STACK.get() else checkpoint(df)
