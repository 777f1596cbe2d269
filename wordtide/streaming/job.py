"""Exactly-once streaming writes to a ``Store``.

Results and state are both tables in the store, and each micro-batch is one commit. Spark's state store and
watermarks are not used, so nothing depends on a clock and late rows are never dropped.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordtide.errors import StorageError
from wordtide.storage.filesystem import SharedPath
from wordtide.storage.scratch import short_lived_scratch
from wordtide.storage.store import Store, SnapshotTable

# Takes the store as of the previous commit and a new batch, and returns the rows to commit to each table.
BatchStep = Callable[[Store, DataFrame], Mapping[SnapshotTable, DataFrame]]


class StreamJob:
    """A streaming job that writes batch *n* as commit *n* of the store at ``output``, making replays idempotent."""

    def __init__(self, stream: DataFrame, output: str, step: BatchStep):
        self._rows = stream
        self._step = step
        self._store = Store(
            stream.sparkSession, str(SharedPath(stream.sparkSession, output))
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with self.running(availableNow=True) as query:
            query.awaitTermination()

    def follow(self, interval: str = "10 seconds") -> None:
        """Process new data every ``interval`` until the query is stopped or fails."""
        with self.running(processingTime=interval) as query:
            query.awaitTermination()

    @contextmanager
    def running(self, **trigger: str | bool) -> Iterator[StreamingQuery]:
        """Start the query with the given Spark trigger, and stop it when the context exits."""
        writer = self._rows.writeStream.foreachBatch(self._commit).trigger(**trigger)
        query = writer.start(checkpointLocation=f"{self._store.root}/_checkpoint")
        try:
            yield query
        finally:
            query.stop()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._store.version:
            raise StorageError(
                f"{self._store.root} lacks batches that its checkpoint counts as done."
            )
        if batch_id == self._store.version:
            with short_lived_scratch():
                self._store.commit(self._step(self._store, batch))
