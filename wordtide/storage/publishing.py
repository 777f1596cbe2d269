"""Publish output folders by staging and renaming, so readers never see partial results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wordtide.errors import StorageError
from wordtide.storage.filesystem import SharedPath, TemporaryFolder

PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new staging path next to ``output`` and rename it to ``output`` if the block succeeds.

    Any previous output is kept as a sibling backup named ``.<name>.earlier-<time>``. A non-empty target without
    the published marker raises ``StorageError``, so a mistyped path cannot replace unrelated data.
    """
    target = SharedPath(spark, output)
    if not (target / PUBLISHED_MARKER).exists() and target.child_count():
        raise StorageError(
            f"{output} is taken by something that is not an earlier output."
        )
    temp_dir = TemporaryFolder(target.parent, f".{target.name}.draft")
    try:
        staging_dir = temp_dir / "output"
        yield str(staging_dir)
        (staging_dir / PUBLISHED_MARKER).touch()
        if target.exists():
            target.rename_to(
                target.parent
                / f".{target.name}.earlier-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )
        staging_dir.rename_to(target)
    finally:
        temp_dir.remove()
