"""Lightweight metadata operations on any file system accessible to the Spark session."""

import re
import uuid
from contextlib import closing
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

from wordtide.errors import StorageError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith((".", "_"))


def resolve_task_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a mounted, HDFS, S3, GCS or Azure location to a PyArrow file system and path for Python tasks."""
    if location.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), location.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )


class SharedPath:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{str(self).rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> dict[str, bool]:
        """Return ``{name: is_folder}`` for each entry in this folder. For a file, return its own entry."""
        if not self.exists():
            return {}
        return {
            entry.getPath().getName(): entry.isDirectory()
            for entry in self._fs.listStatus(self._path)
        }

    def child_count(self) -> int:
        return len(self._fs.listStatus(self._path)) if self.exists() else 0

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._fs.create(self._path, False).close()

    def create(self, text: str) -> None:
        """Write a small text file to a temporary path and rename it into place, failing if it already exists."""
        temp_path = self.parent / f".{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        temp_path.rename_to(self)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename_to(self, target: "SharedPath") -> None:
        """Rename this file or folder, raising ``StorageError`` if ``target`` exists or the rename fails."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise StorageError(f"{self} cannot be renamed to {target}.")


class TemporaryFolder(SharedPath):
    """A new folder with a random name. This is the only kind of path the library ever deletes.

    It is deleted when ``remove`` is called or the Spark application exits.
    """

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent._spark, str(parent / f"{prefix}-{uuid.uuid4().hex}"))
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
