"""Unpack a table of binary file contents into a folder of files."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from wordtide.sources.file_names import escape_file_name
from wordtide.storage.filesystem import SharedPath, resolve_task_filesystem


def unpack_files(files: DataFrame, folder: str) -> str:
    """Write each row's ``file_bytes`` to its relative ``file_path`` under ``folder``, and return ``folder``.

    Each file is written to a temporary path and then renamed, so readers and retried tasks never see a partial
    file. Existing files are skipped, but a size mismatch raises an error. Only ``.gz`` files are treated as
    compressed; see ``file_names``.
    """
    root = SharedPath(files.sparkSession, folder)
    root.make_folder()
    write_partition = partial(_write_files, location=str(root))
    written_paths = files.select("file_path", "file_bytes").mapInArrow(
        write_partition, "file_path STRING"
    )
    written_paths.write.format("noop").mode("append").save()
    return folder


def _write_files(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_task_filesystem(location)
    if isinstance(filesystem, pyarrow.fs.LocalFileSystem) and not os.path.isdir(root):
        raise FileNotFoundError(
            f"The folder {location} is not shared with this executor."
        )
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"], strict=True
        ):
            if ".." in path.split("/"):
                raise ValueError(f"The file path {path!r} leaves its folder.")
            _write_new_file(
                filesystem, f"{root}/{escape_file_name(path)}", content.as_buffer()
            )
        yield batch.select(["file_path"])


def _write_new_file(
    filesystem: pyarrow.fs.FileSystem, path: str, content: pa.Buffer
) -> None:
    file_info = filesystem.get_file_info(path)
    if file_info.is_file:
        if file_info.size != content.size:
            raise FileExistsError(f"Another file lies at {path}.")
        return
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
