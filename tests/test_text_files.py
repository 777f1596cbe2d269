"""Tests for reading text files and numbering their lines."""

import bz2
import gzip
import random
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests import plain
from tests.comparing import assert_rows_equal, collect_tuples
from tests.samples import EDGE_CASE_FILES, write_files
from wordtide.errors import InputError
from wordtide.settings import SPREAD_FILE_BYTES
from wordtide.sources.file_names import escape_file_name
from wordtide.sources.landing import unpack_files
from wordtide.sources.listing import list_files
from wordtide.sources.text_files import LINE_ORDER, add_global_line_ids, read_lines

FILES_SCHEMA = "file_path STRING, file_bytes BINARY"


def read_with_line_numbers(spark, folder):
    return add_global_line_ids(read_lines(spark, folder, relative_to=folder)).select(
        "id", "file_path", "line_no", "line"
    )


def generate_numbered_lines(prefix, count):
    return "".join(f"{prefix} {i}\r\n" for i in range(count)).encode()


@pytest.mark.parametrize("split_bytes", [997, 2**27])
def test_line_ids_are_ordered_by_path_and_position_for_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        name: generate_numbered_lines(name, count)
        for name, count in [("a", 50), ("b", 3000), ("c", 700)]
    }
    assert_rows_equal(
        read_with_line_numbers(spark, write_files(tmp_path, files)),
        plain.parse_lines(files),
    )


def test_min_partitions_is_scoped_to_single_read(spark, tmp_path):
    files = {"a": generate_numbered_lines("a", 500)}
    folder = write_files(tmp_path, files)
    original_conf = spark.conf.getAll
    lines_df = read_lines(spark, folder, relative_to=folder, min_partitions=7)
    assert lines_df.sparkSession is spark
    assert lines_df.rdd.getNumPartitions() >= 7
    assert (read_lines(spark, folder).rdd.getNumPartitions(), spark.conf.getAll) == (
        1,
        original_conf,
    )
    assert_rows_equal(
        add_global_line_ids(lines_df).select("id", "file_path", "line_no", "line"),
        plain.parse_lines(files),
    )


def test_line_endings_across_split_boundaries_are_counted_once(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 5)
    files = {"ends": b"\xef\xbb\xbf" + bytes(random.Random(3).choices(b"a\r\n", k=500))}
    lines = sorted(
        collect_tuples(
            read_lines(spark, write_files(tmp_path, files)).select(*LINE_ORDER, "line")
        )
    )
    assert [line for *_, line in lines] == plain.texts(plain.parse_lines(files))


def test_large_compressed_file_is_repartitioned(spark, configure, tmp_path):
    configure(SPREAD_FILE_BYTES.key, 1000)
    files = {
        "a": b"x\n",
        "b.gz": gzip.compress(generate_numbered_lines("b", 4000)),
        "c.gz": gzip.compress(b"y"),
    }
    folder = write_files(tmp_path, files)
    partition_sizes_df = read_lines(spark, folder).groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1500
    assert_rows_equal(read_with_line_numbers(spark, folder), plain.parse_lines(files))


def test_invalid_bytes_become_replacement_characters(spark, tmp_path):
    # Synthetic input with deliberately malformed UTF-8.
    rng = random.Random(2)
    files = {
        "noise": bytes(
            rng.choices(
                b"A\n\r\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xff", k=20_000
            )
        )
    }
    assert_rows_equal(
        read_with_line_numbers(spark, write_files(tmp_path, files)),
        plain.parse_lines(files),
    )


def test_preserves_file_names_and_order_with_special_characters(spark, tmp_path):
    files = {
        name: name.encode() for name in ["a b", "a+b", "a%20b", "a!b", "day=1/x", "a,b"]
    } | {"empty": b""}
    folder = write_files(tmp_path / "in put", files)
    assert_rows_equal(read_with_line_numbers(spark, folder), plain.parse_lines(files))
    assert_rows_equal(list_files(spark, folder), [(name,) for name in files])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("~/one.txt", ["one"]),
        ("~", ["one", "three", "two"]),
        ("~/*.txt", ["one", "two"]),
        ("~/{one,two}.txt", ["one", "two"]),
        ("~/one.txt,~/sub", ["one", "three"]),
    ],
)
def test_read_lines_accepts_file_folder_glob_or_list(spark, tmp_path, source, expected):
    write_files(
        tmp_path,
        {"one.txt": b"one", "two.txt": b"two", "sub/three.bz2": bz2.compress(b"three")},
    )
    lines_df = read_lines(spark, source.replace("~", str(tmp_path)))
    assert (
        sorted(line for (line,) in collect_tuples(lines_df.select("line"))) == expected
    )


@pytest.mark.parametrize(
    "name", ["missing", "empty.txt", "only-bom.txt", "broken.gz", "folder", "*.none"]
)
def test_unreadable_or_empty_input_raises_error_with_path(spark, tmp_path, name):
    # The corrupt gzip file is synthetic test data.
    write_files(
        tmp_path,
        {"empty.txt": b"", "only-bom.txt": b"\xef\xbb\xbf", "broken.gz": b"not gzip"},
    )
    (tmp_path / "folder").mkdir()
    with pytest.raises(InputError, match=re.escape(str(tmp_path / name))):
        read_lines(spark, str(tmp_path / name))


def test_unpack_files_restores_exact_bytes(spark, tmp_path):
    unpack_files(
        spark.createDataFrame(list(EDGE_CASE_FILES.items()), FILES_SCHEMA),
        str(tmp_path),
    )
    restored = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert restored == {
        escape_file_name(path): content for path, content in EDGE_CASE_FILES.items()
    }


def test_only_unpacked_files_with_gz_extension_are_decompressed(spark, tmp_path):
    names = [
        "b.bz2",
        "b.bz2-",
        "b.bz2~plain",
        "b.deflate",
        "b.zst",
        "b.ZSTD",
        "b.lz4",
        "b.snappy",
        "b.GZ",
    ]
    files = {name: generate_numbered_lines(name, 2) for name in names} | {
        "b.gz": gzip.compress(b"packed")
    }
    folder = unpack_files(
        spark.createDataFrame(list(files.items()), FILES_SCHEMA), str(tmp_path)
    )
    assert_rows_equal(read_with_line_numbers(spark, folder), plain.parse_lines(files))
    assert_rows_equal(list_files(spark, folder), [(name,) for name in files])


def test_unpack_files_is_idempotent_and_rejects_conflicting_content(spark, tmp_path):
    folder = write_files(tmp_path, {"a": b"mine"})
    unpack_files(spark.createDataFrame([("a", b"mine")], FILES_SCHEMA), folder)
    with pytest.raises(PythonException, match="Another file"):
        unpack_files(spark.createDataFrame([("a", b"theirs")], FILES_SCHEMA), folder)
    assert (tmp_path / "a").read_bytes() == b"mine"


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame([("../outside", b"x")], FILES_SCHEMA)
    with pytest.raises(PythonException, match="leaves its folder"):
        unpack_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside").exists()
