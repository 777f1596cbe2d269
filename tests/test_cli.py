"""Tests that the CLI dispatches to each type of job."""

import pytest

from tests.comparing import assert_rows_equal, written_lines
from tests.samples import START, post, write_files, write_tables
from wordtide.cli import main
from wordtide.incremental import changes, word_counts
from wordtide.incremental.medians import SERIES
from wordtide.storage.store import Store
from wordtide.streaming.word_counts import WORD_COUNTS

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main(list(map(str, args)))


@pytest.fixture
def source(tmp_path):
    return write_files(tmp_path / "in", {"day/posts.txt": b"b a b\nc\n"})


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_report_and_merge(source, output):
    assert run("report", source, "-w", output / "counts", "-m", output / "medians") == 0
    assert run("merge", output / "counts", output / "merged") == 0
    assert written_lines(output / "medians") == ["2.00", "1.50"]
    assert written_lines(output / "merged") == ["a      1", "b      2", "c      1"]


def test_report_requires_an_output(source, capsys):
    with pytest.raises(SystemExit):
        run("report", source)
    assert "name an output" in capsys.readouterr().err


def test_rule_violation_is_reported_on_stderr(source, output, capsys):
    assert run("report", source, "-m", output, "--strict", "--max-unique-words", 1) == 1
    assert (
        "posts.txt, line 1: Value 2 is out of range [0, 1]." in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("quarantine", {"word_count", "running_median", "quarantine"}),
        ("per-file", {"word_counts", "running_medians", "files"}),
        ("per-folder", {"day"}),
    ],
)
def test_report_variants_write_expected_outputs(source, output, command, written):
    assert run(command, source, output) == 0
    assert {path.name for path in output.glob("[!._]*")} == written


def test_sql(spark, source, output):
    assert run("sql", source, "SELECT max(id), count(*) FROM post_tokens", output) == 0
    assert_rows_equal(spark.read.parquet(str(output)), [(2, 4)])


def test_watch(spark, source, output):
    assert run("watch", "--job", "word-count", source, output) == 0
    assert_rows_equal(
        Store(spark, str(output)).read(WORD_COUNTS), [("a", 1), ("b", 2), ("c", 1)]
    )


def test_load_and_query(spark, tmp_path, output):
    tables = write_tables(tmp_path, posts=[post(1, "a b"), post(2, "c")])
    assert (
        run(
            "load",
            "--job",
            "running-median",
            f"{tables}/posts.parquet",
            output / "store",
        )
        == 0
    )
    assert run("query", "--name", "final_median", tables, output / "median") == 0
    assert_rows_equal(
        Store(spark, str(output / "store")).read(SERIES), [(1, 1, 2.0), (2, 2, 1.5)]
    )
    assert_rows_equal(spark.read.parquet(str(output / "median")), [(2, 1.5)])


def test_load_files(spark, tmp_path, source, output):
    tables = write_tables(
        tmp_path, post_files=[{"file_path": "day/posts.txt", "landed_at": START}]
    )
    assert run("load-files", source, f"{tables}/post_files.parquet", output) == 0
    assert Store(spark, str(output)).read(word_counts.WORD_COUNTS).count() == 3


def test_revise(spark, tmp_path, output):
    delete_event = {
        "change_id": 1,
        "post_id": 1,
        "change_kind": "delete",
        "changed_at": START,
    }
    tables = write_tables(
        tmp_path, posts=[post(1, "a b"), post(2, "c")], post_changes=[delete_event]
    )
    inputs = (f"{tables}/posts.parquet", f"{tables}/post_changes.parquet")
    assert run("revise", "--job", "word-count", *inputs, output) == 0
    assert_rows_equal(Store(spark, str(output)).read(changes.WORD_COUNTS), [("c", 1)])
