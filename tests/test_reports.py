"""Tests for the report jobs: return values, output files, error handling and recovery."""

import re

import pytest
from pyspark.errors import PySparkException

from tests import plain
from tests.comparing import assert_rows_equal, collect_tuples, written_lines
from tests.samples import EDGE_CASE_FILES, EDGE_CASE_TEXTS, distinct_words, write_files
from wordtide.errors import InputError, RuleViolationError, StorageError
from wordtide.reports import per_folder
from wordtide.reports.job import (
    load_token_table,
    write_reports,
    write_reports_from_tokens,
)
from wordtide.reports.merge import merge_word_count_reports
from wordtide.reports.per_file import run_strict_per_file
from wordtide.reports.quarantine import write_reports_with_quarantine
from wordtide.reports.strictness import find_non_ascii_words
from wordtide.sources.file_names import escape_file_name
from wordtide.sources.listing import list_files

# Four synthetic posts with 4, 1, 3 and 2 distinct words.
EXAMPLE = b"""\
Ferry delayed, ask @harbour
ha ha ha ha ha ha ha ha ha ha

#fog again ha
ask again
"""


def restore_files(folder, files):
    """Write a table's files to disk with escaped names. Only the .gz files in the table are compressed."""
    return write_files(
        folder, {escape_file_name(path): content for path, content in files.items()}
    )


@pytest.fixture
def outputs(tmp_path):
    return tmp_path / "counts", tmp_path / "medians"


class TestMainJob:
    def test_writes_both_reports_in_expected_format(self, spark, tmp_path, outputs):
        write_reports(
            spark,
            write_files(tmp_path / "in", {"posts.txt": EXAMPLE}),
            *map(str, outputs),
        )
        counts, medians = map(written_lines, outputs)
        assert counts == [
            "#fog           1",
            "@harbour       1",
            "Ferry          1",
            "again          2",
            "ask            2",
            "delayed,       1",
            "ha            11",
        ]
        assert medians == ["4.00", "2.50", "3.00", "2.50"]

    @pytest.mark.usefixtures("as_if_large")
    def test_part_files_concatenate_to_full_reports_in_name_order(
        self, spark, tmp_path, outputs, odd_tables
    ):
        files = plain.read_post_files(odd_tables)
        write_reports(spark, restore_files(tmp_path / "in", files), *map(str, outputs))
        assert all(len(list(output.glob("part-*"))) > 3 for output in outputs)
        assert written_lines(outputs[0]) == plain.word_count_report(
            plain.texts(plain.parse_lines(files))
        )
        assert written_lines(outputs[1]) == plain.median_report(
            plain.texts(plain.parse_lines(files))
        )

    def test_rerun_on_blank_lines_overwrites_with_empty_reports(
        self, spark, tmp_path, outputs
    ):
        for content in (EXAMPLE, b"\n \n"):
            write_reports(
                spark,
                write_files(tmp_path / "in", {"posts.txt": content}),
                *map(str, outputs),
            )
        assert list(map(written_lines, outputs)) == [[], []]

    def test_ascii_folded_words_are_not_truncated(self, spark, tmp_path, outputs):
        source = write_files(
            tmp_path / "in", {"posts.txt": "\ufb03\ufb03 \u4e2d".encode()}
        )
        write_reports(
            spark, source, word_count_output=str(outputs[0]), fold_to_ascii=True
        )
        assert written_lines(outputs[0]) == ["        1", "ffiffi     1"]
        assert not outputs[1].exists()

    def test_requires_an_output(self, spark):
        with pytest.raises(ValueError, match="Name an output"):
            write_reports(spark, "anything")

    @pytest.mark.parametrize("other", ["out/", "./out", "out/inside"])
    def test_rejects_overlapping_output_paths(self, spark, other):
        with pytest.raises(StorageError, match="different outputs"):
            write_reports(spark, "anything", "out", other)

    def test_empty_input_fails_without_writing_output(self, spark, tmp_path, outputs):
        with pytest.raises(InputError, match="has no lines"):
            write_reports(
                spark,
                write_files(tmp_path / "in", {"posts.txt": b""}),
                *map(str, outputs),
            )
        assert not any(output.exists() for output in outputs)

    def test_strict_mode_fails_on_non_ascii_text(self, spark, tmp_path, outputs):
        files = {
            "fine.txt": EXAMPLE,
            "accent.txt": "\xe9\n\na caf\xe9\ncaf\xe9".encode(),
        }
        source = write_files(tmp_path / "in", files)
        error_pattern = "accent.txt, line 3: .* word = cafe, count = 2$"
        with pytest.raises(RuleViolationError, match=error_pattern):
            write_reports(spark, source, *map(str, outputs), strict=True)
        with pytest.raises(RuleViolationError, match=error_pattern):
            find_non_ascii_words(spark, source, min_partitions=9, strict=True)
        assert not any(output.exists() for output in outputs)

    def test_strict_mode_fails_only_the_median_report_on_a_long_post(
        self, spark, tmp_path, outputs
    ):
        content = "\n".join(map(distinct_words, [840, 0, 841, 900])).encode()
        with pytest.raises(
            RuleViolationError,
            match=re.escape("line 3: Value 841 is out of range [0, 840]."),
        ):
            write_reports(
                spark,
                write_files(tmp_path / "in", {"a": content}),
                *map(str, outputs),
                strict=True,
            )
        assert [output.exists() for output in outputs] == [True, False]

    def test_token_table_supports_sql_and_both_reports(self, spark, tmp_path, outputs):
        load_token_table(spark, write_files(tmp_path / "old", {"posts.txt": EXAMPLE}))
        load_token_table(
            spark, write_files(tmp_path / "new", {"posts.txt": b"a b a\n\n  \nc"})
        )
        assert spark.table("post_tokens").dtypes == [
            ("id", "bigint"),
            ("word", "string"),
        ]
        assert_rows_equal(
            spark.sql("SELECT * FROM post_tokens"),
            [(1, "a"), (1, "a"), (1, "b"), (4, "c")],
        )
        write_reports_from_tokens(spark.table("post_tokens"), *map(str, outputs))
        assert list(map(written_lines, outputs)) == [
            ["a      2", "b      1", "c      1"],
            ["2.00", "1.50"],
        ]


def test_rejected_lines_are_quarantined_and_excluded_from_reports(spark, tmp_path):
    source = restore_files(tmp_path / "in", EDGE_CASE_FILES)
    output = tmp_path / "out"
    write_reports_with_quarantine(spark, source, str(output))
    lines = plain.parse_lines(EDGE_CASE_FILES)
    valid_lines = [line for line in lines if plain.status(line.text) == "ok"]
    assert written_lines(output / "word_count") == plain.word_count_report(
        plain.texts(valid_lines)
    )
    assert written_lines(output / "running_median") == plain.median_report(
        plain.texts(valid_lines)
    )
    expected = [
        (
            f"file:{source}/{line.file_path}",
            line.line_no,
            line.id,
            plain.status(line.text),
            line.text,
        )
        for line in lines
        if line not in valid_lines
    ]
    assert_rows_equal(spark.read.parquet(str(output / "quarantine")), expected)


def test_only_valid_files_produce_counts_and_medians(spark, tmp_path):
    files = {
        "good": b"a b\n\na",
        "long": b"a\na b c",
        "accent": "a\n\xe9".encode(),
        "empty": b"",
    }
    source = write_files(tmp_path / "in", files)
    output = tmp_path / "out"
    summary = run_strict_per_file(
        list_files(spark, source), source, str(output), max_unique_words=2
    )
    expected_statuses = {
        "good": "ok",
        "long": "out_of_range",
        "accent": "non_ascii",
        "empty": "empty",
    }
    assert (
        dict(collect_tuples(summary.select("file_path", "status"))) == expected_statuses
    )
    assert_rows_equal(
        spark.read.parquet(str(output / "word_counts")),
        [("good", "a", 2), ("good", "b", 1)],
    )
    assert_rows_equal(
        spark.read.parquet(str(output / "running_medians")),
        [("good", 1, 2, 2.0), ("good", 3, 1, 1.5)],
    )


def test_resumed_backfill_processes_only_incomplete_folders(
    spark, tmp_path, monkeypatch
):
    files = {"top": b"t", "a/x": b"a b\nc", "b%1=/y/x": b"long-word", "c/x": b"\n"}
    archive = write_files(tmp_path / "in", files)
    output = tmp_path / "out"
    original_write_slots = per_folder._write_slots

    def interrupt_on_last_folder(report, folders, location):
        original_write_slots(report, folders, location)
        if "c" in folders:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(per_folder, "_write_slots", interrupt_on_last_folder)
        per_folder.backfill_reports(spark, archive, str(output), folders_at_once=2)
    assert {path.name for path in output.glob("[!.]*")} == {"_top_level", "a"}

    write_files(tmp_path / "in", {"a/x": b"changed since"})
    actual = per_folder.backfill_reports(spark, archive, str(output))
    reports = {
        str(path.relative_to(output)): written_lines(path)
        for path in output.glob("[!.]*/*")
    }
    assert reports == {
        "_top_level/word_count": ["t      1"],
        "_top_level/running_median": ["1.00"],
        "a/word_count": ["a      1", "b      1", "c      1"],
        "a/running_median": ["2.00", "1.50"],
        "b%1=/word_count": ["long-word      1"],
        "b%1=/running_median": ["1.00"],
        "c/word_count": [],
        "c/running_median": [],
    }
    path_parts = {path: path.removeprefix("_top_level").split("/") for path in reports}
    assert_rows_equal(
        actual,
        [
            (*path_parts[path], *line)
            for path in reports
            for line in enumerate(reports[path], start=1)
        ],
    )


def test_merged_reports_match_single_report_of_all_posts(spark, tmp_path):
    runs = {
        "one/part-00000": EDGE_CASE_TEXTS[:8],
        "two.txt": EDGE_CASE_TEXTS[5:11] * 10,
        "three.txt": ["\ufeffa \U0001f600"],
    }
    reports = {
        path: "".join(f"{line}\n" for line in plain.word_count_report(run))
        for path, run in runs.items()
    }
    source = write_files(
        tmp_path / "in", {path: report.encode() for path, report in reports.items()}
    )
    merged = merge_word_count_reports(spark, source, str(tmp_path / "out"))
    all_texts = [text for run in runs.values() for text in run]
    assert written_lines(tmp_path / "out") == plain.word_count_report(all_texts)
    reports_per_word = plain.word_counts(
        " ".join(plain.word_counts(run)) for run in runs.values()
    )
    assert_rows_equal(merged.select("word", "reports"), reports_per_word.items())


@pytest.mark.parametrize(
    "runs",
    [
        {"mon/part-00000": "\ufeffhi", "tue/part-00000": "hi x"},
        {"mon/part-00000": "\ufeff \U0001f600"},
        {"part-mon.txt": "a", "part-tue.txt": "a bb"},
    ],
)
def test_merge_does_not_drop_or_add_a_leading_bom_character(spark, tmp_path, runs):
    reports = {
        path: "".join(f"{line}\n" for line in plain.word_count_report([text]))
        for path, text in runs.items()
    }
    source = write_files(
        tmp_path / "in", {path: report.encode() for path, report in reports.items()}
    )
    merge_word_count_reports(spark, source, str(tmp_path / "out"))
    assert written_lines(tmp_path / "out") == plain.word_count_report(runs.values())


def test_merge_error_identifies_invalid_report_file(spark, tmp_path):
    source = write_files(tmp_path / "in", {"notes.txt": b"just some words"})
    with pytest.raises(PySparkException, match="notes.txt is not a word count report"):
        merge_word_count_reports(spark, source, str(tmp_path / "out"))
