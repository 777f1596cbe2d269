"""Resumable backfill of the word count and running median reports for each top-level folder of an archive."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    instr,
    left,
    lit,
    split_part,
    when,
)

from wordtide.concurrency import run_concurrently
from wordtide.errors import InputError
from wordtide.functions.text import unique_word_total
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_totals import with_row_number
from wordtide.operators.tokens import count_words, tokenize
from wordtide.reports.layout import (
    LINE_END,
    RUNNING_MEDIAN,
    WORD_COUNT,
    build_running_median_report,
    union_reports,
    build_word_count_report,
)
from wordtide.reports.reading import scan_report_lines
from wordtide.sources.text_files import LINE_ORDER, add_global_line_ids, scan_lines
from wordtide.storage.filesystem import (
    SharedPath,
    TemporaryFolder,
    escape_glob,
    is_hidden,
)

# Output folder for files in the archive root, which are grouped under the empty folder name.
TOP_LEVEL = "_top_level"

REPORT_LINES_SCHEMA = "folder STRING, report STRING, line_no BIGINT, line STRING"


def backfill_reports(
    spark: SparkSession, archive: str, output: str, folders_at_once: int = 100
) -> DataFrame:
    """Write reports for top-level folders missing from ``output`` and return the report lines of all folders.

    ``<output>/<folder>/word_count`` and ``<output>/<folder>/running_median`` are published together atomically,
    with column widths and medians computed per folder. Folders are processed in batches, so small ones share
    tasks and large ones are split. An interruption loses the work on at most ``folders_at_once`` folders.
    """
    inputs = _list_inputs_by_folder(spark, archive)
    completed = SharedPath(spark, output).children()
    pending = [
        folder for folder in sorted(inputs) if (folder or TOP_LEVEL) not in completed
    ]
    report_dfs = [
        _read_existing_reports(spark, output, sorted(inputs.keys() - pending))
    ]
    for folders in batched(pending, folders_at_once):
        paths = [path for folder in folders for path in inputs[folder]]
        reports = _build_reports_by_folder(
            scan_lines(spark, paths, relative_to=archive)
        )
        _publish_by_folder(spark, reports, folders, output)
        report_dfs.append(union_reports(reports, within=["folder"]))
    return reduce(DataFrame.unionByName, report_dfs)


def _list_inputs_by_folder(spark: SparkSession, archive: str) -> dict[str, list[str]]:
    root = SharedPath(spark, archive)
    if not root.exists():
        raise InputError(f"The input {archive} cannot be read.")
    inputs = {}
    for name, is_folder in root.children().items():
        if not is_hidden(name):
            inputs.setdefault(name if is_folder else "", []).append(
                escape_glob(f"{archive}/{name}")
            )
    return inputs


def _read_existing_reports(
    spark: SparkSession, output: str, folders: Sequence[str]
) -> DataFrame:
    """Read the report lines that a previous run wrote for ``folders``."""
    if not folders:
        return spark.createDataFrame([], REPORT_LINES_SCHEMA).limit(0)
    lines = scan_report_lines(
        spark,
        [escape_glob(f"{output}/{folder or TOP_LEVEL}") + "/*" for folder in folders],
    )
    folder, report = (
        split_part("file_path", lit("/"), lit(index)) for index in (-3, -2)
    )
    labeled = lines.withColumns(
        {"folder": when(folder != TOP_LEVEL, folder).otherwise(""), "report": report}
    )
    numbered = with_row_number(
        labeled,
        Ordering.of(labeled, LINE_ORDER, within=["folder", "report"]),
        "line_no",
    )
    return numbered.select("folder", "report", "line_no", "line")


def _build_reports_by_folder(lines: DataFrame) -> dict[str, DataFrame]:
    lines = lines.withColumn("folder", left("file_path", instr("file_path", "/") - 1))

    def build_word_counts() -> DataFrame:
        counts = count_words(
            tokenize(lines, "line", keep=["folder"]), within=["folder"]
        )
        return build_word_count_report(counts, within=["folder"])

    def build_medians() -> DataFrame:
        line_stats = lines.select(
            "folder", *LINE_ORDER, unique_word_total("line").alias("unique_words")
        )
        return build_running_median_report(
            add_global_line_ids(line_stats).drop("file_path", "line_no"),
            within=["folder"],
        )

    reports = run_concurrently(lines.sparkSession, [build_word_counts, build_medians])
    return dict(zip([WORD_COUNT, RUNNING_MEDIAN], reports, strict=True))


def _publish_by_folder(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folders: Sequence[str],
    output: str,
) -> None:
    """Stage each report for all folders in one job, then publish each folder's reports with a single rename."""
    target = SharedPath(spark, output)
    staging_dir = TemporaryFolder(target, ".draft")
    run_concurrently(
        spark,
        (
            partial(_write_slots, df, folders, str(staging_dir / name))
            for name, df in reports.items()
        ),
    )
    for slot, folder in enumerate(folders, start=1):
        reports_dir = staging_dir / str(slot)
        reports_dir.make_folder()
        for name in reports:
            partition_dir = staging_dir / f"{name}/slot={slot}"
            if not partition_dir.exists():
                (partition_dir / "part-00000.txt").touch()
            partition_dir.rename_to(reports_dir / name)
        reports_dir.rename_to(target / (folder or TOP_LEVEL))
    staging_dir.remove()


def _write_slots(report: DataFrame, folders: Sequence[str], location: str) -> None:
    """Write a report partitioned by 1-based folder index, since Spark would escape or merge some folder names."""
    indexed = report.withColumn(
        "slot", array_position(lit(list(folders)), col("folder"))
    )
    lines = indexed.sortWithinPartitions("slot", "line_no").select("slot", "line")
    lines.write.partitionBy("slot").text(location, lineSep=LINE_END)
