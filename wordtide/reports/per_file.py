"""Strict-mode validation applied independently to each file in a directory, in a single Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from wordtide.concurrency import run_concurrently
from wordtide.functions import rules
from wordtide.functions.text import is_ascii, unique_word_total
from wordtide.operators.block_quantiles import VALUE_COUNT
from wordtide.operators.lookup import LookupTable
from wordtide.operators.ordering import Ordering
from wordtide.operators.running_medians import running_median
from wordtide.operators.tokens import count_words, tokenize
from wordtide.sources.text_files import LINE_ORDER, add_line_numbers, scan_lines
from wordtide.storage.filesystem import escape_glob
from wordtide.storage.publishing import publishing
from wordtide.storage.scratch import checkpoint, write_table

EMPTY = "empty"


def run_strict_per_file(
    file_listing: DataFrame,
    input_dir: str,
    output: str,
    max_unique_words: int = rules.MAX_UNIQUE_WORDS,
) -> DataFrame:
    """Write word counts and running medians for each valid file, and return a summary of all files.

    ``file_listing`` lists the files in ``input_dir`` in its ``file_path`` column, since a text scan returns no
    rows for an empty file. A file fails as 'empty', 'non_ascii' or 'out_of_range', in that order of precedence,
    and ``bad_line`` is the first line with that violation. Failed files are excluded from the counts and
    medians and do not affect other files.

    The Parquet tables ``word_counts``, ``running_medians`` and ``files`` are written under ``output``, all
    keyed by file path.
    """
    spark = file_listing.sparkSession
    lines = scan_lines(spark, [escape_glob(input_dir)], relative_to=input_dir)
    with publishing(spark, output) as staging_dir:
        stat_cols = (
            unique_word_total("line").alias("unique_words"),
            is_ascii("line").alias("is_ascii"),
        )
        line_stats = add_line_numbers(lines.select(*LINE_ORDER, *stat_cols))
        statuses = checkpoint(_compute_file_statuses(line_stats, max_unique_words))
        failed_files = LookupTable.of(
            statuses.filter(col("status") != rules.OK).select("file_path")
        )
        counts, medians = run_concurrently(
            spark,
            [
                lambda: write_table(
                    _compute_word_counts(lines, failed_files),
                    f"{staging_dir}/word_counts",
                ),
                lambda: write_table(
                    _compute_running_medians(line_stats, failed_files),
                    f"{staging_dir}/running_medians",
                ),
            ],
        )
        summary = write_table(
            _build_summary(file_listing, statuses, counts, medians),
            f"{staging_dir}/files",
        )
    return spark.read.schema(summary.schema).parquet(escape_glob(f"{output}/files"))


def _compute_file_statuses(line_stats: DataFrame, max_unique_words: int) -> DataFrame:
    first_non_ascii = F.min(when(~col("is_ascii"), col("line_no")))
    first_out_of_range = F.min(
        when(col("unique_words") > max_unique_words, col("line_no"))
    )
    status = (
        when(first_non_ascii.isNotNull(), rules.NON_ASCII)
        .when(first_out_of_range.isNotNull(), rules.OUT_OF_RANGE)
        .otherwise(rules.OK)
    )
    return line_stats.groupBy("file_path").agg(
        status.alias("status"),
        coalesce(first_non_ascii, first_out_of_range).alias("bad_line"),
    )


def _compute_word_counts(lines: DataFrame, failed_files: LookupTable) -> DataFrame:
    counts = count_words(
        tokenize(lines, "line", keep=["file_path"]), within=["file_path"]
    )
    return failed_files.attach(counts, ["file_path"], spread_by=["word"], how="anti")


def _compute_running_medians(
    line_stats: DataFrame, failed_files: LookupTable
) -> DataFrame:
    posts = line_stats.filter("unique_words > 0").select(
        "file_path", "line_no", "unique_words"
    )
    posts = failed_files.attach(posts, ["file_path"], spread_by=["line_no"], how="anti")
    ordering = Ordering.of(posts, by=["line_no"], within=["file_path"])
    return running_median(posts, "unique_words", ordering).drop(VALUE_COUNT)


def _build_summary(
    file_listing: DataFrame, statuses: DataFrame, counts: DataFrame, medians: DataFrame
) -> DataFrame:
    word_stats = counts.groupBy("file_path").agg(
        F.sum("cnt").alias("words"), count("*").alias("vocabulary")
    )
    post_stats = medians.groupBy("file_path").agg(
        count("*").alias("posts"),
        max_by("running_median", "line_no").alias("last_median"),
    )
    is_valid = col("status") == rules.OK
    total_cols = (
        when(is_valid, coalesce(name, lit(0))).alias(name)
        for name in ("posts", "words", "vocabulary")
    )
    return (
        file_listing.select("file_path")
        .join(statuses, "file_path", "full")
        .join(word_stats.join(post_stats, "file_path"), "file_path", "left")
        .fillna(EMPTY, ["status"])
        .select("file_path", "status", "bad_line", *total_cols, "last_median")
    )
