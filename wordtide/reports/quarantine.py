"""Reports on dirty input, with lines that fail strict validation written to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wordtide.concurrency import run_concurrently
from wordtide.functions import rules
from wordtide.functions.text import unique_word_total
from wordtide.operators.tokens import count_words, tokenize
from wordtide.reports.layout import (
    RUNNING_MEDIAN,
    WORD_COUNT,
    build_running_median_report,
    build_word_count_report,
    write_report,
)
from wordtide.sources.text_files import add_global_line_ids, read_lines
from wordtide.storage.publishing import publishing

QUARANTINE = "quarantine"


def write_reports_with_quarantine(
    spark: SparkSession,
    source: str,
    output: str,
    max_unique_words: int = rules.MAX_UNIQUE_WORDS,
) -> DataFrame:
    """Overwrite ``output`` in one commit with both reports for valid lines and a Parquet table of rejected lines.

    ``output`` contains the subfolders ``word_count``, ``running_median`` and ``quarantine``. Returns ``id`` and
    ``status`` for every non-blank line, plus ``running_median`` for valid lines.
    """
    lines = read_lines(spark, source).withColumn(
        "status", rules.status("line", max_unique_words)
    )
    with publishing(spark, output) as staging_dir:
        _, results = run_concurrently(
            spark,
            [
                lambda: _write_word_counts(lines, staging_dir),
                lambda: _write_medians_and_quarantine(lines, staging_dir),
            ],
        )
    return results


def _write_word_counts(lines: DataFrame, output_dir: str) -> None:
    accepted = lines.filter(col("status") == rules.OK)
    write_report(
        build_word_count_report(count_words(tokenize(accepted, "line"))),
        f"{output_dir}/{WORD_COUNT}",
    )


def _write_medians_and_quarantine(lines: DataFrame, output_dir: str) -> DataFrame:
    is_valid = col("status") == rules.OK
    # Assigning IDs materializes the lines, so keep the text only for rejected ones.
    line_stats = lines.withColumns(
        {
            "unique_words": unique_word_total("line"),
            "line": when(~is_valid, col("line")),
        }
    )
    posts = add_global_line_ids(line_stats).filter(col("status") != rules.BLANK)

    rejected = posts.filter(~is_valid).select(
        "file_path", "line_no", "id", "status", "line"
    )
    rejected.withColumnRenamed("status", "reason").write.parquet(
        f"{output_dir}/{QUARANTINE}"
    )
    medians = build_running_median_report(
        posts.filter(is_valid).select("id", "unique_words")
    )
    write_report(medians, f"{output_dir}/{RUNNING_MEDIAN}")

    accepted = medians.select("id", lit(rules.OK).alias("status"), "running_median")
    return accepted.unionByName(
        rejected.select("id", "status"), allowMissingColumns=True
    )
