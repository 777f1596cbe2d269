"""Word counts and exact running medians over posts, on Apache Spark."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wordtide.errors import WordtideError
from wordtide.functions.rules import MAX_UNIQUE_WORDS
from wordtide.incremental import changes
from wordtide.incremental.medians import append_running_medians, upsert_daily_medians
from wordtide.incremental.word_counts import load_new_files
from wordtide.reports.job import load_token_table, write_reports
from wordtide.reports.merge import merge_word_count_reports
from wordtide.reports.per_file import run_strict_per_file
from wordtide.reports.per_folder import backfill_reports
from wordtide.reports.quarantine import write_reports_with_quarantine
from wordtide.reports.strictness import find_non_ascii_words
from wordtide.session import get_or_create_session
from wordtide.sources.listing import list_files
from wordtide.sources.live import watch_lines, watch_posts
from wordtide.sources.tables import read_with_schema
from wordtide.storage.publishing import publishing
from wordtide.storage.store import Store
from wordtide.streaming import hashtags, medians, series, validation, word_counts

QUERY_PACKAGES = ("reports", "plans", "incremental", "streaming", "learning")

LOAD_JOBS = {
    "running-median": append_running_medians,
    "daily-median": upsert_daily_medians,
}

# Maps each streaming job name to (source reader for its input format, job factory).
STREAM_JOBS = {
    "word-count": (watch_lines, word_counts.count_words_live),
    "running-median": (watch_lines, series.emit_running_medians),
    "running-median-by-user": (watch_posts, series.emit_running_medians_by_user),
    "median": (watch_posts, medians.publish_medians_live),
    "sliding-median": (watch_posts, medians.track_sliding_medians),
    "hourly-word-count": (watch_posts, word_counts.count_words_hourly),
    "new-words": (watch_posts, word_counts.announce_new_words),
    "top-hashtags": (watch_posts, hashtags.rank_hashtags_live),
    "validate": (watch_posts, validation.route_posts),
}

TEXT_SOURCE_HELP = "text with one post per line: a file, a folder, a glob pattern or a comma-separated list"


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return the process exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _report and args.word_counts == args.medians:
        parser.error(
            "name an output with --word-counts or --medians, or a different one with each"
        )
    spark = get_or_create_session(dict(args.conf))
    try:
        args.run(spark, args)
    except (WordtideError, AnalysisException) as error:
        print(f"wordtide: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"wordtide.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wordtide", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        **positionals: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    report = add_command("report", _report, source=TEXT_SOURCE_HELP)
    report.add_argument(
        "-w", "--word-counts", metavar="FOLDER", help="where to write the word counts"
    )
    report.add_argument(
        "-m", "--medians", metavar="FOLDER", help="where to write the running medians"
    )
    report.add_argument(
        "--strict",
        action="store_true",
        help="fail on non-ASCII text and overlong posts",
    )
    report.add_argument(
        "--fold-to-ascii",
        action="store_true",
        help="print words in their ASCII spelling",
    )
    non_ascii = add_command(
        "non-ascii",
        _non_ascii,
        source=TEXT_SOURCE_HELP,
        output="a folder for the result",
    )
    for command in (report, non_ascii):
        command.add_argument(
            "--min-partitions",
            type=int,
            metavar="N",
            help="read with at least so many tasks",
        )
    quarantine = add_command(
        "quarantine",
        _quarantine,
        source=TEXT_SOURCE_HELP,
        output="a folder for all three outputs",
    )
    per_file = add_command(
        "per-file",
        _per_file,
        folder="a folder of text files",
        output="a folder for the tables",
    )
    for command in (report, quarantine, per_file):
        command.add_argument(
            "--max-unique-words", type=int, default=MAX_UNIQUE_WORDS, metavar="N"
        )

    add_command(
        "per-folder",
        _per_folder,
        archive="a folder of folders of text files",
        output="a folder to fill",
    )
    add_command(
        "merge",
        _merge,
        source="earlier word count reports",
        output="a folder for the merged report",
    )
    add_command(
        "sql",
        _sql,
        source=TEXT_SOURCE_HELP,
        statement="a SELECT statement",
        output="a folder for the result",
    )

    load = add_command(
        "load",
        _load,
        posts="Parquet files with the new posts",
        store="the job's folder",
    )
    load.add_argument("--job", required=True, choices=LOAD_JOBS)

    listing_help = "Parquet files with the file_path and landed_at of each file"
    add_command(
        "load-files",
        _load_files,
        folder="a folder of text files",
        listing=listing_help,
        store="the job's folder",
    )

    revise = add_command(
        "revise",
        _revise,
        posts="the feed",
        notices="edits and deletions",
        store="the job's folder",
    )
    revise.add_argument(
        "--job", required=True, choices=["word-count", "running-median"]
    )

    watch = add_command(
        "watch",
        _watch,
        folder="the folder in which files land",
        output="the job's folder",
    )
    watch.add_argument("--job", required=True, choices=STREAM_JOBS)
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '30 seconds', say",
    )

    query = add_command(
        "query",
        _query,
        data_dir="a folder with the Parquet tables",
        output="a folder for the result",
    )
    query.add_argument(
        "--name",
        required=True,
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="%(choices)s",
    )
    return parser


def _setting(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{argument!r} is not of the form KEY=VALUE")
    return key, value


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the word count report, the running median report or both."""
    write_reports(
        spark,
        args.source,
        args.word_counts,
        args.medians,
        strict=args.strict,
        fold_to_ascii=args.fold_to_ascii,
        max_unique_words=args.max_unique_words,
        min_partitions=args.min_partitions,
    )


def _non_ascii(spark: SparkSession, args: Namespace) -> None:
    """List the words at which a strict run would fail, and store them as Parquet."""
    _publish_table(
        find_non_ascii_words(spark, args.source, min_partitions=args.min_partitions),
        args.output,
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write both reports, setting aside the lines that break the strict rules."""
    write_reports_with_quarantine(
        spark, args.source, args.output, args.max_unique_words
    )


def _per_file(spark: SparkSession, args: Namespace) -> None:
    """Check and measure every file on its own under the strict rules."""
    run_strict_per_file(
        list_files(spark, args.folder), args.folder, args.output, args.max_unique_words
    )


def _per_folder(spark: SparkSession, args: Namespace) -> None:
    """Write both reports for each top folder of an archive that still lacks them."""
    backfill_reports(spark, args.archive, args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Sum earlier word count reports into one."""
    merge_word_count_reports(spark, args.source, args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Query the words of text files as the table post_tokens(id, word), and store the result as Parquet."""
    load_token_table(spark, args.source)
    _publish_table(spark.sql(args.statement), args.output)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Add a load of posts to stored medians."""
    new_post_count = LOAD_JOBS[args.job](
        Store(spark, args.store), read_with_schema(spark, "posts", args.posts)
    )
    print(f"Added {new_post_count} new posts.")


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Add the listed files that are not loaded yet to stored word counts."""
    load_new_files(
        Store(spark, args.store),
        args.folder,
        read_with_schema(spark, "post_files", args.listing),
    )


def _revise(spark: SparkSession, args: Namespace) -> None:
    """Apply edits and deletions to stored word counts or running medians, storing them first if need be."""
    store = Store(spark, args.store)
    posts_df = read_with_schema(spark, "posts", args.posts)
    cdc_df = read_with_schema(spark, "post_changes", args.notices)
    if args.job == "word-count":
        changes.initialize_word_counts(store, posts_df)
        changes.revise_word_counts(store, posts_df, cdc_df)
    else:
        changes.initialize_running_medians(store, posts_df)
        changes.restate_running_medians(store, cdc_df)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have landed in a folder since its last run."""
    read_stream, job_factory = STREAM_JOBS[args.job]
    job = job_factory(read_stream(spark, args.folder), args.output)
    if args.every:
        job.follow(args.every)
    else:
        job.catch_up()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on stored tables, and store the result as Parquet."""
    _publish_table(discover_queries()[args.name](spark, args.data_dir), args.output)


def _publish_table(df: DataFrame, output_path: str) -> None:
    with publishing(df.sparkSession, output_path) as staging_path:
        df.write.parquet(staging_path)
