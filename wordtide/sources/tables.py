"""Schemas and readers for the Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.settings import parallelism

SCHEMAS = {
    # The live feed. Rows with the same post_id are duplicates.
    "posts": (
        "post_id BIGINT, user_id BIGINT, reply_to_id BIGINT, lang STRING, "
        "posted_at TIMESTAMP, received_at TIMESTAMP, post_text STRING"
    ),
    # A landing folder of text files, one row per file and one post per line.
    "post_files": "file_path STRING, landed_at TIMESTAMP, file_bytes BINARY",
    # A tokenized archive without the original text, one row per word occurrence.
    "post_words": "id BIGINT, word STRING",
    # Change events (edits and deletes) for the feed.
    "post_changes": (
        "change_id BIGINT, post_id BIGINT, change_kind STRING, changed_at TIMESTAMP, new_text STRING"
    ),
    "post_authors": "user_id BIGINT, handle STRING, is_automated BOOLEAN",
    "tracked_terms": "term_id BIGINT, term STRING, active_from TIMESTAMP, active_until TIMESTAMP",
    "stop_words": "word STRING, lang STRING",
    "documents": "doc_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, text STRING",
}

# Sort keys that define the arrival order of posts, files and change events.
POST_ARRIVAL_ORDER = ("received_at", "post_id")
FILE_ARRIVAL_ORDER = ("landed_at", "file_path")
CHANGE_ARRIVAL_ORDER = ("change_id",)


def read_with_schema(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """Read Parquet files using the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table ``<data_dir>/<table_name>.parquet``."""
    return read_with_schema(spark, table_name, f"{data_dir}/{table_name}.parquet")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw posts feed, including duplicates."""
    return read_table(spark, data_dir, "posts")


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table scan by a unique key if it has fewer partitions than the cluster has cores."""
    num_cores = parallelism(df.sparkSession)
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
