"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

Each stage takes the session, its input documents and the directory containing the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from wordtide.functions.text import has_words
from wordtide.llm.decontamination import MIN_LINE_WORDS, decontaminate
from wordtide.llm.line_dedup import dedup_lines
from wordtide.llm.mixing import repeat_documents
from wordtide.llm.queries import (
    plan_standard_mix,
    read_corpus_table,
    read_training_labels,
)
from wordtide.llm.simhash import drop_near_duplicates
from wordtide.llm.toxicity import drop_toxic
from wordtide.storage.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed for modified documents. Documents that had no words to begin with pass through.
    """
    deduped = dedup_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
        )
    )
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length("text"))
    document = col("rest").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped.filter(is_unchanged | has_words("text"))
        .select(document.alias("document"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or enough of its lines, as line dedup may have removed some."""
    return decontaminate(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        min_line_words=MIN_LINE_WORDS,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document zero to two times according to the mix plan, numbering the repeats in ``copy``."""
    return repeat_documents(plan_standard_mix(docs))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_quotes),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
