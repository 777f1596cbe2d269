"""Queries that apply each corpus operator to a full stored table, given a Spark session and a data directory.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``pages (page_id, url, html)``,
``benchmark (item_id, text)`` and ``labels (doc_id, toxic)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    crc32,
    format_string,
    length,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from wordtide.llm.corpus import DOC_KEY, ROW, join_decisions
from wordtide.llm.decontamination import find_contamination
from wordtide.llm.extraction import extract_main_text
from wordtide.llm.licenses import scan_licenses
from wordtide.llm.line_dedup import dedup_lines
from wordtide.llm.mixing import assign_cyclic_weights, plan_mix
from wordtide.llm.pseudonyms import pseudonymize
from wordtide.llm.secret_scan import BASE_RULES, scan_secrets
from wordtide.llm.simhash import find_near_duplicate_groups
from wordtide.llm.toxicity import classify_toxicity

# Spark config entry that holds the pseudonymization key. The fallback key is public and provides no security.
PSEUDONYM_SECRET = "spark.wordtide.pseudonymSecret"
DEMO_KEY = "wordtide demonstration"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_COPIES = 2

FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the fold held out for evaluating the toxicity classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with source weights 5, 2 and 1 assigned round-robin."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MIX_MAX_COPIES
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, and the ids of the matching reference sentences."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those matched by the base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the replaced spans."""
    key = spark.conf.get(PSEUDONYM_SECRET, DEMO_KEY)
    pii_spans = col("personal_data")
    return pseudonymize(read_corpus_table(spark, data_dir), key).select(
        "doc_id",
        "text",
        size(pii_spans).cast("long").alias("n_replaced"),
        _format_spans(pii_spans).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier corpus lines removed."""
    removed_lines = col("removed_lines")
    return dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size(removed_lines).cast("long").alias("n_removed"),
        array_join(removed_lines.cast("array<string>"), ",").alias("removed_lines"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of benchmark items found in each document, and the closest match."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    summary = matches.groupBy(DOC_KEY).agg(
        count("*").alias("n_items"),
        F.min(struct("distance", "item_id")).alias("closest"),
    )
    return join_decisions(docs, summary, "left").select(
        f"{ROW}.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page, and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, including repeats."""
    mix_plan = plan_standard_mix(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and classify it at both 0.5 and its language's calibrated threshold."""
    return classify_toxicity(
        read_corpus_table(spark, data_dir), read_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
