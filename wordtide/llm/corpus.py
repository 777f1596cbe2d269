"""Helpers for joining per-document decisions back to the original rows.

Operators compute decisions on narrow tables without the text. These identify a document by ``doc_key``, a composite
key of its id and a hash of its text. Rows that match on both are treated as one document, and different texts stay
distinct even if their id is null or reused.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wordtide.operators.lookup import LookupTable

DOC_KEY = "doc_key"
ROW = "row"


def doc_key() -> Column:
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias(DOC_KEY)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to a table with at most one row per ``doc_key``, broadcasting it if its measured size is small.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    """
    lookup = LookupTable.of(decisions)
    keyed_docs = docs.select(struct("*").alias(ROW), doc_key())
    return keyed_docs.join(
        lookup.table.hint("broadcast" if lookup.is_small else "merge"), DOC_KEY, how
    )


def drop_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_key`` is in ``rejected``, preserving all columns of the remaining rows."""
    return join_decisions(docs, rejected.select(DOC_KEY).distinct(), "anti").select(
        f"{ROW}.*"
    )
