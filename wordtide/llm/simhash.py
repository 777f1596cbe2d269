"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, struct

from wordtide.llm.corpus import (
    DOC_KEY,
    ROW,
    doc_key,
    join_decisions,
    drop_rejected_docs,
)
from wordtide.llm.shipping import small_batches
from wordtide.llm.trie_join import SUBTREE_KEYS, find_hamming_edges
from wordtide.operators.forests import connected_components
from wordtide.operators.lookup import lookup
from wordtide.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Set bits are counted in chunks of this many shingles, so the 16-bit sums cannot overflow.
_SHINGLES_PER_CHUNK = 2**14


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's fingerprint as a BIGINT: the bits that are set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased; duplicate shingles are counted. A text with
    fewer than ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        digests = (
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(b"".join(digests), "<i8"))

    return fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_keys: int = SUBTREE_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id``, ``group_size`` and ``is_first`` for every row.

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    A group's first document has the smallest id (nulls last, ties broken by text hash), and ``component_id`` is that
    id. Fingerprints are deduplicated before the search.

    All texts with no words, including nulls, fall in the same group. Duplicate rows get the same result, and other
    columns are ignored. ``subtree_keys`` limits the fingerprints per side of a task and does not affect the result.
    """
    with small_batches(docs.sparkSession):
        fingerprints = materialize(
            docs.select(doc_key(), simhash("text", shingle_words).alias("fingerprint"))
        )
    sort_key = struct(col(DOC_KEY)["doc_id"].isNull().alias("lacks_id"), col(DOC_KEY))
    aggregations = F.min(sort_key).alias("first"), count("*").alias("rows")
    nodes = materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))

    roots = connected_components(
        find_hamming_edges(nodes, max_distance, subtree_keys)
    ).renamed(node="fingerprint")
    nodes_with_root = roots.attach(
        nodes, ["fingerprint"], spread_by=["fingerprint"], how="left"
    )
    nodes_with_root = nodes_with_root.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = (
        nodes_with_root.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
    )
    node_groups = lookup(
        nodes_with_root.select("fingerprint", "root"),
        groups,
        ["root"],
        spread_by=["fingerprint"],
    )

    first_doc_key = coalesce("first", sort_key)[DOC_KEY]
    return lookup(
        fingerprints, node_groups, ["fingerprint"], spread_by=[DOC_KEY], how="left"
    ).select(
        f"{DOC_KEY}.doc_id",
        DOC_KEY,
        "fingerprint",
        first_doc_key["doc_id"].alias("component_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (first_doc_key == col(DOC_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all columns, for the first document of each group from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    members = materialize(groups.groupBy(DOC_KEY, "is_first").count())
    unique_docs = drop_rejected_docs(docs, members.filter("NOT is_first OR count > 1"))
    duplicated_first_keys = members.filter("is_first AND count > 1").select(DOC_KEY)
    if duplicated_first_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_decisions(docs, duplicated_first_keys, "semi")
        .dropDuplicates([DOC_KEY])
        .select(f"{ROW}.*")
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
