"""Benchmark decontamination: find documents that contain exact or approximate matches of test items.

To allow up to k edits, an item is split into k + 1 pieces, at least one of which must match exactly. Only the text
around a matching piece is compared with the item, using Myers's bit-parallel edit distance. Document text is never
shuffled: the benchmark is broadcast in blocks of bounded size.
"""

import math
from collections.abc import Iterator
from contextlib import closing
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, split, xxhash64

from wordtide.functions.text import num_words
from wordtide.llm.corpus import DOC_KEY, doc_key, drop_rejected_docs
from wordtide.llm.edit_search import LineIndex, PieceIndex
from wordtide.llm.hashing import NormalizedWordHasher, slices
from wordtide.llm.shipping import SelfContainedBroadcast, small_batches
from wordtide.operators.lookup import estimate_size_bytes
from wordtide.storage.scratch import materialize

ERROR_RATE = 0.2
MIN_LINE_WORDS = 8
BLOCK_BYTES = 8 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
    min_line_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``item_id``, ``distance`` and ``end_word`` for each item found in a document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits, so
    punctuation and line breaks do not prevent a match. ``distance`` is the minimum word-level Levenshtein distance,
    at most ``error_rate`` times the item's word count. ``end_word`` is the number of document words up to the end of
    the first such match. The corpus is scanned once per ``block_bytes`` of benchmark data.

    Set ``min_line_words`` to also find partial matches where an earlier step removed some lines. Each line of an item
    is searched separately, and the distinct lines found in a document must total at least that many words.
    ``distance`` and ``end_word`` then refer to the closest match of either a line or the whole item.

    Texts and items that are null or have no words never match. Duplicate rows in either table are reported once,
    null ids are preserved, and other columns are ignored.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(
            f"The error rate must be at least 0 and below 1, not {error_rate}."
        )
    texts = docs.select(doc_key(), "text")
    items = benchmark.select("item_id", "text").distinct()
    block_count = max(math.ceil(estimate_size_bytes(items) / block_bytes), 1)
    block_id = pmod(xxhash64("item_id", "text"), lit(block_count))
    blocks = (items.filter(block_id == i) for i in range(block_count))
    matches = (
        _search_item_block(texts, block, error_rate, min_line_words) for block in blocks
    )
    return (
        reduce(DataFrame.unionByName, matches)
        .distinct()
        .select(f"{DOC_KEY}.doc_id", "*")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_line_words: int | None = None,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all other rows unchanged."""
    return drop_rejected_docs(
        docs,
        find_contamination(docs, benchmark, error_rate, min_line_words=min_line_words),
    )


def with_lines_as_items(
    benchmark: DataFrame, min_words: int = MIN_LINE_WORDS
) -> DataFrame:
    """Add each line with at least ``min_words`` words as a separate item with the same ``item_id``.

    This catches partial matches where an earlier step, such as line deduplication, removed some lines.
    """
    lines = benchmark.select("item_id", explode(split("text", "\n")).alias("text"))
    return benchmark.select("item_id", "text").union(
        lines.filter(num_words("text") >= min_words)
    )


def _search_item_block(
    texts: DataFrame, items: DataFrame, error_rate: float, min_line_words: int | None
) -> DataFrame:
    """Eagerly search all texts for one block of items, so that only one block is broadcast at a time."""
    block = items.toArrow()
    hasher = NormalizedWordHasher()
    item_ids, item_texts = (
        block[name].combine_chunks() for name in ("item_id", "text")
    )
    if min_line_words is None:
        item_index = PieceIndex(hasher(item_texts), error_rate)
    else:
        item_index = LineIndex(item_texts, hasher, error_rate, min_line_words)
    broadcast = SelfContainedBroadcast(texts.sparkSession, hasher, item_ids, item_index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_words, ids, index = broadcast.unpack()
        for rows in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            if matches := list(index.search(hash_words(rows["text"]))):
                text_positions, item_positions, distances, end_words = map(
                    pa.array, zip(*matches, strict=True)
                )
                key_columns = {
                    DOC_KEY: rows[DOC_KEY].take(text_positions),
                    "item_id": ids.take(item_positions),
                }
                yield pa.record_batch(
                    {**key_columns, "distance": distances, "end_word": end_words}
                )

    key_type = texts.schema[DOC_KEY].dataType
    id_type = items.schema["item_id"].dataType
    schema = f"{DOC_KEY} {key_type.simpleString()}, item_id {id_type.simpleString()}, distance BIGINT, end_word BIGINT"
    with closing(broadcast), small_batches(texts.sparkSession):
        return materialize(texts.mapInArrow(search, schema))
