"""Approximate corpus word frequencies, stored in a fixed-size hash table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, split

from wordtide.llm.hashing import hash_exact_words, slices

# Number of hash bits used as a word's slot index. Collisions only overestimate frequencies slightly.
SLOT_BITS = 23
# Counts are quantized to log-scale levels: 0 for at most one occurrence, plus this many levels per doubling.
LEVELS_PER_DOUBLING = 2

_SHARDS = 256


def compute_word_frequency_levels(docs: DataFrame) -> np.ndarray:
    """Count all words in the ``text`` column and return the frequency level of each hash slot.

    Texts are split into lines to keep batches small. Each task pre-aggregates its word counts and emits one row per
    shard of slots.
    """
    lines = docs.select(explode(split("text", "\n")).alias("line"))
    partials = lines.mapInArrow(_count_words_by_slot, "shard BIGINT, counts BINARY")
    levels = np.zeros(2**SLOT_BITS, np.int8)
    for row in (
        partials.repartition("shard")
        .mapInArrow(_merge_counts_to_levels, "shard BIGINT, levels BINARY")
        .collect()
    ):
        levels.reshape(_SHARDS, -1)[row.shard] = np.frombuffer(row.levels, np.int8)
    return levels


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)


def max_occurrences[Levels](levels: Levels) -> Levels:
    """Return the upper bound on the count for each frequency level. Accepts a NumPy array or a Spark column."""
    return 2 ** (levels / LEVELS_PER_DOUBLING)


def _count_words_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**SLOT_BITS, np.uint32)
    for batch in batches:
        for chunk in slices(batch["line"]):
            np.add.at(
                counts,
                slots(hash_exact_words(batch["line"][chunk]).hashes),
                np.uint32(1),
            )
    packed = []
    for shard_counts in counts.reshape(_SHARDS, -1):
        used_slots = np.flatnonzero(shard_counts > 0)
        packed.append(
            np.stack([used_slots.astype(np.uint32), shard_counts[used_slots]]).tobytes()
        )
    yield pa.record_batch(
        {"shard": np.arange(_SHARDS), "counts": pa.array(packed, pa.binary())}
    )


def _merge_counts_to_levels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for shard, packed in zip(
            batch["shard"].to_pylist(), batch["counts"], strict=True
        ):
            used_slots, counts = np.frombuffer(packed.as_py(), np.uint32).reshape(2, -1)
            if shard not in totals:
                totals[shard] = np.zeros(2**SLOT_BITS // _SHARDS, np.int64)
            totals[shard][used_slots] += counts
    for shard, counts in totals.items():
        levels = np.ceil(LEVELS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(
            np.int8
        )
        yield pa.record_batch({"shard": [shard], "levels": [levels.tobytes()]})
