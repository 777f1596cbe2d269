"""Near-duplicate line removal using an exact set-similarity join (Xiao et al., 2008).

1. Count word frequencies to order each line's words from rarest to most frequent.
2. Emit a posting for each word in a line's prefix. Only the postings are shuffled, not the lines.
3. Compare each posting with earlier postings of the same word using the length, positional and bitmap filters. One
   match is enough to remove a line, so the search stops after the first few candidates. Postings of frequent words
   are partitioned into cells that are searched independently.
4. Verify the candidates against the lines' actual word sets.
5. For unmatched lines whose search stopped early or was partitioned, search all skipped postings.

The cost of a cluster of near duplicates therefore grows linearly rather than quadratically, and no match is missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wordtide.functions.text import has_words, words
from wordtide.llm.corpus import DOC_KEY, ROW, doc_key, join_decisions
from wordtide.llm.expressions import let
from wordtide.llm.hashing import hash_exact_words, find_run_starts, slices
from wordtide.llm.line_postings import (
    POSITION_COLUMNS,
    POSTING_DTYPE,
    Threshold,
    deduplicate_postings,
    find_candidate_pairs,
    build_prefix_postings,
)
from wordtide.llm.rarity import max_occurrences, compute_word_frequency_levels
from wordtide.operators.lookup import LookupTable, lookup
from wordtide.settings import parallelism
from wordtide.storage.scratch import materialize

# Tuning parameters for partitioning and per-task memory usage. None of them affects the result.
POSTINGS_PER_BUCKET = 2**15
FLUSH_BYTES = 8 * 2**20
MAX_CACHED_LINES = 2**16
CELL_SIZE = 2**14
FIRST_CANDIDATES = 2

_MAX_INT64 = 2**63 - 1
_SEARCH_RESULT_SCHEMA = (
    "token INT, level TINYINT, line_hash BIGINT, doc_order BIGINT, line_number INT, size INT, reach INT, "
    "low_bits BIGINT, high_bits BIGINT, partners ARRAY<BIGINT>, unfinished BOOLEAN"
)


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Remove lines from ``text`` whose word-set Jaccard similarity to an earlier line is at least ``similarity``.

    Lines are split on LF and ordered by ``doc_id`` (nulls last), then by line number. The earlier line may be in the
    same document, and may itself be removed. The new ``removed_lines`` column holds the zero-based indices of the
    removed lines; it overwrites any column of that name, and all other columns are preserved. ``cell_size`` is the
    word frequency above which a word's postings are split across tasks, and does not affect the result.

    Lines without words are kept, as are null and empty texts. Rows with the same id and text are treated as one
    document and all receive its result. Lines and words are identified by 64-bit hashes until verification.
    """
    lines = _lines(docs)
    threshold = Threshold.of(similarity)
    buckets = _bucket_postings(
        lines, compute_word_frequency_levels(docs), threshold, cell_size
    )
    matched = _find_near_duplicate_lines(buckets, lines, threshold, cell_size)
    removals = _find_lines_to_remove(materialize(lines.drop("line")), matched)
    joined = join_decisions(docs, removals, "left")

    def join_remaining_lines(all_lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(all_lines) - 1), col("removed"))
        return array_join(transform(indices, lambda index: all_lines[index]), "\n")

    text = col(ROW)["text"]
    deduped_text = when(col("removed").isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
    row = (
        col(ROW)
        .withField("text", deduped_text)
        .withField("removed_lines", coalesce("removed", array()))
    )
    return joined.select(row.alias(ROW)).select(f"{ROW}.*")


def _lines(docs: DataFrame) -> DataFrame:
    doc_order = coalesce(col("doc_id").cast("long"), lit(_MAX_INT64)).alias("doc_order")
    keyed = docs.select(doc_key(), doc_order, "text")
    lines = keyed.select(
        DOC_KEY,
        "doc_order",
        posexplode(split("text", "\n")).alias("line_number", "line"),
    )
    # Most lines start with a word, so checking the first character short-circuits the regex.
    return lines.filter((F.ascii("line") > ord(" ")) | has_words("line")).withColumn(
        "line_hash", xxhash64("line")
    )


def _find_lines_to_remove(positions: DataFrame, matched: DataFrame) -> DataFrame:
    """Return, per document, the line numbers of exact and near duplicates of earlier lines."""
    line_stats = positions.groupBy("line_hash").agg(
        F.min(struct(*POSITION_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    flagged = line_stats.join(
        matched.distinct().withColumn("matched", lit(True)), "line_hash", "left"
    )
    return (
        lookup(
            positions,
            flagged.filter("copies > 1 OR matched"),
            ["line_hash"],
            spread_by=POSITION_COLUMNS,
        )
        .filter(col("matched") | (struct(*POSITION_COLUMNS) > col("first")))
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_set("line_number")).alias("removed"))
    )


def _find_near_duplicate_lines(
    buckets: DataFrame, lines: DataFrame, threshold: Threshold, cell_size: int
) -> DataFrame:
    """Return the ``line_hash`` of the distinct lines that are similar to a different, earlier line."""
    search_results = materialize(_find_candidates(buckets, threshold, cell_size))
    matched = _verify_candidates(search_results, lines, threshold)
    postings = search_results.drop("partners")
    unresolved = materialize(
        postings.filter("unfinished").join(matched, "line_hash", "anti")
    )
    if unresolved.isEmpty():
        return matched
    return matched.union(
        _run_exhaustive_search(unresolved, postings, lines, threshold, cell_size)
    )


def _count_cells(postings: np.ndarray, cell_size: int) -> np.ndarray:
    """Return, for each posting, the number of cells its word's posting list is partitioned into."""
    return np.ceil(
        max_occurrences(np.arange(np.iinfo(np.int8).max)) / cell_size
    ).astype(np.int64)[postings["level"]]


def _bucket_postings(
    lines: DataFrame, levels: np.ndarray, threshold: Threshold, cell_size: int
) -> DataFrame:
    """Build prefix postings and hash-partition them into evenly sized buckets, packing many postings per row."""
    spark = lines.sparkSession
    broadcast_levels = spark.sparkContext.broadcast(levels)
    prefix_fraction = max(1 - threshold.shared / threshold.united, 0.1)
    expected_postings = max_occurrences(levels[levels > 0]).sum() * prefix_fraction
    bucket_count = max(
        math.ceil(expected_postings / POSTINGS_PER_BUCKET), parallelism(spark)
    )

    def pack_buckets(buffer: bytearray) -> pa.RecordBatch:
        postings = np.frombuffer(buffer, POSTING_DTYPE)
        buckets = (
            postings["token"]
            + postings["line_hash"] % _count_cells(postings, cell_size)
        ) % bucket_count
        order = np.argsort(buckets)
        starts = find_run_starts(buckets[order])
        packed = [part.tobytes() for part in np.split(postings.take(order), starts[1:])]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]],
                "postings": pa.array(packed, pa.binary()),
            }
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for rows in (
            batch[part]
            for batch in _deduplicate_within_partition(batches)
            for part in slices(batch["line"])
        ):
            postings, line_indices = build_prefix_postings(
                hash_exact_words(rows["line"]), broadcast_levels.value, threshold
            )
            for name in ("line_hash", *POSITION_COLUMNS):
                postings[name] = rows[name].to_numpy()[line_indices]
            buffer += postings.tobytes()
            if len(buffer) >= FLUSH_BYTES:
                yield pack_buckets(buffer)
                buffer = bytearray()
        if buffer:
            yield pack_buckets(buffer)

    return lines.drop(DOC_KEY).mapInArrow(
        emit_postings, "bucket BIGINT, postings BINARY"
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop lines this task has already seen at an earlier position, so that frequent lines do not skew buckets."""
    earliest = {}
    for batch in batches:
        is_first = np.zeros(len(batch), bool)
        hashes, *position_columns = (
            batch[name].to_numpy().tolist() for name in ("line_hash", *POSITION_COLUMNS)
        )
        for row, (line_hash, position) in enumerate(
            zip(hashes, zip(*position_columns, strict=True), strict=True)
        ):
            if line_hash not in earliest or position < earliest[line_hash]:
                earliest[line_hash], is_first[row] = position, True
        yield batch.filter(is_first)
        if len(earliest) > MAX_CACHED_LINES:
            earliest.clear()


def _find_candidates(
    buckets: DataFrame, threshold: Threshold, cell_size: int
) -> DataFrame:
    """Return postings that have candidates (``partners``), are ``unfinished``, or were skipped by an early stop."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        postings = deduplicate_postings(
            np.frombuffer(b"".join(bucket["postings"].to_pylist()), POSTING_DTYPE)
        )
        later, earlier, stopped, skipped = find_candidate_pairs(
            postings, threshold, FIRST_CANDIDATES
        )
        unfinished = stopped | (_count_cells(postings, cell_size) > 1)
        counts = np.bincount(later, minlength=len(postings))
        candidate_hashes = postings["line_hash"][earlier[later.argsort()]]
        candidates = pa.ListArray.from_arrays(
            np.append(0, counts.cumsum()), candidate_hashes
        )
        columns = {
            name: np.ascontiguousarray(postings[name]) for name in POSTING_DTYPE.names
        }
        keep_mask = (counts > 0) | unfinished | skipped
        return pa.table(
            {**columns, "partners": candidates, "unfinished": unfinished}
        ).filter(keep_mask)

    return buckets.groupBy("bucket").applyInArrow(search_bucket, _SEARCH_RESULT_SCHEMA)


def _verify_candidates(
    search_results: DataFrame, lines: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the lines whose exact similarity to one of their initial candidates meets the threshold."""
    pairs = materialize(
        search_results.select(
            "line_hash", explode("partners").alias("partner")
        ).distinct()
    )
    word_sets = _fetch_word_sets(
        lines, pairs.select(explode(array("line_hash", "partner")).alias("line_hash"))
    )
    with_words = word_sets.renamed(words="own").attach(
        pairs, ["line_hash"], spread_by=["partner"]
    )
    joined = word_sets.renamed(line_hash="partner", words="other").attach(
        with_words, ["partner"], spread_by=["line_hash"]
    )
    return materialize(
        joined.filter(_are_similar("own", "other", threshold))
        .select("line_hash")
        .distinct()
    )


def _run_exhaustive_search(
    unresolved: DataFrame,
    postings: DataFrame,
    lines: DataFrame,
    threshold: Threshold,
    cell_size: int,
) -> DataFrame:
    """Return the unresolved lines that match any earlier line sharing one of their prefix words.

    Each line probes all cells of its words. Semi joins stop at the first match and emit no pairs, even in a large
    cluster of near duplicates.
    """
    cell_count = ceil(max_occurrences(col("level")) / cell_size)
    probes = unresolved.withColumn("cell", explode(sequence(lit(0), cell_count - 1)))
    salted_postings = postings.withColumn("cell", pmod("line_hash", cell_count))

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"own.{name}"), col(f"other.{name}")

    own_position, other_position = (
        struct(*side)
        for side in zip(
            *map(get_column_pair, (*POSITION_COLUMNS, "line_hash")), strict=True
        )
    )
    (own_size, other_size), (own_reach, other_reach) = get_column_pair(
        "size"
    ), get_column_pair("reach")
    hamming_distance = sum(
        bit_count(own.bitwiseXOR(other))
        for own, other in map(get_column_pair, ("low_bits", "high_bits"))
    )
    candidate_conditions = [
        *(own == other for own, other in map(get_column_pair, ("token", "cell"))),
        (own_size <= other_reach) & (other_size <= own_reach),
        threshold.allows(hamming_distance, own_size.cast("long") + other_size),
        (other_position < own_position)
        & (col("own.line_hash") != col("other.line_hash")),
    ]

    candidates = materialize(
        salted_postings.alias("other").join(
            probes.alias("own"), candidate_conditions, "semi"
        )
    )
    word_sets = _fetch_word_sets(
        lines, candidates.select("line_hash").union(unresolved.select("line_hash"))
    )
    own, other = (
        word_sets.attach(side, ["line_hash"], spread_by=["cell"])
        for side in (probes, candidates)
    )
    match_conditions = [
        *candidate_conditions,
        _are_similar("own.words", "other.words", threshold),
    ]
    return (
        own.alias("own")
        .join(other.alias("other"), match_conditions, "semi")
        .select("line_hash")
    )


def _fetch_word_sets(lines: DataFrame, line_hashes: DataFrame) -> LookupTable:
    """Fetch the distinct ``words`` of the given lines. The table grows with the corpus, so it is never broadcast."""
    fetched = lookup(
        lines,
        line_hashes.distinct(),
        ["line_hash"],
        spread_by=POSITION_COLUMNS,
        how="semi",
    ).select("line_hash", "line")

    def pack_word_set(word_set: Column) -> Column:
        return struct(
            size(word_set).cast("long").alias("count"),
            array_join(word_set, " ").alias("joined"),
        )

    word_sets = fetched.distinct().select(
        "line_hash", let(array_distinct(words("line")), pack_word_set).alias("words")
    )
    return LookupTable(materialize(word_sets), is_small=False)


def _are_similar(left_col: str, right_col: str, threshold: Threshold) -> Column:
    """Check whether the exact Jaccard similarity of two ``_fetch_word_sets`` columns meets the threshold."""
    overlap = size(
        array_intersect(
            split(f"{left_col}.joined", " "), split(f"{right_col}.joined", " ")
        )
    )
    total_size = col(f"{left_col}.count") + col(f"{right_col}.count")
    return threshold.allows(total_size - 2 * overlap, total_size)
