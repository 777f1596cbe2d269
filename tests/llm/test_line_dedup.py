"""Test that the prefix-filtered similarity join removes the same lines as a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests import plain
from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.samples import read_rows
from wordtide.llm import queries
from wordtide.llm.hashing import hash_exact_words
from wordtide.llm.line_dedup import dedup_lines
from wordtide.llm.line_postings import (
    Threshold,
    find_candidate_pairs,
    build_prefix_postings,
)
from wordtide.llm.rarity import SLOT_BITS


def are_similar(left, right, threshold):
    overlap = len(left & right)
    return (
        overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def brute_force_dedup_lines(rows, similarity):
    """Return the document ID, deduplicated text and removed line indices for each row."""
    threshold = Fraction(str(similarity))
    seen_word_sets = []
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), []
        for index, words in enumerate(set(plain.words(line)) for line in lines):
            if words and any(
                are_similar(words, seen_words, threshold)
                for seen_words in seen_word_sets
            ):
                removed.append(index)
            seen_word_sets.append(words)
        results[doc_id] = (
            text
            and "\n".join(
                line for index, line in enumerate(lines) if index not in removed
            ),
            removed,
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def generate_skewed_corpus(seed):
    """Generate lines at varying edit distances from a few base lines, with about a third derived from just one."""
    rng = random.Random(seed)
    base_lines = [
        generate_text(rng, length, vocabulary=300)
        for length in (1, 2, 4, 5, 9, 10, 20, 40, 400)
    ]
    base_lines += [generate_text(rng, 30)] * 4

    def generate_line():
        base_line = rng.choice(base_lines)
        return apply_random_edits(
            rng, base_line, rng.randrange(2 + base_line.count(" ") // 3)
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(4)))
        for doc_id in rng.sample(range(-500, 500), 150)
    ]


@pytest.mark.parametrize(
    ("similarity", "cell_size"), [(0.8, 10_000), (0.5, 16), (1.0, 16)]
)
def test_matches_brute_force_on_near_duplicate_clusters(spark, similarity, cell_size):
    rows = generate_skewed_corpus(cell_size)
    result = dedup_lines(documents(spark, rows), similarity, cell_size)
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines"),
        brute_force_dedup_lines(rows, similarity),
    )


def test_matches_brute_force_on_edge_case_rows(spark, as_if_large):
    long_line = " ".join(f"u{i}" for i in range(60_000))
    rows = [
        (None, "a b c d e\nonly here"),
        (1, "a b c d\n\n \t\n\nd  c\tb a\r\nA B C D"),
        *[(2, "repeated row\nrepeated row")] * 3,
        (3, None),
        (4, ""),
        (5, long_line),
        (6, f"{long_line} tail\n"),
        (7, "p q r s\np q r s t\nq r s t"),
        (8, "many\n" * 3000),
    ]
    result = dedup_lines(documents(spark, rows)).toArrow()
    assert_extra_columns_preserved(result)
    assert_rows_equal(
        result.select(["doc_id", "text", "removed_lines"]),
        brute_force_dedup_lines(rows, 0.8),
    )


def test_limits_candidates_per_line_in_large_cluster():
    common_prefix = " ".join(f"c{i}" for i in range(30))
    word_hashes = hash_exact_words(
        pa.array([f"{common_prefix} own{i}" for i in range(400)])
    )
    postings, line_indices = build_prefix_postings(
        word_hashes, np.ones(2**SLOT_BITS, np.int8), Threshold.of(0.8)
    )
    postings["doc_order"] = line_indices
    later, earlier, truncated, _ = find_candidate_pairs(
        postings, Threshold.of(0.8), wanted=2
    )
    assert len(later) <= 2 * len(postings)
    assert (line_indices[earlier] < line_indices[later]).all()
    assert set(line_indices[later]) == set(range(1, 400))
    assert set(line_indices[truncated]) >= set(range(10, 400))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_rejects_out_of_range_similarity(spark):
    with pytest.raises(ValueError, match="similarity"):
        dedup_lines(documents(spark, []), similarity=0)


def test_matches_brute_force_on_stored_documents(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    expected = [
        (*doc, len(removed), ",".join(map(str, removed)))
        for *doc, removed in brute_force_dedup_lines(rows, 0.8)
    ]
    assert_rows_equal(queries.line_dedup(spark, small_tables), expected)
