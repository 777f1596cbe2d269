"""Test that candidate filtering and bit-parallel search find the same matches as the full edit distance matrix."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.samples import read_rows
from wordtide.llm import queries
from wordtide.llm.decontamination import (
    decontaminate,
    find_contamination,
    with_lines_as_items,
)
from wordtide.llm.edit_search import find_best_match

# A synthetic benchmark item.
QUESTION = "Which ferry leaves the northern harbour first on a foggy morning?"


def benchmark(spark, items):
    return create_df(spark, items, item_id="int64", text="string")


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (symbol != pattern_symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_search_matches_edit_distance_matrix(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize(("tenths", "block_bytes"), [(0, 10**6), (2, 600), (5, 10**6)])
def test_finds_contamination_within_max_edit_distance(spark, tenths, block_bytes):
    rng = random.Random(tenths)
    items = list(
        enumerate(
            generate_text(rng, length, vocabulary=200)
            for length in (1, 4, 5, 9, 10, 14, 25, 70)
        )
    )

    def generate_contaminated_text(item):
        edited_item = apply_random_edits(
            rng, item, rng.randrange(2 + item.count(" ") // 2)
        )
        return f"{generate_text(rng, rng.choice([0, 20]), 200)} {edited_item} {generate_text(rng, rng.choice([0, 20]), 200)}"

    rows = [
        (doc_id, generate_contaminated_text(rng.choice(items)[1]))
        for doc_id in range(120)
    ]
    pairs = (
        (doc_id, item_id, item.split(), text.split())
        for doc_id, text in rows
        for item_id, item in items
    )
    distances = (
        (doc_id, item_id, *reference_best_match(item, text), len(item))
        for doc_id, item_id, item, text in pairs
    )
    expected = [
        match for *match, num_words in distances if match[2] <= num_words * tenths // 10
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), tenths / 10, block_bytes
    )
    assert len(expected) > 20
    assert_rows_equal(matches_df.drop("doc_key"), expected)


def test_drops_only_contaminated_rows(spark, as_if_large):
    first_half = QUESTION[:32]
    second_half = QUESTION[32:]
    clean = [
        (None, "Nothing."),
        (1, None),
        (2, ""),
        (3, first_half),
        (3, second_half),
        (4, "twice"),
        (4, "twice"),
    ]
    reformatted = QUESTION.upper().replace(" ", "!!\n")
    contaminated = [
        (None, reformatted),
        (3, QUESTION.replace("northern", "old")),
        *[(5, "word " * 300_000 + QUESTION)] * 2,
    ]
    items = benchmark(spark, [(None, QUESTION), (None, QUESTION), (1, None), (2, "?")])
    result = decontaminate(documents(spark, clean + contaminated), items).toArrow()
    assert_extra_columns_preserved(result)
    assert_rows_equal(result.select(["doc_id", "text"]), clean)


def test_with_lines_as_items_matches_long_lines_individually(spark):
    items = benchmark(spark, [(7, f"{QUESTION}\nThe red one.\nThe blue one.")])
    docs = documents(spark, [(1, QUESTION), (2, "The red one.")])
    assert find_contamination(docs, items).collect() == []
    assert_rows_equal(
        find_contamination(docs, with_lines_as_items(items)).select(
            "doc_id", "item_id"
        ),
        [(1, 7)],
    )


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).collect()
        == []
    )


def test_finds_verbatim_contamination_in_stored_documents_with_few_extra_matches(
    spark, medium_tables
):
    items = [row["text"] for row in read_rows(medium_tables, "benchmark")]
    results_by_id = {
        row.doc_id: row
        for row in queries.benchmark_decontamination(spark, medium_tables).collect()
    }
    docs = read_rows(medium_tables, "documents")
    verbatim_ids = {
        row["doc_id"] for row in docs if any(item in row["text"] for item in items)
    }
    assert len(results_by_id) == len(docs)
    assert {results_by_id[doc_id].distance for doc_id in verbatim_ids} == {0}
    assert sum(row.contaminated for row in results_by_id.values()) <= 1.2 * len(
        verbatim_ids
    )
