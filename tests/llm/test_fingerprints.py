"""Test closed syncmer selection and fingerprint-based detection of overlap between texts."""

import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.samples import assert_extra_columns_preserved, documents
from wordtide.llm.fingerprints import (
    SCHEME,
    compare_texts,
    fingerprint,
    likeness,
    find_shared_passages,
)
from wordtide.llm.hashing import SubstringHasher, code_points
from wordtide.llm.syncmers import Anchors, ClosedSyncmers


def random_text(seed, length):
    return "".join(
        random.Random(seed).choices(
            string.ascii_lowercase + " \xe9\U0001f600", k=length
        )
    )


def hash_substring(substring):
    return SubstringHasher(code_points(substring) + 1)([0], [len(substring)])[0]


@settings(deadline=None)
@given(
    st.text("ab\U0001f600", min_size=30, max_size=60),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_selects_kmers_whose_minimum_smer_is_first_or_last(text, s, max_offset):
    def is_closed_syncmer(kmer):
        smer_hashes = [
            hash_substring(kmer[start : start + s]) for start in range(max_offset + 1)
        ]
        return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])

    k = s + max_offset
    expected = [
        start
        for start in range(len(text) - k + 1)
        if is_closed_syncmer(text[start : start + k])
    ]
    assert ClosedSyncmers(k, s).anchors(text).places.tolist() == expected


def test_anchors_are_context_independent_with_bounded_gaps_after_serialization():
    text, offset = random_text(1, 100_000), 1234
    full = Anchors.decode(SCHEME.anchors(text).encode())
    suffix = SCHEME.anchors(text[offset:])
    assert (
        full.places[full.places >= offset] - offset
    ).tolist() == suffix.places.tolist()
    assert full.hashes[full.places >= offset].tolist() == suffix.hashes.tolist()
    assert np.diff(full.places).max() <= SCHEME.k - SCHEME.s
    assert len(full.places) / len(text) == pytest.approx(
        2 / (SCHEME.k - SCHEME.s + 1), rel=0.05
    )


def test_short_texts_are_similar_to_edited_variants_after_serialization():
    for length in range(4, 130):
        text, overlap = random_text(length, length), length - length // 4
        for variant in (
            text[: max(overlap, 4)],
            text[:overlap].ljust(length, "#"),
            text[-overlap:].rjust(length, "#"),
        ):
            original, edited = (
                Anchors.decode(SCHEME.anchors(value).encode())
                for value in (text, variant)
            )
            assert SCHEME.likeness(original, edited) > 0.4
            assert any(
                start == other_start
                for start, other_start, _ in SCHEME.passages(original, edited)
            )
        assert (
            SCHEME.likeness(
                original, SCHEME.anchors(random_text(1000 + length, length))
            )
            == 0
        )


def test_text_shares_anchor_with_its_second_half_at_every_length():
    for length in range(7, 240):
        text = random_text(length, length)
        assert (
            SCHEME.likeness(SCHEME.anchors(text), SCHEME.anchors(text[length // 2 :]))
            > 0
        )


def test_rejects_invalid_syncmer_lengths():
    with pytest.raises(ValueError, match="k must exceed"):
        ClosedSyncmers(k=8, s=8)


def test_locates_reordered_passages_in_both_texts(spark):
    first = random_text(2, 500)
    second = random_text(3, 300)
    docs = documents(
        spark,
        [(1, first + second, second + random_text(4, 100) + first), (2, first, None)],
        other="string",
    )
    passages_df = docs.select(
        "doc_id", find_shared_passages(fingerprint("text"), fingerprint("other"))
    )
    (_, passages), (_, null_text_passages) = sorted(passages_df.collect())
    assert [passage.other_start - passage.start for passage in passages] == [400, -500]
    assert [passage.length for passage in passages] == pytest.approx(
        [500, 300], abs=2 * (SCHEME.k - SCHEME.s)
    )
    assert null_text_passages == []


def test_similarity_matches_overlap_ratio_for_edge_cases(spark):
    text = random_text(5, 4000)
    long_text = random_text(6, 400_000)
    cases = [
        *[(text, text, 1.0)] * 2,
        (text, text[:3000] + random_text(7, 1000), 0.75),
        (text, random_text(8, 4000), 0.0),
        (long_text, random_text(9, 200_000) + long_text[200_000:], 0.5),
        ("a" * 90_000, "a" * 10_000, 0.2),
        ("tiny", "tiny", 1.0),
        ("tiny", "tin", 0.0),
        (None, "", 1.0),
        (text, None, 0.0),
    ]
    docs = documents(
        spark, [(None, *case) for case in cases], other="string", share="double"
    )
    compared_df = compare_texts(docs, {"twin": "other"})
    result = compared_df.withColumns(
        {
            "alone": fingerprint("text"),
            "stored": likeness("fingerprint", "twin_fingerprint"),
        }
    )
    table = result.toArrow()
    assert table["near_twin"].to_pylist() == pytest.approx(
        table["share"].to_pylist(), abs=0.01
    )
    assert_rows_equal(
        table.select(["fingerprint", "near_twin"]),
        collect_tuples(table.select(["alone", "stored"])),
    )
    assert_extra_columns_preserved(table, replaced="fingerprint")


def test_empty_input_returns_no_rows(spark):
    assert compare_texts(documents(spark, []), {"same": "text"}).collect() == []
