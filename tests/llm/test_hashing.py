"""Test that word and substring hashes are independent of the surrounding text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from wordtide.llm.hashing import (
    SLICE_BYTES,
    NormalizedWordHasher,
    decode_texts,
    hash_exact_words,
    slices,
)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab\x00\xe9\U0001f600\xa0\x1c \t\n\x0b\x0c\r", max_size=12),
        max_size=5,
    )
)
def test_exact_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_exact_words(pa.array(texts, pa.string()))
    pairs = {
        pair
        for n, text in enumerate(texts)
        for pair in zip(plain.words(text), hashes.of_text(n), strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_normalized_hasher_ignores_case_and_punctuation_and_splits_han_characters():
    texts = [
        "\u201c\xc9t\xe9,\xa0R2D2!\u201d\u4e2d\u6587",
        "\xe9t\xe9 r2d2 \u4e2d \u6587",
        "?!",
        None,
    ]
    hashes = NormalizedWordHasher()(pa.array(texts))
    assert hashes.bounds.tolist() == [0, 4, 8, 8, 8]
    assert hashes.of_text(0).tolist() == hashes.of_text(1).tolist()


def test_slices_cover_batch_in_order():
    texts = pa.array(["a" * 3 * SLICE_BYTES, None, *["b" * 1000] * 200])
    assert [
        text for batch_slice in slices(texts) for text in texts[batch_slice].to_pylist()
    ] == texts.to_pylist()
    assert len(list(slices(texts))) > 3
    assert list(slices(texts[:0])) == []


def test_replaces_invalid_utf8_bytes():
    # Synthetic input with deliberately invalid UTF-8.
    assert decode_texts(pa.array([b"a\xff", None]).view(pa.string())) == ["a\ufffd", ""]
