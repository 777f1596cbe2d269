"""Document fingerprints based on closed syncmers, for measuring text similarity and locating shared passages.

A fingerprint is a string that encodes a text's anchors and their positions. It can be stored and compared without the
original text. All operations are row-wise and need no shuffle, so IDs and duplicate rows do not affect the results.
Null text is treated as empty, and the fingerprint of an empty text is the empty string.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wordtide.llm.hashing import decode_texts, slices
from wordtide.llm.syncmers import Anchors, ClosedSyncmers

SCHEME = ClosedSyncmers()


def fingerprint(text: Column | str, scheme: ClosedSyncmers = SCHEME) -> Column:
    """Return the fingerprint of the full text. Identical texts have identical fingerprints."""

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        strings = (
            text for chunk in slices(texts) for text in decode_texts(texts[chunk])
        )
        return pa.array(
            [scheme.anchors(text).encode() for text in strings], pa.string()
        )

    return fingerprint_udf(text)


def likeness(
    left: Column | str, right: Column | str, scheme: ClosedSyncmers = SCHEME
) -> Column:
    """Return the similarity of two fingerprints as the fraction of shared text, from 0 to 1; 1 if both are empty."""

    @arrow_udf("double")
    def similarity_udf(left_fps: pa.Array, right_fps: pa.Array) -> pa.Array:
        return pa.array(
            map(scheme.likeness, _decode_anchors(left_fps), _decode_anchors(right_fps)),
            pa.float64(),
        )

    return similarity_udf(left, right)


def find_shared_passages(
    left: Column | str, right: Column | str, scheme: ClosedSyncmers = SCHEME
) -> Column:
    """Return the passages shared by two fingerprinted texts, as ``(start, other_start, length)`` in code points.

    A passage spans its first anchor to the end of its last. Identical texts of 1 to 3 code points get length ``k``.
    """

    @arrow_udf("array<struct<start: long, other_start: long, length: long>>")
    def shared_passages_udf(left_fps: pa.Array, right_fps: pa.Array) -> pa.Array:
        dtype = pa.struct(dict.fromkeys(("start", "other_start", "length"), pa.int64()))
        return pa.array(
            map(scheme.passages, _decode_anchors(left_fps), _decode_anchors(right_fps)),
            pa.list_(dtype),
        )

    return shared_passages_udf(left, right)


def compare_texts(
    df: DataFrame, other_columns: Mapping[str, str], scheme: ClosedSyncmers = SCHEME
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with the row's other text columns in a single pass.

    ``other_columns`` maps names to text columns. Each entry adds ``<name>_fingerprint`` and the similarity score
    ``near_<name>``. Existing columns with these names are overwritten, and all others are preserved.
    """
    types = {"fingerprint": "string"}
    for name in other_columns:
        types |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}

    def compare_row(text: str, *other_texts: str) -> tuple:
        anchors = scheme.anchors(text)
        comparisons = (
            (other.encode(), scheme.likeness(anchors, other))
            for other in map(scheme.anchors, other_texts)
        )
        return sum(comparisons, start=(anchors.encode(),))

    @arrow_udf(", ".join(f"`{name}` {dtype}" for name, dtype in types.items()))
    def compare_udf(*columns: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {name: pa.type_for_alias(dtype) for name, dtype in types.items()}
        )
        results = (
            map(compare_row, *(decode_texts(texts[chunk]) for texts in columns))
            for chunk in slices(columns[0])
        )
        return pa.concat_arrays([pa.array(rows, result_type) for rows in results])

    compared = df.withColumn(
        "fingerprint", compare_udf("text", *other_columns.values())
    )
    return compared.withColumns({name: col("fingerprint")[name] for name in types})


def _decode_anchors(fingerprints: pa.Array) -> Iterator[Anchors]:
    return (Anchors.decode(encoded.as_py()) for encoded in fingerprints)
