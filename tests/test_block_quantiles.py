"""Test the per-task running quantile scan against quantiles recomputed for every prefix."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordtide.operators import block_quantiles
from wordtide.operators.block_quantiles import (
    EMIT,
    VALUE,
    VALUE_COUNT,
    WEIGHT,
    scan_block,
)

STEPS = st.lists(
    st.tuples(st.integers(-6, 6), st.integers(-2, 3), st.booleans()), max_size=25
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(st.sampled_from([None, "", "en"]), STEPS),
    st.floats(0, 1),
    st.integers(1, 30),
)
def test_running_quantiles_match_numpy_with_inserts_and_deletes(
    steps_by_group, fraction, chunk_rows
):
    events, expected = [], []
    for group, steps in steps_by_group.items():
        multiset = []
        for value, weight, emit in steps:
            new_count = max(multiset.count(value) + weight, 0)
            delta = new_count - multiset.count(value)
            multiset = [item for item in multiset if item != value] + [
                value
            ] * new_count
            events.append(
                {
                    "group": group,
                    VALUE: value,
                    WEIGHT: delta,
                    EMIT: emit and bool(multiset),
                }
            )
            if events[-1][EMIT]:
                expected.append(
                    (
                        group,
                        len(multiset),
                        pytest.approx(np.quantile(multiset, fraction)),
                    )
                )

    schema = pa.schema(
        {"group": pa.string(), VALUE: pa.int64(), WEIGHT: pa.int64(), EMIT: pa.bool_()}
    )
    batches = pa.Table.from_pylist(events, schema).to_batches(max_chunksize=chunk_rows)
    with patch.object(block_quantiles, "CHUNK_ROWS", chunk_rows):
        rows = [
            row
            for batch in scan_block(iter(batches), ["group"], {"q": fraction})
            for row in batch.to_pylist()
        ]
    assert [(row["group"], row[VALUE_COUNT], row["q"]) for row in rows] == expected
