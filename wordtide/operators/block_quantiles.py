"""Executor-side computation of running quantiles, in a single pass over a sorted block.

Spark's ``percentile`` over an expanding window frame re-sorts its values for every row. This pass costs
O(log distinct values) per row instead, and keeps only one chunk of rows and one histogram in memory.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

# An event adds VALUE to its group's multiset WEIGHT times, or removes it if WEIGHT is negative. Events
# flagged with EMIT produce an output row describing the multiset after the event is applied.
VALUE = "_value"
WEIGHT = "_weight"
EMIT = "_emit"
VALUE_COUNT = "value_count"

CHUNK_ROWS = 16_384


def scan_block(
    batches: Iterator[pa.RecordBatch],
    within: Sequence[str],
    quantiles: Mapping[str, float],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``EMIT`` rows with running counts and quantiles. Events must be sorted by group, then by sort key."""
    scanner = _QuantileScanner(within, quantiles)
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        # Chunks at least as large as the carried-over histogram keep the total cost near linear.
        if buffered_rows >= max(CHUNK_ROWS, len(scanner.open_values)):
            yield scanner.advance(pa.concat_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield scanner.advance(pa.concat_batches(buffer))


class _QuantileScanner:
    """Processes chunks sequentially, carrying the histogram of each chunk's last group over to the next chunk."""

    def __init__(self, within: Sequence[str], quantiles: Mapping[str, float]):
        self.within = within
        self.quantiles = quantiles
        self.open_group = None
        self.open_values = self.open_weights = np.empty(0, np.int64)

    def advance(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        carry_size = (
            len(self.open_values) if self._group_at(chunk, 0) == self.open_group else 0
        )
        values = np.concatenate(
            [self.open_values[:carry_size], chunk[VALUE].to_numpy()]
        )
        weights = np.concatenate(
            [self.open_weights[:carry_size], chunk[WEIGHT].to_numpy()]
        )
        unique_values, codes = np.unique(values, return_inverse=True)
        group_starts = self._group_starts(chunk)
        group_starts[group_starts > 0] += carry_size

        emit_indices = np.flatnonzero(chunk[EMIT].to_numpy(zero_copy_only=False))
        starts = group_starts[emit_indices]
        ends = emit_indices + carry_size + 1
        cumulative_weights = _prefix_sums(weights)
        counts = cumulative_weights[ends] - cumulative_weights[starts]
        fractional_ranks = np.outer(list(self.quantiles.values()), counts - 1)
        ranks = np.stack(
            [np.floor(fractional_ranks), np.ceil(fractional_ranks)]
        ).astype(np.int64)
        lower, upper = unique_values[
            select_by_rank(codes, weights, starts, ends, ranks)
        ].astype(np.float64)

        result = chunk.drop_columns([VALUE, WEIGHT, EMIT]).take(emit_indices)
        result = result.append_column(VALUE_COUNT, pa.array(counts))
        for name, quantile in zip(
            self.quantiles, lower + (upper - lower) * (fractional_ranks - ranks[0])
        ):
            result = result.append_column(name, pa.array(quantile))

        histogram = np.zeros(len(unique_values), np.int64)
        np.add.at(histogram, codes[group_starts[-1] :], weights[group_starts[-1] :])
        self.open_group = self._group_at(chunk, -1)
        self.open_values, self.open_weights = (
            unique_values[histogram != 0],
            histogram[histogram != 0],
        )
        return result

    def _group_at(self, chunk: pa.RecordBatch, row_index: int) -> list:
        return [chunk[name][row_index].as_py() for name in self.within]

    def _group_starts(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Return, for each row, the index of its group's first row in the chunk."""
        is_group_start = np.zeros(chunk.num_rows, bool)
        for name in self.within:
            labels = (
                chunk[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            is_group_start[1:] |= labels[1:] != labels[:-1]
        return np.maximum.accumulate(np.arange(chunk.num_rows) * is_group_start)


def select_by_rank(
    codes: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Find the code at each 0-based rank in the weighted multiset ``codes[start:end]``.

    All queries run in one vectorized wavelet matrix traversal. Each level determines one bit of every result,
    then stably partitions the codes by that bit (zeros first) and remaps the query ranges.
    """
    selected_codes = np.zeros_like(ranks)
    for bit in reversed(range(int(codes.max()).bit_length())):
        is_zero = codes & (1 << bit) == 0
        zero_counts = _prefix_sums(is_zero)
        zero_weights = _prefix_sums(weights * is_zero)
        left_weight = zero_weights[ends] - zero_weights[starts]
        is_set = ranks >= left_weight
        selected_codes = selected_codes * 2 + is_set
        ranks = ranks - left_weight * is_set
        zero_starts = zero_counts[starts]
        zero_ends = zero_counts[ends]
        starts = np.where(is_set, zero_counts[-1] + starts - zero_starts, zero_starts)
        ends = np.where(is_set, zero_counts[-1] + ends - zero_ends, zero_ends)
        permutation = np.argsort(~is_zero, kind="stable")
        codes = codes[permutation]
        weights = weights[permutation]
    return selected_codes


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(amounts, dtype=np.int64, include_initial=True)
