"""Approximate matching of test items in texts by word-level edit distance, run within each decontamination task."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordtide.llm.hashing import (
    NormalizedWordHasher,
    SubstringHasher,
    Words,
    decode_texts,
    hash_exact_words,
    concat_ranges,
)

# Number of piece hash bits that index the prefilter, which rejects nearly all text positions with a single lookup.
_FILTER_BITS = 22


class Match(NamedTuple):
    text: int
    item: int
    distance: int
    end: int


def find_best_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring closest to a nonempty pattern (the earliest on ties).

    Uses Myers's bit-vector algorithm (1999). Two integers encode a column of the distance matrix as its positive and
    negative vertical deltas, so each symbol of the text costs a few bit operations.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
        best = min(best, (distance, end))
    return best


class PieceIndex:
    """Pigeonhole index of test items: an item allowed k edits is split into k + 1 pieces, so one matches exactly."""

    def __init__(self, items: Words, error_rate: float):
        self._items = items
        sizes = np.diff(items.bounds)
        self._budgets = np.floor(sizes * error_rate + 1e-9).astype(np.int64)
        pieces = [
            (item_id, start, end)
            for item_id, (size, max_edits) in enumerate(
                zip(sizes.tolist(), self._budgets.tolist(), strict=True)
            )
            for start, end in pairwise(
                size * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            if size
        ]
        item_ids, starts, ends = np.array(pieces, np.int64).reshape(-1, 3).T
        hashes = SubstringHasher(items.hashes)(
            items.bounds[item_ids] + starts, items.bounds[item_ids] + ends
        )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = item_ids[order]
        self._offsets = starts[order]
        self._lengths = np.unique(ends - starts).tolist()
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[_filter_indices(hashes)] = True

    def search(self, texts: Words) -> Iterator[Match]:
        """Yield the best match for each (text, item) pair, if it is within the item's edit budget."""
        for (text_id, item_id), windows in self._windows(texts).items():
            pattern = self._items.of_text(item_id).tolist()
            words = texts.of_text(text_id)
            matches = []
            for low, high in _merge_windows(windows):
                distance, end = find_best_match(pattern, words[low:high].tolist())
                matches.append((distance, low + end))
            distance, end = min(matches)
            if distance <= self._budgets[item_id]:
                yield Match(text_id, item_id, distance, end)

    def _windows(self, texts: Words) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return the candidate windows that could contain a full match, grouped by (text, item)."""
        windows = defaultdict(list)
        for text_id, item_id, low, high in self._candidates(texts).tolist():
            windows[text_id, item_id].append((low, high))
        return windows

    def _candidates(self, texts: Words) -> np.ndarray:
        """Return a (text, item, window start, window end) row for each exact piece match."""
        candidates = [np.empty((0, 4), np.int64)]
        hasher = SubstringHasher(texts.hashes)
        for length in self._lengths:
            hashes = hasher(slice(None, -length), slice(length, None))
            positions = np.flatnonzero(self._filter[_filter_indices(hashes)])
            left, right = (
                np.searchsorted(self._hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            piece_ids, positions = concat_ranges(left, right - left), np.repeat(
                positions, right - left
            )
            item_ids = self._owners[piece_ids]
            text_ids = np.searchsorted(texts.bounds, positions, "right") - 1
            starts = positions - texts.bounds[text_ids] - self._offsets[piece_ids]
            lows = np.maximum(starts - self._budgets[item_ids], 0)
            highs = (
                starts
                + self._items.bounds[item_ids + 1]
                - self._items.bounds[item_ids]
                + self._budgets[item_ids]
            )
            candidates.append(np.column_stack([text_ids, item_ids, lows, highs]))
        return np.concatenate(candidates)


class LineIndex(PieceIndex):
    """Matches an item if a text contains all of it, or lines from it that total at least ``min_words`` words."""

    def __init__(
        self,
        items: pa.Array,
        word_hasher: NormalizedWordHasher,
        error_rate: float,
        min_words: int,
    ):
        # An item's parts are its full text and each of its lines, deduplicated by word sequence.
        part_weights = {}
        for item_id, text in enumerate(decode_texts(items)):
            parts = pa.array([text, *text.split("\n")])
            words = word_hasher(parts)
            has_full_weight = np.diff(hash_exact_words(parts).bounds) >= min_words
            has_full_weight[0] = True
            for index, is_full_weight in enumerate(has_full_weight):
                hashes = words.of_text(index)
                key = item_id, hashes.tobytes()
                part_weights[key] = max(
                    part_weights.get(key, 0),
                    min_words if is_full_weight else len(hashes),
                )
        hashes = np.frombuffer(
            b"".join(hash_bytes for _, hash_bytes in part_weights), np.uint64
        )
        bounds = np.cumsum(
            [0, *(len(hash_bytes) // hashes.itemsize for _, hash_bytes in part_weights)]
        )
        super().__init__(Words(hashes, bounds), error_rate)
        self._sources = np.array([item_id for item_id, _ in part_weights], np.int64)
        self._weights = np.array(list(part_weights.values()), np.int64)
        self._min_words = min_words

    def search(self, texts: Words) -> Iterator[Match]:
        """Yield the closest match among the item's parts for each matching (text, item) pair."""
        matches_by_pair = defaultdict(list)
        for match in super().search(texts):
            matches_by_pair[match.text, int(self._sources[match.item])].append(match)
        for (text_id, item_id), matches in matches_by_pair.items():
            if sum(self._weights[match.item] for match in matches) >= self._min_words:
                yield Match(
                    text_id,
                    item_id,
                    *min((match.distance, match.end) for match in matches)
                )

    def _candidates(self, texts: Words) -> np.ndarray:
        """Prune candidates that cannot reach ``min_words`` even if all match, since short lines are very common."""
        candidates = super()._candidates(texts)
        num_parts = len(self._sources)
        pair_keys, pair_ids = np.unique(
            candidates[:, 0] * num_parts + candidates[:, 1], return_inverse=True
        )
        text_ids, part_ids = np.divmod(pair_keys, num_parts)
        _, group_ids = np.unique(
            text_ids * num_parts + self._sources[part_ids], return_inverse=True
        )
        return candidates[
            np.bincount(group_ids, self._weights[part_ids])[group_ids[pair_ids]]
            >= self._min_words
        ]


def _filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


def _merge_windows(windows: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for low, high in sorted(windows):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged
