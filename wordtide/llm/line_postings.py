"""Per-task steps of the set-similarity join on lines: build prefix postings and search them for candidate pairs."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from wordtide.llm.hashing import Words, concat_ranges, find_run_starts
from wordtide.llm.rarity import slots

# A posting holds one word of a line's prefix, plus the line metadata that the filters need.
POSTING_DTYPE = np.dtype(
    [
        ("token", "<i4"),
        ("level", "<i1"),
        ("line_hash", "<i8"),
        ("doc_order", "<i8"),
        ("line_number", "<i4"),
        ("size", "<i4"),
        ("reach", "<i4"),
        ("low_bits", "<i8"),
        ("high_bits", "<i8"),
    ]
)

# The columns that order lines in the corpus.
POSITION_COLUMNS = ("doc_order", "line_number")

# Widths of the level and hash fields in the packed 64-bit key that sorts a slice's words by line, level and hash.
_LEVEL_BITS, _HASH_BITS = 7, 41


@dataclass(frozen=True)
class Threshold:
    """The Jaccard similarity threshold ``shared / united``. Its checks accept NumPy arrays and Spark columns."""

    shared: int
    united: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0.01 <= similarity <= 1:
            raise ValueError(
                f"The similarity must lie between 0.01 and 1, not {similarity}."
            )
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap (length filter)."""
        return -(-size.astype(np.int64) * self.shared // self.united)

    def reach(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares no word before ``position`` (positional filter)."""
        return (
            size * self.united - position * (self.united + self.shared)
        ) // self.shared

    def allows[Numbers](self, distance: Numbers, total_size: Numbers) -> Numbers:
        """Check whether two sets meet the threshold, given a symmetric difference of ``distance`` words."""
        return distance * (self.united + self.shared) <= total_size * (
            self.united - self.shared
        )


class CandidateSearchResult(NamedTuple):
    """Candidate pairs as posting indices, with masks for searches that stopped early and the postings they skipped."""

    later: np.ndarray
    earlier: np.ndarray
    stopped: np.ndarray
    left_out: np.ndarray


def build_prefix_postings(
    words: Words, levels: np.ndarray, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix postings, with line hash and position unset, and the line index of each posting.

    Every line must contain a word. A line's distinct words are ordered rarest first, and its prefix is the first
    ``size - minimum overlap + 1`` of them, so similar lines always share a prefix word. Words that occur only once in
    the corpus need no posting.
    """
    keys = (words.owners() << _LEVEL_BITS | levels[slots(words.hashes)]).astype(
        np.uint64
    ) << _HASH_BITS
    keys = np.sort(keys | (words.hashes & (2**_HASH_BITS - 1)))
    keys = keys[find_run_starts(keys)]
    starts = find_run_starts(keys >> (_LEVEL_BITS + _HASH_BITS))
    sizes = np.diff(starts, append=len(keys))

    prefix_lengths = sizes - threshold.smallest_partner(sizes) + 1
    positions = concat_ranges(starts, prefix_lengths)
    line_indices = np.repeat(np.arange(len(starts)), prefix_lengths)
    word_levels = keys[positions] >> _HASH_BITS & (2**_LEVEL_BITS - 1)
    is_repeated = word_levels > 0
    positions = positions[is_repeated]
    line_indices = line_indices[is_repeated]

    postings = np.zeros(len(positions), POSTING_DTYPE)
    postings["token"] = keys[positions] & (2**31 - 1)
    postings["level"] = word_levels[is_repeated]
    postings["size"] = sizes[line_indices]
    postings["reach"] = threshold.reach(
        sizes[line_indices], positions - starts[line_indices]
    )
    # Each word flips one of 128 bits, so Hamming distance never exceeds the symmetric difference (Sandes et al., 2020).
    for name, in_half in (("low_bits", ~keys >> 6 & 1), ("high_bits", keys >> 6 & 1)):
        postings[name] = np.bitwise_xor.reduceat(in_half << (keys & 63), starts).view(
            np.int64
        )[line_indices]
    return postings, line_indices


def deduplicate_postings(postings: np.ndarray) -> np.ndarray:
    """Deduplicate postings by line hash and token, keeping the earliest occurrence."""
    keys = postings["line_hash"] ^ postings["token"]
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    counts = np.diff(starts, append=len(order))
    tied = concat_ranges(starts[counts > 1], counts[counts > 1])
    duplicates = order[tied]
    order[tied] = duplicates[
        np.lexsort(
            [postings[name][duplicates] for name in reversed(POSITION_COLUMNS)]
            + [keys[duplicates]]
        )
    ]
    return postings.take(order[starts])


def find_candidate_pairs(
    postings: np.ndarray, threshold: Threshold, wanted: int
) -> CandidateSearchResult:
    """For each posting, find up to ``wanted`` earlier postings with the same token that pass all filters.

    Postings are sorted by token and size, so each one scans only the range of compatible sizes.
    Stopping early keeps the cost linear for clusters of near duplicates.
    """
    keys = postings["token"].astype(np.int64) << 32 | postings["size"]
    order = np.argsort(keys)
    keys = keys[order]
    size, max_match_size = (
        postings[name][order].astype(np.int64) for name in ("size", "reach")
    )
    bitmaps = [
        postings[name][order].view(np.uint64) for name in ("low_bits", "high_bits")
    ]

    probes = np.arange(len(keys))
    cursors = np.searchsorted(keys, keys - size + threshold.smallest_partner(size))
    ends = np.searchsorted(keys, keys - size + max_match_size, side="right")
    candidate_counts = np.zeros(len(keys), np.int64)
    stops = ends.copy()
    pairs = [np.empty((2, 0), np.int64)]
    while len(probes):
        at_limit = candidate_counts[probes] >= wanted
        stops[probes[at_limit]] = cursors[at_limit]
        is_active = cursors < stops[probes]
        probes = probes[is_active]
        cursors = cursors[is_active]

        is_eligible = (probes != cursors) & (size[probes] <= max_match_size[cursors])
        later, earlier = probes[is_eligible], cursors[is_eligible]
        hamming_distance = sum(
            np.bitwise_count(bits[later] ^ bits[earlier]).astype(np.int64)
            for bits in bitmaps
        )
        if (
            is_candidate := threshold.allows(
                hamming_distance, size[later] + size[earlier]
            )
        ).any():
            is_candidate[is_candidate] = _precedes(
                postings, order[earlier[is_candidate]], order[later[is_candidate]]
            )
            candidate_counts[later[is_candidate]] += 1
            pairs.append(order[np.stack([later[is_candidate], earlier[is_candidate]])])
        cursors = cursors + 1

    stopped_early = stops < ends
    opened, closed = (
        np.bincount(bounds[stopped_early], minlength=len(keys) + 1)
        for bounds in (stops, ends)
    )
    inverse_order = np.argsort(order)
    skipped = np.cumsum(opened - closed)[inverse_order] > 0
    return CandidateSearchResult(
        *np.concatenate(pairs, axis=1), stopped_early[inverse_order], skipped
    )


def _precedes(postings: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether ``left`` precedes ``right`` by line position, breaking ties by hash when two texts share an id."""
    result = np.zeros(len(left), bool)
    for name in reversed((*POSITION_COLUMNS, "line_hash")):
        left_values = postings[name][left]
        right_values = postings[name][right]
        result = (left_values < right_values) | ((left_values == right_values) & result)
    return result
