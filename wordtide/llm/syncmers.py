"""Closed syncmer (Edgar, 2021) fingerprints for finding passages shared by two texts."""

import base64
from dataclasses import dataclass

import numpy as np

from wordtide.llm.hashing import SubstringHasher, code_points, find_run_starts

# Serialized anchor layout: a delta-encoded position and 40 bits of the hash.
_STORED_BYTES, _HASH_BITS = 6, 40
# Long texts are processed in chunks of this many k-mers. Selection is context-free, so chunking cannot change results.
_KMERS_PER_CHUNK = 2**14
# Additional (k, s) scales for progressively shorter texts. The last one selects every k-mer.
_FINER_SCALES = ((12, 4), (6, 3), (3, 2))
_SCALE_SEPARATOR = "."
# Texts no longer than the finest k are too short for partial matches and only match exact duplicates.
_FINEST_K = _FINER_SCALES[-1][0]


@dataclass(frozen=True)
class Anchors:
    """The selected k-mers of a text, sorted by position. Short texts also have anchors at a ``finer`` scale."""

    places: np.ndarray
    hashes: np.ndarray
    finer: "Anchors | None" = None

    @classmethod
    def decode(cls, fingerprint: str | None) -> "Anchors":
        encoded, _, finer = (fingerprint or "").partition(_SCALE_SEPARATOR)
        packed = np.frombuffer(base64.b64decode(encoded), np.uint8).reshape(
            -1, _STORED_BYTES
        )
        padded = np.zeros((len(packed), 8), np.uint8)
        padded[:, :_STORED_BYTES] = packed
        values = padded.view("<i8").ravel()
        return cls(
            np.cumsum(values >> _HASH_BITS),
            values & (2**_HASH_BITS - 1),
            cls.decode(finer) if finer else None,
        )

    def encode(self) -> str:
        """Serialize to base64, eight characters per anchor, appending any finer scales after a separator."""
        values = (np.diff(self.places, prepend=0) << _HASH_BITS | self.hashes).astype(
            "<i8"
        )
        encoded = base64.b64encode(
            values.view(np.uint8).reshape(-1, 8)[:, :_STORED_BYTES].tobytes()
        ).decode()
        return (
            encoded + _SCALE_SEPARATOR + self.finer.encode() if self.finer else encoded
        )


@dataclass(frozen=True)
class ClosedSyncmers:
    """Selects the k-mers (substrings of ``k`` code points) whose first or last s-mer has the minimum hash.

    Selection depends only on the k-mer itself, so an edit affects only the anchors it overlaps. About 2 in
    ``k - s + 1`` positions are selected, at most ``k - s`` apart, so texts with a common substring of ``2k - s - 1``
    code points are guaranteed to share an anchor.

    Texts shorter than twice that length also get anchors at a finer scale, recursively down to ``k = 3``. Two texts are
    compared at their finest common scale, so they share an anchor if a common substring covers half of the longer text
    and at least three code points. Texts of up to three code points only match exact duplicates.
    """

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if self.s < 1 or not 1 <= self.k - self.s <= 255:
            raise ValueError(
                f"k must exceed a positive s by 1 to 255, but k is {self.k} and s is {self.s}."
            )

    def anchors(self, text: str) -> Anchors:
        """Return a text's anchors. A non-empty text too short to have any gets one anchor for the whole text."""
        points = code_points(text) + 1
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for start in range(0, len(points) - self.k + 1, _KMERS_PER_CHUNK):
            hasher = SubstringHasher(
                points[start : start + _KMERS_PER_CHUNK + self.k - 1]
            )
            smer_hashes = hasher(slice(None, -self.s), slice(self.s, None))
            minima = _window_minima(smer_hashes, self.k - self.s + 1)
            selected = np.flatnonzero(
                (smer_hashes[: len(minima)] == minima)
                | (smer_hashes[-len(minima) :] == minima)
            )
            positions.append(start + selected)
            hashes.append(hasher(selected, selected + self.k))
        if len(points) and not any(map(len, positions)):
            positions = [np.zeros(1, np.int64)]
            hashes = [SubstringHasher(points)(slice(1), slice(-1, None))]
        is_short = _FINEST_K < len(points) < 2 * (2 * self.k - self.s - 1)
        finer = scheme.anchors(text) if is_short and (scheme := self._finer()) else None
        return Anchors(
            np.concatenate(positions),
            (np.concatenate(hashes) >> (64 - _HASH_BITS)).view(np.int64),
            finer,
        )

    def likeness(self, left: Anchors, right: Anchors) -> float:
        """Return the similarity of two texts: code points covered by matched anchors over those covered by any."""
        if left.finer and right.finer:
            return self._finer().likeness(left.finer, right.finer)
        if not len(left.places) and not len(right.places):
            return 1.0
        matched_coverage = sum(
            self._covered(np.sort(positions))
            for positions in _match_anchor_positions(left, right)
        )
        return matched_coverage / (
            self._covered(left.places) + self._covered(right.places)
        )

    def passages(self, left: Anchors, right: Anchors) -> list[tuple[int, int, int]]:
        """Merge contiguous anchor matches with the same relative offset into ``(left_start, right_start, length)``."""
        if left.finer and right.finer:
            return self._finer().passages(left.finer, right.finer)
        left_pos, right_pos = _match_anchor_positions(left, right)
        if not len(left_pos):
            return []
        order = np.lexsort((left_pos, right_pos - left_pos))
        left_pos = left_pos[order]
        right_pos = right_pos[order]
        starts = find_run_starts(
            right_pos - left_pos,
            np.cumsum(np.diff(left_pos, prepend=left_pos[0]) > self.k),
        )
        lengths = np.maximum.reduceat(left_pos, starts) - left_pos[starts] + self.k
        return sorted(
            zip(
                left_pos[starts].tolist(),
                right_pos[starts].tolist(),
                lengths.tolist(),
                strict=True,
            )
        )

    def _finer(self) -> "ClosedSyncmers | None":
        return next(
            (ClosedSyncmers(k, s) for k, s in _FINER_SCALES if k < self.k), None
        )

    def _covered(self, positions: np.ndarray) -> int:
        return (
            int(np.minimum(positions[1:] - positions[:-1], self.k).sum()) + self.k
            if len(positions)
            else 0
        )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding-window minimum over ``width`` values, doubling the window on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _match_anchor_positions(
    left: Anchors, right: Anchors
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each anchor's n-th occurrence in ``left`` with its n-th in ``right``, avoiding a quadratic blowup."""
    left_order = left.hashes.argsort(kind="stable")
    right_order = right.hashes.argsort(kind="stable")
    left_hashes = left.hashes[left_order]
    right_hashes = right.hashes[right_order]
    match_indices = (
        right_hashes.searchsorted(left_hashes)
        + np.arange(len(left_hashes))
        - left_hashes.searchsorted(left_hashes)
    )
    has_match = match_indices < right_hashes.searchsorted(left_hashes, "right")
    return (
        left.places[left_order[has_match]],
        right.places[right_order[match_indices[has_match]]],
    )
