"""Per-task step of the trie self-join: traverse two subtrees and connect keys within a Hamming distance."""

import numpy as np

KEY_BITS = 64
# Node pairs are expanded in batches of at most this many, depth first, which bounds memory in dense clusters.
PAIRS_PER_STEP = 2**15


def error_budget(depth: int, max_distance: int) -> int:
    """Return the Hamming distance allowed between ``depth``-bit prefixes, halved within the upper half of the key."""
    return max_distance // 2 if depth <= KEY_BITS // 2 else max_distance


def find_subtree_edges(
    left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge endpoints of a spanning forest that connects all matching pairs of left and right keys.

    Each side holds the distinct unsigned keys under one node at ``depth``; both may be the same node. The trie is
    implicit: a node is a range of the sorted keys, split into its children where the next bit changes from 0 to 1.
    """
    keys = np.union1d(left, right)
    ranges = sorted(
        (np.searchsorted(keys, side.min()), len(side)) for side in (left, right)
    )
    bounds = [bound for start, size in ranges for bound in (start, start + size)]
    prefix_distance = (int(left[0] ^ right[0]) >> (KEY_BITS - depth)).bit_count()
    zeros_before, roots = {}, np.arange(len(keys))

    stack = [(depth, np.array([*bounds, prefix_distance], np.int32)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        left_low, left_high, right_low, right_high, _ = pairs
        # When both nodes hold a single key, compare the keys directly instead of descending bit by bit.
        is_leaf_pair = (left_high - left_low == 1) & (right_high - right_low == 1)
        src = left_low[is_leaf_pair]
        dst = right_low[is_leaf_pair]
        within_distance = np.bitwise_count(keys[src] ^ keys[dst]) <= max_distance
        _union_components(roots, src[within_distance], dst[within_distance])
        if is_leaf_pair.all():
            continue
        if depth not in zeros_before:
            zeros_before[depth] = np.append(
                0, np.cumsum(keys >> (KEY_BITS - 1 - depth) & 1 == 0)
            ).astype(np.int32)
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair],
            zeros_before[depth],
            error_budget(depth + 1, max_distance),
        )
        for start in range(0, children.shape[1], PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + PAIRS_PER_STEP]))

    has_parent = roots != np.arange(len(keys))
    return keys[has_parent], keys[roots[has_parent]]


def _expand_child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, budget: int
) -> np.ndarray:
    """Expand each node pair by one level, pruning empty nodes, symmetric duplicates and pairs over the budget."""

    def split_node(
        low: np.ndarray, high: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        middle = low + zeros_before[high] - zeros_before[low]
        return [(low, middle), (middle, high)]

    right_children = split_node(*pairs[2:4])
    child_pairs = []
    for left_bit, (left_low, left_high) in enumerate(split_node(*pairs[:2])):
        for right_bit, (right_low, right_high) in enumerate(right_children):
            distance = pairs[4] + (left_bit != right_bit)
            is_valid = (
                (distance <= budget)
                & (left_low < left_high)
                & (right_low < right_high)
                & (left_low <= right_low)
            )
            child_pairs.append(
                np.compress(
                    is_valid,
                    np.stack([left_low, left_high, right_low, right_high, distance]),
                    axis=1,
                )
            )
    return np.concatenate(child_pairs, axis=1)


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair's components in place, with full path compression to the smallest key of each component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
