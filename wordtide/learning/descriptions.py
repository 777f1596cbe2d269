"""Executor-side word similarity routines, each operating on one block of posts or one vocabulary shard.

Word pairs far outnumber posts, so they are stored and shuffled as compressed numeric arrays. A word is identified
within its shard by a local ID (``Block.places``), and elsewhere by its global ID, ``local_id * shard_count + shard``.
"""

import io
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wordtide.operators.key_matrix import CODE_DTYPE, Block

# Raising context counts to this power keeps rare contexts from dominating a word vector.
CONTEXT_SMOOTHING = 0.75
# Cosine similarities are rounded to this many decimals so that ties do not depend on summation order.
DECIMALS = 10
PAIRS_PER_MERGE = 2**19
PRODUCTS_PER_STEP = 2**18
SIZE_BYTES = 8


def count_sightings(posts: Block, window: int) -> list[np.ndarray]:
    """Return each word's marginal co-occurrence count. By symmetry, this is also its count as a context."""
    marginals = np.zeros(len(posts.places))
    for words, _ in _iter_context_pairs(posts.codes, posts.lengths, window):
        marginals += np.bincount(words, minlength=len(marginals))
    return [marginals]


def count_meetings(posts: Block, window: int, shard_count: int) -> pa.Table:
    """Count a block's word-context co-occurrences, grouped by word shard, with each context's marginal count."""
    order = np.lexsort([posts.places, posts.shards])
    shards, local_ids, marginals = (
        array[order].astype(np.int64)
        for array in (posts.shards, posts.places, *posts.values)
    )
    vocab_size = len(order)
    global_ids = local_ids * shard_count + shards
    pairs = np.empty(2 * window * len(posts.codes), np.int64)
    pair_count = 0
    for words, contexts in _iter_context_pairs(
        np.argsort(order).astype(CODE_DTYPE)[posts.codes], posts.lengths, window
    ):
        pairs[pair_count : pair_count + len(words)] = (
            words * np.int64(vocab_size) + contexts
        )
        pair_count += len(words)
    pairs[:pair_count].sort()
    shard_offsets = np.searchsorted(
        pairs[:pair_count],
        np.searchsorted(shards, np.arange(shard_count + 1)) * vocab_size,
    )
    target_shards = np.flatnonzero(np.diff(shard_offsets))
    payloads = []
    for shard in target_shards:
        unique_pairs, counts = np.unique(
            pairs[shard_offsets[shard] : shard_offsets[shard + 1]], return_counts=True
        )
        words, contexts = np.divmod(unique_pairs, vocab_size)
        # Interleaved, context IDs and their marginals compress to little more than the IDs alone.
        context_marginals = np.column_stack([global_ids[contexts], marginals[contexts]])
        payloads.append(
            _compress(
                np.concatenate(
                    [local_ids[words], counts, context_marginals.ravel()]
                ).tobytes()
            )
        )
    return pa.table(
        {
            "shard": target_shards.astype(CODE_DTYPE),
            "meetings": pa.array(payloads, pa.binary()),
        }
    )


def describe_shard(
    batches: Iterator[pa.RecordBatch], span: int, smoothed_total: float
) -> Iterator[pa.RecordBatch]:
    """Build L2-normalized PPMI vectors from one shard's co-occurrences. All global IDs must be below ``span``."""
    parts, merged_count, pending_count = [], 0, 0
    for row in _rows(batches):
        cooccurrences = np.frombuffer(_decompress(row["meetings"]), np.int64).reshape(
            4, -1
        )
        (local_ids, counts), (contexts, marginals) = (
            cooccurrences[:2],
            cooccurrences[2:].reshape(-1, 2).T,
        )
        parts.append((local_ids * span + contexts, counts.copy(), marginals.copy()))
        shard = row["shard"]
        pending_count = pending_count + len(local_ids)
        if pending_count >= max(PAIRS_PER_MERGE, merged_count // 2):
            parts = [_merge_pair_counts(parts)]
            merged_count, pending_count = len(parts[0][0]), 0
    if not parts:
        return
    local_ids, contexts, weights = _compute_ppmi_weights(
        *_merge_pair_counts(parts), span, smoothed_total
    )
    weights /= np.sqrt(np.bincount(local_ids, weights**2))[local_ids]
    encoded = pa.array(contexts).dictionary_encode()
    vectors = _pack(
        _sizes_to_offsets(np.bincount(local_ids)),
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        weights,
    )
    yield pa.record_batch({"shard": [shard], "vectors": [vectors]})


def tracked_vectors(
    batches: Iterator[pa.RecordBatch], shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Extract the non-empty vectors for each shard's ``tracked`` local IDs."""
    for row in _rows(batches):
        offsets, contexts, codes, weights = _unpack(row["vectors"])
        for local_id in row["tracked"].as_py():
            if local_id + 1 < len(offsets) and (
                size := offsets[local_id + 1] - offsets[local_id]
            ):
                vector_slice = slice(offsets[local_id], offsets[local_id + 1])
                global_id = local_id * shard_count + row["shard"].as_py()
                vector = _pack(contexts[codes[vector_slice]], weights[vector_slice])
                yield pa.record_batch(
                    {"term_number": [global_id], "size": [size], "vector": [vector]}
                )


def index_by_context(terms: pa.Table) -> pa.Table:
    """Build an inverted index from each context to its terms and their weights."""
    contexts, weights = zip(*map(_unpack, terms["vector"]), strict=True)
    term_indices = np.repeat(
        np.arange(len(terms), dtype=CODE_DTYPE), terms["size"].to_numpy()
    )
    contexts = np.concatenate(contexts)
    weights = np.concatenate(weights)
    unique_contexts, posting_counts = np.unique(contexts, return_counts=True)
    order = np.argsort(contexts, kind="stable")
    index = _pack(
        terms["term_number"].to_numpy(),
        unique_contexts,
        _sizes_to_offsets(posting_counts),
        term_indices[order],
        weights[order],
    )
    return pa.table({"index": [index]})


def closest_words(
    batches: Iterator[pa.RecordBatch], size: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Find each indexed term's ``size`` most similar untracked words per shard, breaking ties by word order."""
    for row in _rows(batches):
        terms, *index = _unpack(row["index"])
        top_scores = np.full((size, len(terms)), -1.0)
        local_ids = np.zeros((size, len(terms)), np.int64)
        tracked_ids = row["tracked"].as_py() or []
        for words, similarities in _iter_cosine_similarities(
            _unpack(row["vectors"]), index, len(terms)
        ):
            is_candidate = (similarities > top_scores.min(axis=0, initial=np.inf)).any(
                axis=1
            ) & ~np.isin(words, tracked_ids)
            top_scores = np.vstack([top_scores, similarities[is_candidate]])
            local_ids = np.vstack(
                [local_ids, np.tile(words[is_candidate, None], len(terms))]
            )
            top_indices = np.argsort(-top_scores, axis=0, kind="stable")[:size]
            top_scores = np.take_along_axis(top_scores, top_indices, 0)
            local_ids = np.take_along_axis(local_ids, top_indices, 0)
        matches = np.nonzero(top_scores >= 0)
        global_ids = local_ids[matches] * shard_count + row["shard"].as_py()
        yield pa.record_batch(
            {
                "term_number": terms[matches[1]],
                "number": global_ids,
                "similarity": top_scores[matches],
            }
        )


def _iter_cosine_similarities(
    vectors: Sequence[np.ndarray], index: Sequence[np.ndarray], terms: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of local IDs with their cosine similarity to every term, or -1 where no context is shared."""
    (offsets, contexts, codes, weights), (
        term_contexts,
        posting_offsets,
        term_indices,
        term_weights,
    ) = (vectors, index)
    positions = np.searchsorted(term_contexts[:-1], contexts)
    posting_starts = posting_offsets[positions]
    posting_counts = np.diff(posting_offsets)[positions] * (
        term_contexts[positions] == contexts
    )
    cumulative_cost = _sizes_to_offsets(posting_counts[codes])[
        offsets[:-1]
    ] + terms * np.arange(len(offsets) - 1)
    chunk_starts = np.flatnonzero(
        np.diff(cumulative_cost // PRODUCTS_PER_STEP, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, len(cumulative_cost)]):
        chunk = slice(offsets[start], offsets[end])
        repeats = posting_counts[codes[chunk]]
        postings = np.repeat(
            posting_starts[codes[chunk]] - _sizes_to_offsets(repeats)[:-1], repeats
        ) + np.arange(repeats.sum())
        row_offsets = np.repeat(
            np.arange(end - start) * terms, np.diff(offsets[start : end + 1])
        )
        products = np.repeat(weights[chunk], repeats) * term_weights[postings]
        dot_products = np.bincount(
            np.repeat(row_offsets, repeats) + term_indices[postings],
            products,
            (end - start) * terms,
        )
        yield np.arange(start, end), np.where(
            dot_products > 0, np.round(dot_products, DECIMALS), -1.0
        ).reshape(-1, terms)


def _iter_context_pairs(
    codes: np.ndarray, lengths: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each token with up to ``window`` tokens on either side of it in the same post."""
    post_indices = np.repeat(np.arange(len(lengths), dtype=CODE_DTYPE), lengths)
    for distance in range(1, window + 1):
        same_post = post_indices[:-distance] == post_indices[distance:]
        left = codes[:-distance][same_post]
        right = codes[distance:][same_post]
        yield left, right
        yield right, left


def _merge_pair_counts(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sum the counts for each distinct pair. Clears ``parts`` to avoid holding two copies in memory."""
    pairs, counts, marginals = map(np.concatenate, zip(*parts, strict=True))
    parts.clear()
    order = np.argsort(pairs)
    group_starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    counts = np.add.reduceat(counts[order], group_starts)
    order = order[group_starts]
    return pairs[order], counts, marginals[order]


def _compute_ppmi_weights(
    pairs: np.ndarray,
    counts: np.ndarray,
    marginals: np.ndarray,
    span: int,
    smoothed_total: float,
) -> tuple[np.ndarray, ...]:
    """Return the local IDs, contexts and weights of pairs with positive pointwise mutual information (PPMI)."""
    local_ids = pairs // span
    weights = (
        counts
        / np.bincount(local_ids, counts)[local_ids]
        / (marginals**CONTEXT_SMOOTHING / smoothed_total)
    )
    weights = np.log(weights) * np.log1p(counts)
    return *np.divmod(pairs[weights > 0], span), weights[weights > 0]


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, include_initial=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _pack(*arrays: np.ndarray) -> bytes:
    np.savez(packed := io.BytesIO(), *arrays)
    return _compress(packed.getbuffer())


def _unpack(packed: pa.BinaryScalar) -> list[np.ndarray]:
    with np.load(pa.BufferReader(_decompress(packed))) as arrays:
        return list(arrays.values())


def _compress(content: bytes | memoryview) -> bytes:
    return len(content).to_bytes(SIZE_BYTES) + pa.compress(
        content, "zstd", asbytes=True
    )


def _decompress(packed: pa.BinaryScalar) -> pa.Buffer:
    content = packed.as_buffer()
    return pa.decompress(
        content[SIZE_BYTES:], int.from_bytes(content[:SIZE_BYTES].to_pybytes()), "zstd"
    )
