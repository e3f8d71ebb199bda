"""Word shingle sets, their MinHash half-keys, and exact Jaccard similarity within small groups."""

from dataclasses import astuple, dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from feedstats.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    to_struct_array,
    value_counts,
)
from feedstats.llm.tasks import slice_by_bytes
from feedstats.llm.words import ASCII_LOWER, TokenizedTexts

SIGNATURE_SCHEMA = "n_shingles long, fingerprint array<long>, half_keys array<long>"

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    Each half-key combines ``minhashes_per_half`` MinHash values. The number of half-keys is chosen so that the
    false-negative rate at the threshold is at most ``miss_probability``; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    minhashes_per_half: int = 3
    miss_probability: float = 1e-6

    def __post_init__(self):
        if min(astuple(self)) <= 0 or self.percent > 100:
            raise ValueError(
                f"all values must be positive, and the percent at most 100: {self}"
            )

    @property
    def half_keys(self) -> int:
        """Number of half-keys required, given that a pair shares an LSH bucket if at least two of them match."""
        match_probability = (self.percent / 100) ** self.minhashes_per_half
        return next(
            n_keys
            for n_keys in count(2)
            if (1 - match_probability) ** (n_keys - 1)
            * (1 + (n_keys - 1) * match_probability)
            <= self.miss_probability
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text after ASCII lowercasing.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words = TokenizedTexts(texts, ASCII_LOWER)
    counts = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
    hashes = words.rolling.of(concat_ranges(words.bounds[:-1], counts), lengths)
    bounds = sizes_to_offsets(counts)
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[bounds] = True
    return [
        hashes[start:end][is_first_occurrence[start:end]]
        for start, end in zip(bounds, bounds[1:])
    ]


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute each shingle set's size, 128-bit fingerprint and half-keys. The last two are empty for an empty set."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    shingles = np.concatenate(shingle_sets)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    fingerprints = np.stack(
        [
            np.add.reduceat(terms, starts)
            for terms in (shingles, mix64(shingles).view(np.int64))
        ],
        1,
    )

    n_half_keys = similarity.half_keys
    key_width = similarity.minhashes_per_half
    shingles_u32 = shingles.astype(np.uint32)
    multipliers = mix64(np.arange(1, n_half_keys * key_width + 1)).astype(np.uint32) | 1
    minhashes = np.stack(
        [
            np.minimum.reduceat(shingles_u32 * multiplier, starts)
            for multiplier in multipliers
        ],
        1,
    )
    indexed_minhashes = mix64(np.arange(len(multipliers)) << 32 | minhashes).ravel()
    half_keys = RollingHash(indexed_minhashes).of(
        np.arange(0, len(indexed_minhashes), key_width), key_width
    )
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=to_list_array(
            fingerprints.ravel(), sizes_to_offsets(2 * (sizes > 0))
        ),
        half_keys=to_list_array(half_keys, sizes_to_offsets(n_half_keys * (sizes > 0))),
    )


def verified_links(docs: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Cluster a bounded group of documents by exact Jaccard similarity.

    Returns an edge from each non-root ``id`` to its ``root``, the smallest id in its connected component.
    """
    ids = docs["id"].to_numpy()
    texts = docs["text"].combine_chunks()
    shingle_sets = [
        shingles
        for chunk in slice_by_bytes(texts)
        for shingles in compute_shingle_sets(texts[chunk], similarity.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _compute_intersection_sizes(np.concatenate(shingle_sets), sizes)
    adjacency = (intersections > 0) & (
        100 * intersections
        >= similarity.percent * (sizes[:, None] + sizes - intersections)
    )
    roots = ids
    while not np.array_equal(
        roots,
        next_roots := np.minimum(
            roots, np.where(adjacency, roots, roots.max()).min(axis=1)
        ),
    ):
        roots = next_roots
    return pa.table({"id": ids[ids != roots], "root": roots[ids != roots]})


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count shared shingles per pair of sets by multiplying their incidence matrix by its transpose in column blocks."""
    order = np.argsort(shingles)
    _, doc_frequencies = value_counts(shingles)
    shared_frequencies = doc_frequencies[doc_frequencies > 1]
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_frequencies > 1, doc_frequencies)]
    ]
    columns = np.repeat(np.arange(len(shared_frequencies)), shared_frequencies)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for block_start in range(0, len(shared_frequencies), _SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(
                columns, [block_start, block_start + _SHINGLES_PER_PRODUCT]
            )
        )
        incidence = np.zeros(
            (
                len(sizes),
                min(len(shared_frequencies) - block_start, _SHINGLES_PER_PRODUCT),
            ),
            np.float32,
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
