"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np

from feedstats.llm.arrays import RollingHash, sizes_to_offsets


class _TokenSequence:
    """A sequence of token hashes that tracks which tokens are marked as part of a tile."""

    def __init__(self, hashes: np.ndarray):
        self.values = hashes.tolist()
        self.marked = bytearray(len(hashes))
        self._rolling = RollingHash(hashes)

    def unmarked_runs(self, length: int) -> Iterator[tuple[int, int]]:
        """Return ``(start, hash)`` for each run of ``length`` unmarked tokens."""
        marked_prefix_sums = sizes_to_offsets(np.frombuffer(self.marked, np.uint8))
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return zip(starts.tolist(), self._rolling.of(starts, length).tolist())

    def is_free(self, index: int) -> bool:
        return 0 <= index < len(self.values) and not self.marked[index]

    def mark(self, start: int, length: int) -> None:
        self.marked[start : start + length] = b"\x01" * length


def find_greedy_tiles(
    pattern_hashes: np.ndarray, text_hashes: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_length``.

    Returns ``(pattern_start, text_start, length)`` for each tile. Ties are broken by earliest position in the
    pattern, then in the text. The search length is halved after each pass, so long tiles are marked before the
    many short matches inside them can be enumerated.
    """
    pattern = _TokenSequence(pattern_hashes)
    text = _TokenSequence(text_hashes)
    search_length = min_length
    while 4 * search_length <= min(len(pattern_hashes), len(text_hashes)):
        search_length *= 2
    tiles = []
    while search_length >= min_length:
        matches = sorted(_find_maximal_matches(pattern, text, search_length))
        while matches:
            neg_length, pattern_start, text_start = heapq.heappop(matches)
            unmarked_runs = _find_unmarked_runs(
                pattern, text, pattern_start, text_start, -neg_length
            )
            if unmarked_runs == [(0, -neg_length)]:
                pattern.mark(pattern_start, -neg_length)
                text.mark(text_start, -neg_length)
                tiles.append((pattern_start, text_start, -neg_length))
                continue
            for offset, length in unmarked_runs:
                if length >= search_length:
                    heapq.heappush(
                        matches, (-length, pattern_start + offset, text_start + offset)
                    )
        search_length //= 2
    return tiles


def _find_maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for maximal unmarked matches of at least ``search_length`` tokens."""

    def tokens_match(pattern_index: int, text_index: int) -> bool:
        return (
            pattern.is_free(pattern_index)
            and text.is_free(text_index)
            and pattern.values[pattern_index] == text.values[text_index]
        )

    starts_by_hash = defaultdict(list)
    for pattern_start, run_hash in pattern.unmarked_runs(search_length):
        starts_by_hash[run_hash].append(pattern_start)
    for text_start, run_hash in text.unmarked_runs(search_length):
        for pattern_start in starts_by_hash.get(run_hash, ()):
            if not tokens_match(pattern_start - 1, text_start - 1):
                length = 0
                while tokens_match(pattern_start + length, text_start + length):
                    length += 1
                if length >= search_length:
                    yield -length, pattern_start, text_start


def _find_unmarked_runs(
    pattern: _TokenSequence,
    text: _TokenSequence,
    pattern_start: int,
    text_start: int,
    length: int,
) -> list[tuple[int, int]]:
    """Return ``(offset, length)`` for each part of a match that is still unmarked in both sequences."""
    runs = groupby(
        range(length),
        lambda offset: pattern.marked[pattern_start + offset]
        or text.marked[text_start + offset],
    )
    return [
        (run[0], len(run))
        for run in (list(offsets) for is_marked, offsets in runs if not is_marked)
    ]
