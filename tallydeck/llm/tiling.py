"""Greedy String Tiling of two token sequences using Running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np

from tallydeck.llm.arrays import SpanHasher

_INITIAL_SEARCH_LENGTH = 32


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles ``(pattern_start, text_start, length)`` for two arrays of unsigned tokens, longest first.

    Each tile is the longest match among tokens not covered by an earlier tile, with ties broken by leftmost position.
    Long matches are found and marked first, which excludes their tokens from the costlier searches for short matches.
    """
    tiles = []
    sequences = _TokenSequence(pattern), _TokenSequence(text)
    search_length = max(min(_INITIAL_SEARCH_LENGTH, len(pattern)), min_match)
    while True:
        heap = [
            (-length, pattern_start, text_start)
            for pattern_start, text_start, length in _find_maximal_matches(
                *sequences, search_length
            )
        ]
        heapq.heapify(heap)
        while heap:
            neg_length, pattern_start, text_start = heapq.heappop(heap)
            pattern_free = sequences[0].free[pattern_start : pattern_start - neg_length]
            text_free = sequences[1].free[text_start : text_start - neg_length]
            if (both_free := pattern_free & text_free).all():
                pattern_free[:] = text_free[:] = False
                tiles.append((pattern_start, text_start, -neg_length))
                continue
            for offset, length in _find_true_runs(both_free):
                if length >= search_length:
                    heapq.heappush(
                        heap, (-length, pattern_start + offset, text_start + offset)
                    )
        if search_length == min_match or sequences[0].free.sum() < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


class _TokenSequence:
    """A token sequence with a ``free`` mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._hasher = SpanHasher(tokens)

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return ``(start, hash)`` for every window of ``length`` consecutive free tokens."""
        marked_counts = np.cumsum(np.append(False, ~self.free))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return zip(starts.tolist(), self._hasher(starts, starts + length).tolist())


def _find_maximal_matches(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int
) -> Iterator[tuple[int, int, int]]:
    def compute_match_mask(
        pattern_start: int, text_start: int, length: int
    ) -> np.ndarray:
        pattern_slice = slice(pattern_start, pattern_start + length)
        text_slice = slice(text_start, text_start + length)
        return (
            (pattern.tokens[pattern_slice] == text.tokens[text_slice])
            & pattern.free[pattern_slice]
            & text.free[text_slice]
        )

    starts_by_hash = defaultdict(list)
    for pattern_start, window_hash in pattern.free_windows(min_length):
        starts_by_hash[window_hash].append(pattern_start)
    match_end_by_diagonal = {}
    for text_start, window_hash in text.free_windows(min_length):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if text_start >= match_end_by_diagonal.get(text_start - pattern_start, 0):
                max_length = min(
                    len(pattern.tokens) - pattern_start, len(text.tokens) - text_start
                )
                length = int(
                    np.append(
                        compute_match_mask(pattern_start, text_start, max_length), False
                    ).argmin()
                )
                match_end_by_diagonal[text_start - pattern_start] = text_start + length
                if length >= min_length:
                    yield pattern_start, text_start, length


def _find_true_runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    for flag, run in groupby(flags.tolist() if flags.any() else ()):
        length = len(list(run))
        if flag:
            yield start, length
        start += length
