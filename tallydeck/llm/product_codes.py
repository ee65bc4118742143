"""Spherical-cap filters whose directions form a random product code.

Follows Becker, Ducas, Gama and Laarhoven (SODA 2016). After a random rotation, the coordinates are split into blocks,
each with a small random codebook. A direction combines one codeword from each codebook. Its dot product with a vector
is a sum over the blocks, so the few directions above a threshold can be enumerated without scanning the rest.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from tallydeck.llm.arrays import concat_ranges

# Candidate numbers of caps per vector, and the cost of shuffling one entry relative to one more vector in its cap.
_CANDIDATE_FILTER_COUNTS = (16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512, 768)
_ENTRY_COST = 32
_MAX_CODEBOOK_SIZE = 4_096
_SCREENING_PAIRS, _TRIAL_PAIRS = 100, 1_000
_DECODE_BATCH_SIZE = 512


@dataclass(frozen=True)
class ProductCode:
    """Codebooks of shape (blocks, codewords, dimension), the minimum caps per vector, and a dot product threshold."""

    books: np.ndarray
    filters: int
    threshold: float = math.inf

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, direction) pairs whose dot product meets the threshold, ordered by row.

        If a vector falls in fewer than ``filters`` caps, its threshold is lowered until it falls in that many.
        """
        results = []
        for start in range(0, len(unit_vectors), _DECODE_BATCH_SIZE):
            rows, directions = self._decode(
                unit_vectors[start : start + _DECODE_BATCH_SIZE]
            )
            results.append((rows + start, directions))
        rows, directions = zip(*results)
        return np.concatenate(rows), np.concatenate(directions)

    def floors(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the highest threshold at which each vector still falls in ``filters`` caps."""
        return _nth_highest_sum(self._products(unit_vectors), self.filters)

    def _products(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors.astype(np.float32) @ self.books.transpose(0, 2, 1)

    def _decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        products = self._products(unit_vectors)
        max_products = products.max(axis=2)
        thresholds = np.minimum(
            _nth_highest_sum(products, self.filters), self.threshold
        )
        # Slack is how far a direction may score below the best one. Each chosen codeword consumes part of it.
        slack = max_products.sum(axis=0, dtype=float) - thresholds + 1e-6
        rows = np.arange(len(unit_vectors))
        directions = np.zeros(len(unit_vectors), np.int64)
        remaining_slack = slack
        for losses in max_products[:, :, None] - products:
            candidate_rows, codewords = np.nonzero(losses <= slack[:, None])
            # Slack never exceeds 2, so this key sorts by vector and then by loss.
            sort_keys = 4.0 * candidate_rows + losses[candidate_rows, codewords]
            order = np.argsort(sort_keys)
            starts = np.searchsorted(candidate_rows, rows)
            counts = (
                np.searchsorted(sort_keys[order], 4.0 * rows + remaining_slack, "right")
                - starts
            )
            codewords = codewords[order[concat_ranges(starts, counts)]]
            rows = np.repeat(rows, counts)
            directions = np.repeat(directions, counts) * losses.shape[1] + codewords
            remaining_slack = np.maximum(
                np.repeat(remaining_slack, counts) - losses[rows, codewords], 0
            )
        return rows, directions


def calibrate_product_code(
    dimension: int, n_vectors: int, min_cosine: float, recall: float, seed: int
) -> ProductCode:
    """Return the lowest-cost code for ``n_vectors`` that achieves ``recall`` on pairs exactly at ``min_cosine``.

    More caps per vector increase shuffle volume, and wider caps increase comparisons. The rotation is random, so a
    pair's collision probability under each configuration depends only on its angle and can be estimated from random
    pairs. Falls back to an all-pairs comparison.
    """
    rng = np.random.default_rng([seed, dimension])
    rotation = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
    anchors = _normalize(rng.normal(size=(_TRIAL_PAIRS, dimension)))
    orthogonals = rng.normal(size=(_TRIAL_PAIRS, dimension))
    orthogonals = (
        _normalize(
            orthogonals - (orthogonals * anchors).sum(axis=1, keepdims=True) * anchors
        )
        if dimension > 1
        else 0
    )
    neighbours = _normalize(
        min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonals
    )

    def estimate_recall(code: ProductCode, n_pairs: int) -> float:
        caps = [
            rows + n_pairs * directions
            for rows, directions in map(
                code.decode, (anchors[:n_pairs], neighbours[:n_pairs])
            )
        ]
        return len(np.unique(np.intersect1d(*caps) % n_pairs)) / n_pairs

    cap_sizes = [2**power for power in range(2, n_vectors.bit_length() + 2)]
    for n_filters, cap_size in sorted(
        product(_CANDIDATE_FILTER_COUNTS, cap_sizes),
        key=lambda pair: pair[0] * (_ENTRY_COST + pair[1]),
    ):
        code = ProductCode(
            _random_codebooks(rng, rotation, n_vectors * n_filters / cap_size),
            n_filters,
        )
        code = replace(
            code,
            threshold=float(np.quantile(code.floors(anchors[:_SCREENING_PAIRS]), 0.75)),
        )
        if (
            estimate_recall(code, _SCREENING_PAIRS) >= recall - 0.05
            and estimate_recall(code, _TRIAL_PAIRS) >= recall
        ):
            return code
    return ProductCode(_random_codebooks(rng, rotation, 1), 1)


def _random_codebooks(
    rng: np.random.Generator, rotation: np.ndarray, n_directions: float
) -> np.ndarray:
    n_blocks = max(
        1,
        min(
            len(rotation) // 2,
            max(2, math.ceil(math.log(n_directions, _MAX_CODEBOOK_SIZE))),
        ),
    )
    n_codewords = min(_MAX_CODEBOOK_SIZE, math.ceil(n_directions ** (1 / n_blocks)))
    codebooks = [
        _normalize(rng.normal(size=(n_codewords, len(axes)))) @ axes
        for axes in np.array_split(rotation, n_blocks)
    ]
    return (np.stack(codebooks) / math.sqrt(n_blocks)).astype(np.float32)


def _nth_highest_sum(products: np.ndarray, n: int) -> np.ndarray:
    def top_n(values: np.ndarray) -> np.ndarray:
        return np.sort(values)[:, ::-1][:, :n]

    sums = top_n(products[0])
    for block in map(top_n, products[1:]):
        # The pair with ranks (i, j) is dominated by i * j - 1 other pairs, so only i * j <= n can be in the top n.
        sum_indices, block_indices = np.nonzero(
            np.outer(np.arange(sums.shape[1]) + 1, np.arange(block.shape[1]) + 1) <= n
        )
        sums = top_n(sums[:, sum_indices] + block[:, block_indices])
    return sums[:, -1]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
