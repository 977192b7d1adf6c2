"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.shingles import mix64

# Number of elements per batch, small enough to keep the working set in the CPU cache.
ELEMENT_BATCH_SIZE = 256


def _draw_variates(
    hashes: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw two Gamma(2, 1) variates and one uniform per element (row) and sample, seeded by the element's hash."""
    bits = mix64(hashes[:, None] ^ seeds[:, None, :]).view(np.uint16)
    uniform = bits.astype(np.float32)
    uniform += 0.5
    uniform *= 2.0**-16
    return (
        -np.log(uniform[0] * uniform[1]),
        -np.log(uniform[2] * uniform[3]),
        uniform[4],
    )


class WeightedMinHashSampler:
    """Draws ``size`` samples from weighted sets."""

    def __init__(self, size: int):
        # Each of a sample's five uniform variates uses 16 bits, so one 64-bit seed covers four samples.
        self._size, n_seed_groups = size, -(-size // 4)
        self._seeds = mix64(
            np.arange(1, 5 * n_seed_groups + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
        ).reshape(5, n_seed_groups)
        self._samples = np.arange(4 * n_seed_groups)

    def signature(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the signature: for each sample, a hash of the selected element and its quantised log weight.

        Multiple rows of ``weights`` share the same random draws, and their signatures are concatenated.
        """
        log_weights = np.log(np.atleast_2d(weights))
        min_log_a = np.full((len(log_weights), len(self._samples)), np.inf, np.float32)
        signatures = np.zeros(min_log_a.shape, np.uint64)
        for start in range(0, len(hashes), ELEMENT_BATCH_SIZE):
            batch = slice(start, start + ELEMENT_BATCH_SIZE)
            r, c, beta = _draw_variates(hashes[batch], self._seeds)
            base_log_a = np.log(c) - r * (1 - beta)
            for row, log_w in enumerate(log_weights[:, batch]):
                log_a = (
                    base_log_a - r * np.floor(log_w[:, None] / r + beta)
                    if log_w.any()
                    else base_log_a
                )
                min_rows = log_a.argmin(axis=0)
                min_idx = min_rows, self._samples
                batch_min = log_a[min_idx]
                t = np.floor(log_w[min_rows] / r[min_idx] + beta[min_idx]).astype(
                    np.int64
                )
                signatures[row] = np.where(
                    batch_min < min_log_a[row],
                    hashes[batch][min_rows] + t.view(np.uint64),
                    signatures[row],
                )
                min_log_a[row] = np.minimum(batch_min, min_log_a[row])
        return signatures[:, : self._size].ravel()


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per signature (row) and band. Keys match only for the same band with equal samples."""
    samples = signatures.reshape(
        len(signatures), n_bands, signatures.shape[1] // n_bands
    )
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for i in range(samples.shape[2]):
        keys = mix64(keys) + samples[:, :, i]
    return keys.view(np.int64)


def compute_weighted_intersection(
    hashes: np.ndarray,
    weights: np.ndarray,
    other_hashes: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Sum the minimum weight of each element common to both sets. The sets must be sorted and non-empty."""
    indices = np.minimum(np.searchsorted(other_hashes, hashes), len(other_hashes) - 1)
    return np.minimum(weights, other_weights[indices])[
        other_hashes[indices] == hashes
    ].sum(dtype=np.float64)
