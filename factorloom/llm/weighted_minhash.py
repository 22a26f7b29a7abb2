"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_POOL_BITS = 20
_FEATURES_PER_BATCH = 512


class WeightedSampler:
    """Draws ``n_samples`` samples from a weighted set of 64-bit feature hashes.

    Each sample needs three random numbers per feature. They are read from precomputed, seeded pools
    at offsets taken from disjoint bits of the feature hash, which is much cheaper than generating
    them on demand.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        size = 2**_POOL_BITS + n_samples
        pools = (
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.random(size),
        )
        self._pools = [
            sliding_window_view(pool.astype(np.float32), n_samples) for pool in pools
        ]
        self._columns = np.arange(n_samples)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one uint64 per sample, combining the selected feature and its quantized weight."""
        features, log_weights = features.view(np.uint64), np.log(weights).astype(
            np.float32
        )
        min_log_a = np.full(len(self._columns), np.inf, np.float32)
        samples = np.zeros(len(self._columns), np.uint64)
        for start in range(0, len(features), _FEATURES_PER_BATCH):
            batch = slice(start, start + _FEATURES_PER_BATCH)
            r, log_c, beta = (
                pool[(features[batch] >> i * _POOL_BITS) % 2**_POOL_BITS]
                for i, pool in enumerate(self._pools)
            )
            level = np.floor(log_weights[batch, None] / r + beta)
            log_a = log_c - r * (level - beta + 1)
            min_index = log_a.argmin(axis=0), self._columns
            candidates = features[batch][min_index[0]] + level[min_index].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(log_a[min_index] < min_log_a, candidates, samples)
            min_log_a = np.minimum(min_log_a, log_a[min_index])
        return samples
