"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets."""

import numpy as np

from tillmart.llm.arrays import mix64, generate_salts

# Process elements in chunks so the intermediate arrays fit in the CPU cache.
_CHUNK_SIZE = 512


def band_keys(
    elements: np.ndarray, weights: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one LSH key per band.

    Two sets with weighted Jaccard similarity J collide in a band with probability ``J ** rows``.
    """
    return (
        weighted_minhash(elements, weights, bands * rows)
        .reshape(bands, rows)
        .sum(axis=1)
        .view(np.int64)
    )


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the MinHash signature of a non-empty weighted set. Two sets match at each position with probability J."""
    indices = np.arange(num_hashes)
    seeds = generate_salts(indices)
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    signature = np.zeros(num_hashes, np.uint64)
    for start in range(0, len(elements), _CHUNK_SIZE):
        random_bits = mix64(seeds[:, None] + elements[start : start + _CHUNK_SIZE])
        log_a, level = _draw_samples(
            random_bits, np.log(weights[start : start + _CHUNK_SIZE])
        )
        argmin = log_a.argmin(axis=1)
        sample = mix64(
            random_bits[indices, argmin]
            + level[indices, argmin].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[indices, argmin] < min_log_a, sample, signature)
        min_log_a = np.minimum(min_log_a, log_a[indices, argmin])
    return signature


def _draw_samples(
    random_bits: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sampling key ``ln a`` and weight level ``t``, in the paper's notation."""
    uniform = _bits_to_uniform(random_bits.view(np.uint16)).reshape(
        *random_bits.shape, 4
    )
    r = -np.log(uniform[..., 0] * uniform[..., 1])
    c = -np.log(uniform[..., 2] * uniform[..., 3])
    beta = _bits_to_uniform(mix64(random_bits).astype(np.uint16))
    level = np.floor(log_weights / r + beta)
    return np.log(c) - r * (level - beta + 1), level


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return (bits.astype(np.float32) + 0.5) / 2**16
