"""MinHash samples, LSH band keys and odd sketches for estimating Jaccard similarity.

See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches"
(WWW 2014). Each sample flips one bit of a bitmap. Samples that two sets share cancel out in the XOR
of their bitmaps, so every bit measures the symmetric difference, which is small for similar sets.
"""

import math

import numpy as np

from dueboard.llm.words import GOLDEN_GAMMA, HashedTexts, mix64, generate_hash_seeds


def minhash_samples(shingles: HashedTexts, num_samples: int) -> np.ndarray:
    """Return a row of MinHash samples for each text that has shingles, salted by hash function."""
    starts = shingles.bounds[:-1][shingles.sizes() > 0]
    values = shingles.values.astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    min_hashes = np.empty((num_samples, len(starts)), np.uint32)
    for row, multiplier in zip(
        min_hashes, generate_hash_seeds(num_samples).astype(np.uint32)
    ):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return mix64(min_hashes.T * GOLDEN_GAMMA + generate_hash_seeds(num_samples))


def band_keys(samples: np.ndarray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH key for each band of ``rows_per_band`` samples."""
    banded = samples[:, : num_bands * rows_per_band].reshape(
        len(samples), num_bands, rows_per_band
    )
    return banded.sum(axis=2).astype(np.int64)


def build_odd_sketches(samples: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash each row of samples into a parity bitmap, packed as 64-bit words."""
    bit_indices = (samples % np.uint64(num_bits)).astype(
        np.int64
    ) + num_bits * np.arange(len(samples))[:, None]
    parities = np.bincount(bit_indices.ravel(), minlength=num_bits * len(samples)) & 1
    return np.packbits(parities).view(np.int64).reshape(len(samples), num_bits // 64)


def pairwise_hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance (popcount of the XOR) for every pair of left and right sketches."""
    return np.bitwise_count((left[:, None] ^ right[None]).view(np.uint64)).sum(axis=2)


def estimate_similarity(
    distances: np.ndarray, num_samples: int, num_bits: int
) -> np.ndarray:
    """Estimate Jaccard similarity from Hamming distances, returning 0 where the sketch is saturated."""
    parity_bias = np.maximum(
        1 - 2 * distances / num_bits, math.exp(-4 * num_samples / num_bits)
    )
    return 1 + num_bits / (4 * num_samples) * np.log(parity_bias)


def similarity_stddev(similarity: float, num_samples: int, num_bits: int) -> float:
    """Return the standard deviation of the estimate due to sampling error and bit collisions."""
    num_unshared = 2 * num_samples * (1 - similarity)
    sampling_variance = similarity * (1 - similarity) / num_samples
    collision_variance = (
        num_bits / 4 * math.expm1(4 * num_unshared / num_bits) - num_unshared
    ) / (2 * num_samples) ** 2
    return math.sqrt(sampling_variance + collision_variance)
