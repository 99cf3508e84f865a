"""Shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch flips one bit per MinHash value. Values shared by two sets cancel when their sketches
are XORed, so the remaining bits reflect only the values that differ. At high similarities, this
makes a 128-byte sketch nearly as accurate as the 1 KB signature it is built from.
See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches" (2014).
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebell.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    gram_hashes,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from closebell.llm.words import split_words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024
BAND_MISS_PROBABILITY = 1e-7
MARGIN_DEVIATIONS = 5.5
MARGIN_SAMPLES = 6


def build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the offsets of each set."""
    words = split_words(pc.ascii_lower(texts))
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    shingle_counts = np.maximum(padded_lengths - length + 1, 0)
    shingles = gram_hashes(padded_hashes, length)[concat_ranges(starts, shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = mark_run_starts(
        lengths_to_segment_ids(shingle_counts), shingles
    )
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of ``NUM_PERMUTATIONS`` values for each set.

    Each value is a hash of the permutation ID and the set's minimum under that permutation.
    """
    hashes = (shingles >> 32).astype(np.uint32) | 1
    permutation_ids = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    minhashes = np.zeros((NUM_PERMUTATIONS, len(is_nonempty)), np.uint64)
    for row, multiplier in zip(minhashes, mix64(permutation_ids).astype(np.uint32) | 1):
        row[is_nonempty] = np.minimum.reduceat(hashes * multiplier, starts)
    return mix64(minhashes.T + (permutation_ids << 32))


def choose_band_shape(threshold: float) -> tuple[int, int]:
    """Return the number and width of the LSH bands.

    Chooses the widest bands whose false negative rate at ``threshold`` is at most
    ``BAND_MISS_PROBABILITY``.
    """
    for band_width in range(16, 0, -1):
        for num_bands in range(1, NUM_PERMUTATIONS // band_width + 1):
            if (1 - threshold**band_width) ** num_bands <= BAND_MISS_PROBABILITY:
                return num_bands, band_width
    raise ValueError(
        f"{NUM_PERMUTATIONS} samples cannot find pairs with a similarity of {threshold}"
    )


def compute_band_keys(
    signatures: np.ndarray, num_bands: int, band_width: int
) -> np.ndarray:
    """Compute one LSH bucket key per band of each signature."""
    return (
        signatures[:, : num_bands * band_width]
        .reshape(-1, num_bands, band_width)
        .sum(axis=2)
        .view(np.int64)
    )


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build an odd sketch for each signature, packed into 64-bit words.

    Each bit is the parity of the number of MinHash values that map to it.
    """
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)
    )
    return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, SKETCH_BITS // 64)


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate each pair's Jaccard similarity from the Hamming distance between its sketches."""
    hamming_distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
    unflipped_fraction = np.maximum(
        1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(unflipped_fraction)


def compute_estimate_cutoff(threshold: float) -> float:
    """Return the Jaccard estimate below which a pair almost certainly fails ``threshold``.

    The number of differing MinHash values is binomial. ``MARGIN_SAMPLES`` widens the margin to
    account for its long tail.
    """
    stddev = math.sqrt(NUM_PERMUTATIONS * threshold * (1 - threshold))
    return threshold - (MARGIN_DEVIATIONS * stddev + MARGIN_SAMPLES) / NUM_PERMUTATIONS
