"""Suffix array construction using merge sort with logarithmic-time comparisons.

Each suffix stores a polynomial hash of every prefix. A binary search over these hashes finds the
longest common prefix (LCP) of two suffixes, and the next symbol determines their order. Adjacent
suffixes are then compared in full. If a hash collision caused an incorrect order, the sort is
retried with a different base, so the result is exact.

Suffixes are truncated to a fixed depth and stored as rows of eight-byte symbols.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closebell.llm.arrays import mark_run_starts, mix64, find_equal_runs


def build_suffix_matrix(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> np.ndarray:
    """Return each start-to-end byte range as a zero-padded row of symbols, truncated to ``depth``."""
    width = (depth // 8 + 1) * 8
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width, dtype=np.int32) < np.minimum(ends - starts, depth)[:, None]
    return rows.view(">u8").astype(np.uint64)


def build_suffix_array(
    rows: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within each contiguous bucket and return the suffix array and LCP array.

    Each LCP value is the number of leading bytes a suffix shares with its predecessor in sorted
    order, or -1 for the first suffix in a bucket.
    """
    non_first_positions = np.flatnonzero(~mark_run_starts(buckets))
    for attempt in count(1):
        order = _mergesort(rows, prefix_hashes(rows, attempt), buckets)
        previous = order[non_first_positions - 1]
        current = order[non_first_positions]
        mismatches = rows[previous] != rows[current]
        mismatches[:, -1] = True
        first_mismatch = mismatches.argmax(axis=1)
        previous_symbols = rows[previous, first_mismatch]
        current_symbols = rows[current, first_mismatch]
        if (
            np.all(previous_symbols <= current_symbols)
            and np.bincount(order).max() == 1
        ):
            break
    leading_zero_bytes = (previous_symbols ^ current_symbols)[:, None] >> np.arange(
        0, 64, 8, dtype=np.uint64
    ) == 0
    lcp_lengths = np.full(len(rows), -1)
    lcp_lengths[non_first_positions] = 8 * first_mismatch + leading_zero_bytes.sum(
        axis=1
    )
    return order, lcp_lengths


def prefix_hashes(rows: np.ndarray, attempt: int) -> np.ndarray:
    """Return a polynomial hash of the symbols before each position in each row."""
    base, salt = mix64(np.array([attempt, ~attempt]).view(np.uint64)) | 1
    powers = np.cumprod(np.full(rows.shape[1] - 1, base))
    hashes = np.zeros_like(rows)
    np.cumsum(mix64(rows[:, :-1] ^ salt) * powers, axis=1, out=hashes[:, 1:])
    return hashes


def compute_common_prefix_lengths(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in symbols for each pair of rows, based on their prefix hashes."""
    width = hashes.shape[1]
    flat_hashes = hashes.ravel()
    left, right, lcp_lengths = (
        left * width,
        right * width,
        np.zeros(len(left), np.int64),
    )
    for power in reversed(range((width - 1).bit_length())):
        candidate = np.minimum(lcp_lengths + 2**power, width - 1)
        lcp_lengths = np.where(
            flat_hashes[left + candidate] == flat_hashes[right + candidate],
            candidate,
            lcp_lengths,
        )
    return lcp_lengths


def _mergesort(rows: np.ndarray, hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, binary searching for each suffix's position in its sibling run."""
    starts, sizes = find_equal_runs(buckets)
    bucket_start = np.repeat(starts, sizes)
    bucket_size = np.repeat(sizes, sizes)
    order = np.arange(len(rows))
    rank = order - bucket_start
    for power in range(int(sizes.max() - 1).bit_length()):
        sibling_offset = (rank >> power ^ 1) << power
        active = np.flatnonzero(sibling_offset < bucket_size)
        sibling_size = np.minimum(bucket_size - sibling_offset, 2**power)[active]
        sibling_start = (bucket_start + sibling_offset)[active]
        is_right_run = (sibling_offset < rank)[active]
        current = order[active]
        insert_pos = np.zeros(len(active), np.int64)
        for step in reversed(range(power + 1)):
            candidate_pos = np.minimum(insert_pos + 2**step, sibling_size)
            probe = order[sibling_start + candidate_pos - 1]
            lcp_lengths = compute_common_prefix_lengths(hashes, current, probe)
            symbol = rows[current, lcp_lengths]
            probe_symbol = rows[probe, lcp_lengths]
            insert_pos = np.where(
                (probe_symbol < symbol) | (probe_symbol == symbol) & is_right_run,
                candidate_pos,
                insert_pos,
            )
        order[active - is_right_run * 2**power + insert_pos] = current
    return order
