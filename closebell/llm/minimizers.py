"""Split texts into runs of consecutive windows that share a minimizer.

A window's minimizer is its n-gram with the smallest hash, with ties going to the leftmost. It
depends only on the window's contents, so identical windows have the same minimizer and offset.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from closebell.llm.arrays import mark_run_starts

# Long texts are scanned in chunks of this many windows, so positions fit in POSITION_BITS.
SCAN_WINDOWS = 60_000
POSITION_BITS = 16
MAX_WINDOW_LENGTH = (1 << POSITION_BITS) - SCAN_WINDOWS


class Runs(NamedTuple):
    """Parallel arrays of each run's ``text`` index, ``start`` offset and number of ``windows``.

    ``anchor`` is the offset from ``start`` to the n-gram whose hash is ``minimizer``.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    minimizer: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        """Select runs by an index array or a boolean mask."""
        return Runs(*(column[indexer] for column in self))


def find_minimizer_runs(
    symbols: np.ndarray, bounds: np.ndarray, window_length: int, hash_ngrams: Callable
) -> Runs:
    """Return the minimizer runs of the texts delimited by ``bounds``, in order.

    ``hash_ngrams`` maps a chunk of symbols to the hashes of all its n-grams.
    """
    chunk_runs = [Runs(*[np.zeros(0, np.int64)] * 5)]
    last_starts = bounds[1:] - window_length
    split_points = np.concatenate([bounds, last_starts + 1])
    for offset in range(0, len(symbols) - window_length + 1, SCAN_WINDOWS):
        chunk = symbols[offset : offset + SCAN_WINDOWS + window_length - 1]
        num_windows = len(chunk) - window_length + 1
        hashes = hash_ngrams(chunk)
        min_positions = _sliding_argmin(hashes, len(hashes) - num_windows + 1)
        is_start = mark_run_starts(min_positions)
        is_start[
            split_points[
                (split_points >= offset) & (split_points < offset + num_windows)
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        text_ids = np.searchsorted(bounds, offset + starts, "right") - 1
        runs = Runs(
            text_ids,
            offset + starts - bounds[text_ids],
            np.diff(starts, append=num_windows),
            min_positions[starts] - starts,
            hashes[min_positions[starts]].view(np.int64),
        )
        chunk_runs.append(runs.take(offset + starts <= last_starts[text_ids]))
    return Runs(*map(np.concatenate, zip(*chunk_runs)))


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, comparing only high bits."""
    packed_mins = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        covered += step
    return packed_mins.astype(np.uint16)
