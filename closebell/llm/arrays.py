"""NumPy steps that recur inside tasks: hashing, and working on many short runs at once."""

import numpy as np

# The two multipliers of the SplitMix64 generator's output function.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit affects all others."""
    values = _xorshift_multiply(values)
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def gram_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """A hash of every ``length`` consecutive symbols, from those of every ``covered`` ones."""
    while covered < length:
        step = min(covered, length - covered)
        hashes = _xorshift_multiply(hashes[:-step]) + hashes[step:]
        covered += step
    return _xorshift_multiply(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every stretch of equal rows."""
    starts = np.flatnonzero(mark_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; a row of zeros stays as it is."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row of logits as probabilities."""
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _xorshift_multiply(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
