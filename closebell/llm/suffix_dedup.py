"""Exact substring deduplication of long byte sequences using sparse suffix arrays.

Equal strings have their minimizer at the same offset, so only suffixes that start at minimizers
need sorting: about one in 170. Each bucket builds two suffix arrays, one over the bytes after its
minimizers and one over the reversed bytes before them. Two windows are equal if and only if, in
both arrays, their common prefix extends to the window boundary on that side.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    mark_run_starts,
    gram_hashes,
    lengths_to_segment_ids,
    concat_ranges,
    find_equal_runs,
)
from closebell.llm.batches import (
    Columns,
    compute_struct_column,
    flatten_bytes,
    columns_to_numpy,
)
from closebell.llm.frames import restore_passthrough_columns
from closebell.llm.minimizers import MAX_WINDOW_LENGTH, Runs, find_minimizer_runs
from closebell.llm.repeats import get_covered_spans, gaps_between, with_repeats
from closebell.llm.suffix_sort import build_suffix_array, build_suffix_matrix


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove from each ``text`` every substring of ``window`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries and are computed on the original input. Adds ``removed``, the maximal
    duplicate spans as zero-based UTF-8 byte offsets ``start`` and ``end``, and ``kept``, the
    remaining bytes. A span may end inside a character, so ``kept`` is binary.

    Null text is treated as empty, and texts are never truncated. Rows with the same id and text
    count as one document, and each receives its result. Ids are otherwise ignored and may be null.
    Other columns pass through unless they share a name with an output column. Empty input
    produces empty output.
    """
    if not 8 <= window <= MAX_WINDOW_LENGTH:
        raise ValueError(f"A window has 8 to {MAX_WINDOW_LENGTH} bytes")
    dedup_col = compute_struct_column(
        partial(_remove_repeated_spans, window),
        "kept binary, removed array<struct<start: long, end: long>>",
        text=F.col("text").cast("binary"),
        repeats=F.col("repeats"),
    )
    deduped_df = with_repeats(docs, SparseSuffixes(window)).withColumn("cut", dedup_col)
    return restore_passthrough_columns(
        deduped_df, docs, removed=F.col("cut.removed"), kept=F.col("cut.kept")
    )


class SparseSuffixes:
    """Byte-window matcher for ``with_repeats``. Minimizers are about a sixth of the window length."""

    keeps_first = False

    def __init__(self, window: int):
        self.window = window
        self.gram = max(window // 48, 1) * 8

    def scan(self, texts: pa.Array) -> tuple[Runs, np.ndarray]:
        data, bounds = flatten_bytes(texts)
        runs = find_minimizer_runs(data, bounds, self.window, self._hash_grams)
        periods = self._echo_periods(data, bounds, runs)
        group_starts, _ = find_equal_runs(
            np.cumsum(mark_run_starts(runs.text, periods) | (periods == 0))
        )
        merged_runs = runs.take(group_starts)._replace(
            start=runs.start[group_starts] - periods[group_starts],
            windows=np.add.reduceat(runs.windows, group_starts) + periods[group_starts],
        )
        return merged_runs, periods[group_starts] > 0

    def pack(self, texts: pa.Array, runs: Runs) -> pa.Array:
        return pa.array(
            _iter_substrings(
                texts, runs.text, runs.start, runs.windows + self.window - 1
            )
        )

    def classify(self, packed_runs: pa.RecordBatch, buckets: np.ndarray) -> np.ndarray:
        data, bounds = flatten_bytes(packed_runs["packed"])
        anchors, window_counts = columns_to_numpy(packed_runs, "anchor", "windows")
        anchor_positions = bounds[:-1] + anchors
        max_offset = self.window - self.gram
        forward_suffixes = build_suffix_matrix(
            data, anchor_positions, bounds[1:], self.window
        )
        reverse_suffixes = build_suffix_matrix(
            data[::-1],
            len(data) - anchor_positions,
            len(data) - bounds[:-1],
            max_offset,
        )
        depths = np.arange(max_offset + 1)
        group_ids = _group_by_prefix(reverse_suffixes, buckets, depths) * (
            len(anchor_positions) + 1
        )
        group_ids += _group_by_prefix(forward_suffixes, buckets, self.window - depths)
        offsets = -concat_ranges(-anchors, window_counts)
        return np.unique(
            group_ids[lengths_to_segment_ids(window_counts), offsets] * len(depths)
            + offsets,
            return_inverse=True,
        )[1]

    def cut(
        self, packed: pa.Array, row_indices: np.ndarray, offsets: np.ndarray
    ) -> Iterator[bytes]:
        return _iter_substrings(packed, row_indices, offsets, self.window)

    def _hash_grams(self, data: np.ndarray) -> np.ndarray:
        sliding_uint64 = np.ndarray(len(data) - 7, np.uint64, data, strides=1)
        return gram_hashes(sliding_uint64.copy(), self.gram, covered=8)

    def _echo_periods(
        self, data: np.ndarray, bounds: np.ndarray, runs: Runs
    ) -> np.ndarray:
        """Return each run's period if it repeats the bytes one period earlier, otherwise 0.

        Periodic text produces a run every few bytes, which would inflate the shuffled data about
        100x. These runs are guaranteed duplicates, so the first period represents them.
        """
        starts = bounds[runs.text] + runs.start
        ends = starts + runs.windows + self.window - 1
        periods = np.diff(starts + runs.anchor, prepend=0) * ~mark_run_starts(
            runs.text, runs.minimizer
        )
        periods[runs.start < periods] = 0
        group_starts, group_sizes = find_equal_runs(periods)
        for first, size in zip(
            group_starts[periods[group_starts] > 0],
            group_sizes[periods[group_starts] > 0],
        ):
            group = slice(first, first + size)
            start = starts[first]
            end = ends[group][-1]
            period = periods[first]
            mismatches = start + np.flatnonzero(
                data[start:end] != data[start - period : end - period]
            )
            periods[group] *= mismatches.searchsorted(
                starts[group]
            ) == mismatches.searchsorted(ends[group])
        return periods


def _group_by_prefix(
    suffixes: np.ndarray, buckets: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return a group id per suffix and depth, shared by suffixes with equal prefixes of that length."""
    order, lcp_lengths = build_suffix_array(suffixes, buckets)
    group_ids = np.empty((len(order), len(depths)), np.int64)
    group_ids[order] = np.cumsum(lcp_lengths[:, None] < depths, axis=0, dtype=np.int32)
    return group_ids


def _iter_substrings(
    strings: pa.Array,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray | int,
) -> Iterator[bytes]:
    data, bounds = flatten_bytes(strings)
    buffer = data.tobytes()
    starts = bounds[row_indices] + offsets
    return (
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _remove_repeated_spans(window: int, batch: pa.RecordBatch) -> Columns:
    removed_spans = [
        get_covered_spans(repeats, window) for repeats in batch["repeats"].to_pylist()
    ]
    deduped_texts = [
        b"".join(text[gap] for gap in gaps_between(spans))
        for text, spans in zip(batch["text"].fill_null(b"").to_pylist(), removed_spans)
    ]
    return {"kept": deduped_texts, "removed": removed_spans}
