"""Passage deduplication against earlier documents, using super-k-mer partitioning.

Adapted from genomic k-mer counting (Deorowicz et al., "KMC 2", 2015), with words in place of
bases. Consecutive windows that share a minimiser are shuffled as one string, a super-k-mer, so
each word is shuffled about three times rather than once per window. Each minimiser bucket unpacks
its windows and sorts them word by word to find exact matches.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.arrays import (
    lengths_to_offsets,
    gram_hashes,
    concat_ranges,
    find_equal_runs,
)
from closebell.llm.batches import Columns, compute_struct_column
from closebell.llm.frames import restore_passthrough_columns
from closebell.llm.minimizers import MAX_WINDOW_LENGTH, Runs, find_minimizer_runs
from closebell.llm.repeats import get_covered_spans, gaps_between, with_repeats
from closebell.llm.words import Words, split_words

MAX_WINDOWS_PER_STRING = 4_096
WORD_AND_SPACE = re.compile(rb"\s*\S+\s*")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every ``window``-word passage found in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and windows are matched on the
    original input. Remaining words keep their spacing. Adds ``n_words``, the count before removal,
    and ``removed``, the removed spans as zero-based ``start`` and ``end`` word offsets.

    Null, empty and short texts are unchanged, and long texts are scanned in full. Rows with the
    same id are not deduplicated against each other, and duplicate rows get the same result.
    Rows with a null id are excluded from matching. Other columns pass through unless they share
    an output column's name. Empty input gives empty output.
    """
    if not 1 <= window <= MAX_WINDOW_LENGTH:
        raise ValueError(f"A window has 1 to {MAX_WINDOW_LENGTH} words")
    dedup_result = compute_struct_column(
        partial(_remove_repeated_spans, window),
        "text binary, n_words long, removed array<struct<start: long, end: long>>",
        text=F.col("text").cast("binary"),
        repeats=F.col("repeats"),
    )
    return restore_passthrough_columns(
        with_repeats(docs, SuperKmers(window)).withColumn("cut", dedup_result),
        docs,
        text=F.col("cut.text").cast("string"),
        n_words=F.col("cut.n_words"),
        removed=F.col("cut.removed"),
    )


class SuperKmers:
    """Word-window matcher for ``with_repeats``. Minimisers are a quarter of the window length."""

    keeps_first = True

    def __init__(self, window: int):
        self.window = window

    def scan(self, texts: pa.Array) -> tuple[Runs, np.ndarray]:
        """Find runs, merging adjacent ones that share a minimiser to keep repeated words compact."""
        words = split_words(texts)
        hash_grams = partial(gram_hashes, length=max(self.window // 4, 1))
        runs = find_minimizer_runs(
            words.hashes(), lengths_to_offsets(words.counts), self.window, hash_grams
        )
        group_starts, _ = find_equal_runs(
            runs.text, runs.minimizer, runs.start // MAX_WINDOWS_PER_STRING
        )
        merged_runs = runs.take(group_starts)._replace(
            windows=np.add.reduceat(runs.windows, group_starts)
        )
        return merged_runs, np.zeros(len(group_starts), bool)

    def pack(self, texts: pa.Array, runs: Runs) -> pa.Array:
        return _join_word_spans(
            split_words(texts), runs.text, runs.start, runs.windows + self.window - 1
        )

    def classify(self, strings: pa.RecordBatch, buckets: np.ndarray) -> np.ndarray:
        words = _unpack_words(strings["packed"])
        window_counts = strings["windows"].to_numpy()
        starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], window_counts)
        windows = np.empty((len(starts), 1 + self.window), np.int32)
        windows[:, 0] = np.repeat(buckets, window_counts)
        windows[:, 1:] = sliding_window_view(words.ids, self.window)[starts]
        return np.unique(
            windows.view(f"V{windows.strides[0]}").ravel(), return_inverse=True
        )[1]

    def cut(
        self, packed: pa.Array, rows: np.ndarray, offsets: np.ndarray
    ) -> list[bytes]:
        if not len(rows):
            return []
        lengths = np.full(len(rows), self.window)
        return _join_word_spans(
            _unpack_words(packed), rows, offsets, lengths
        ).to_pylist()


def _unpack_words(packed: pa.Array) -> Words:
    return split_words(packed.cast(pa.binary()).view(pa.string()))


def _join_word_spans(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Join the words of each span with single spaces."""
    word_ids = words.ids[
        concat_ranges(lengths_to_offsets(words.counts)[text_indices] + starts, lengths)
    ]
    word_bytes = words.vocabulary.cast(pa.binary()).take(word_ids)
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(lengths), word_bytes), b" "
    )


def _remove_repeated_spans(window: int, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    word_counts = [len(text.split()) if text else 0 for text in texts]
    removed_spans = [
        get_covered_spans(repeats, window) for repeats in batch["repeats"].to_pylist()
    ]
    for row, spans in enumerate(removed_spans):
        if spans:
            words = WORD_AND_SPACE.findall(texts[row])
            remaining_text = b"".join(
                b"".join(words[gap]) for gap in gaps_between(spans)
            )
            texts[row] = (
                remaining_text.rstrip()
                if spans[-1].end == len(words)
                else remaining_text
            )
    return {"text": texts, "n_words": word_counts, "removed": removed_spans}
