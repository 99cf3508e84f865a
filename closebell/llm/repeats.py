"""Detection of repeated text windows by minimiser partitioning.

1. Scan each text for its runs, without extracting their content.
2. Count minimisers. A run with a unique minimiser cannot repeat, so its content is not shuffled.
3. Shuffle each remaining run to its minimiser's bucket as one packed string, and match it there.
4. Salt skewed buckets into parts. Each part emits a 128-bit digest per distinct window, and the
   digests identify repeats across parts. A bucket of n runs has at most sqrt(n) parts, so neither
   step groups much more than sqrt(n) of them, even if most documents share a passage.
5. Join the repeated windows back to their documents.

Texts are shuffled once: extracting the strings and joining the result reuse the same exchange.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from closebell.functions.sql import join_aggregate_skew_aware, summarize, with_sql
from closebell.llm.arrays import lengths_to_offsets, mark_run_starts, find_equal_runs
from closebell.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_groups,
    map_slices,
    columns_to_numpy,
)
from closebell.llm.frames import with_surrogate_key
from closebell.llm.minimizers import Runs
from closebell.sources.workspace import materialize, materialize_and_clean_up

KEY = ["id", "tag"]
RUNS_PER_PART = 1_000
PARTS_PER_TASK = 8
ROUTES_PER_PART = 4
PLACE = "id long, tag long, start int, windows int"
WITNESS = np.dtype([("digest", "V16"), ("id", "i8"), ("tag", "i8"), ("start", "i4")])


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of symbols in a text."""

    start: int
    end: int


class Matcher(Protocol):
    """Interface for defining windows and finding identical ones within a bucket.

    With ``keeps_first``, a window counts as repeated only if it occurs in a document with a
    smaller id. Otherwise, all occurrences of a window that occurs more than once count.
    """

    window: int
    keeps_first: bool

    def scan(self, texts: pa.Array) -> tuple[Runs, np.ndarray]:
        """Return the texts' runs and a mask of those known to repeat without a shuffle."""

    def pack(self, texts: pa.Array, runs: Runs) -> pa.Array:
        """Pack the content of each run into one string."""

    def classify(self, strings: pa.RecordBatch, buckets: np.ndarray) -> np.ndarray:
        """Return a zero-based group id per window, shared by identical windows in a bucket."""

    def cut(
        self, packed: pa.Array, rows: np.ndarray, offsets: np.ndarray
    ) -> Iterable[bytes]:
        """Extract the content of the windows at the given rows and offsets."""


def with_repeats(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Apply ``with_surrogate_key`` and add the ``repeats`` column read by ``get_covered_spans``."""
    keyed_docs = with_surrogate_key(docs, "text")
    eligible_docs = (
        keyed_docs.filter("doc_id IS NOT NULL") if matcher.keeps_first else keyed_docs
    )
    runs_by_doc = materialize_and_clean_up(
        lambda: _classify_runs(eligible_docs.select(*KEY, "text"), matcher)
    )
    partitioned_docs = keyed_docs.repartition(*KEY)
    candidate_runs = runs_by_doc.filter("size(travelling) > 0").drop("known")
    strings = map_slices(
        partitioned_docs.dropDuplicates(KEY).join(candidate_runs, KEY),
        partial(_pack_runs, matcher),
        f"{PLACE}, anchor int, minimizer long, parts int, packed binary",
    )
    partial_results = map_groups(
        with_sql(strings, part="int(pmod(xxhash64(tag, start), parts))"),
        ["minimizer", "part"],
        partial(_find_repeats_within_parts, matcher),
        f"route long, {PLACE}, witnesses binary",
    )
    matches = map_groups(
        partial_results, ["route"], partial(_find_repeats_across_parts, matcher), PLACE
    )
    repeats = matches.union(runs_by_doc.selectExpr(*KEY, "inline(known)"))
    repeats_by_doc = summarize(
        repeats, KEY, repeats="collect_set(struct(start, windows))"
    )
    return partitioned_docs.join(repeats_by_doc, KEY, "left")


def get_covered_spans(repeats: list[dict] | None, window: int) -> list[Span]:
    """Merge a document's overlapping or adjacent repeated windows into sorted spans."""
    spans: list[Span] = []
    for start, num_windows in sorted(
        (run["start"], run["windows"]) for run in repeats or ()
    ):
        end = start + num_windows + window - 1
        if spans and start <= spans[-1].end:
            spans[-1] = Span(spans[-1].start, max(spans[-1].end, end))
        else:
            spans.append(Span(start, end))
    return spans


def gaps_between(spans: list[Span]) -> list[slice]:
    """Return the slices of a text before, between and after ``spans``."""
    starts = [0, *(span.end for span in spans)]
    ends = [*(span.start for span in spans), None]
    return list(map(slice, starts, ends))


def _classify_runs(texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Collect each document's candidate runs to shuffle (``travelling``) and ``known`` repeats."""
    schema = f"{PLACE}, anchor int, minimizer long, known boolean"
    runs = materialize(map_slices(texts, partial(_scan, matcher), schema))
    unresolved_runs = runs.filter("NOT known")
    buckets = summarize(
        unresolved_runs,
        ["minimizer"],
        size=f"sum(ceil(windows / {matcher.window}))",
        shared="min(id) < max(id)" if matcher.keeps_first else "count(*) > 1",
    )
    num_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part_size = min(
        RUNS_PER_PART, max(runs.count() // (PARTS_PER_TASK * num_tasks), 100)
    )
    parts_sql = f"int(ceil(least(size / {part_size}, sqrt(size)))) AS parts"
    shared_buckets = buckets.filter("shared").selectExpr("minimizer", parts_sql)
    candidate_runs = join_aggregate_skew_aware(
        unresolved_runs, shared_buckets, "minimizer"
    )
    return summarize(
        candidate_runs.unionByName(runs.filter("known"), allowMissingColumns=True),
        KEY,
        travelling="collect_set(IF(known, NULL, struct(start, windows, anchor, minimizer, parts)))",
        known="collect_set(IF(known, struct(start, windows), NULL))",
    )


def _scan(matcher: Matcher, batch: pa.RecordBatch) -> Columns:
    runs, is_known_repeat = matcher.scan(batch["text"])
    return {**_take_keys(batch, runs.text), **runs._asdict(), "known": is_known_repeat}


def _pack_runs(matcher: Matcher, batch: pa.RecordBatch) -> Columns:
    candidates = pa.RecordBatch.from_struct_array(batch["travelling"].flatten())
    text_indices = pc.list_parent_indices(batch["travelling"]).to_numpy()
    runs = Runs(
        text_indices,
        *columns_to_numpy(candidates, "start", "windows", "anchor", "minimizer"),
    )
    packed = matcher.pack(batch["text"], runs)
    return {
        **_take_keys(batch, text_indices),
        **runs._asdict(),
        "parts": candidates["parts"],
        "packed": packed,
    }


def _find_repeats_within_parts(matcher: Matcher, strings: pa.RecordBatch) -> Columns:
    """Return rows for repeats within each part, followed by digest rows for salted buckets."""
    ids, starts, window_counts = columns_to_numpy(strings, "id", "start", "windows")
    group_ids = matcher.classify(
        strings,
        np.cumsum(mark_run_starts(*columns_to_numpy(strings, "minimizer", "part"))),
    )
    is_repeated = _is_repeated(
        group_ids, np.repeat(ids, window_counts), matcher.keeps_first
    )
    bounds = lengths_to_offsets(window_counts)
    is_run_start = mark_run_starts(is_repeated)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(group_ids))[is_repeated[run_starts]]
    rows, offsets = _locate_windows(run_starts[is_repeated[run_starts]], bounds)
    repeats = {
        **_take_keys(strings, rows),
        "start": starts[rows] + offsets,
        "windows": lengths,
    }
    tables = [
        pa.table({**repeats, "route": repeats["tag"]}),
        _build_window_summaries(matcher, strings, group_ids),
    ]
    combined = pa.concat_tables(tables, promote_options="default")
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _build_window_summaries(
    matcher: Matcher, strings: pa.RecordBatch, group_ids: np.ndarray
) -> pa.Table:
    """Pack window digests and locations by a digest-derived shuffle key for cross-part matching."""
    ids, tags, starts, window_counts, minimizers, part_counts = columns_to_numpy(
        strings, "id", "tag", "start", "windows", "minimizer", "parts"
    )
    window_indices = np.flatnonzero(np.repeat(part_counts > 1, window_counts))
    rows, offsets = _locate_windows(window_indices, lengths_to_offsets(window_counts))
    if matcher.keeps_first:
        selected = ~_is_repeated(group_ids[window_indices], ids[rows], keeps_first=True)
    else:
        selected = np.unique(group_ids[window_indices], return_index=True)[1]
    rows, offsets = rows[selected], offsets[selected]
    digests = b"".join(
        map(xxhash.xxh3_128_digest, matcher.cut(strings["packed"], rows, offsets))
    )
    columns = [
        np.frombuffer(digests, "V16"),
        ids[rows],
        tags[rows],
        starts[rows] + offsets,
    ]
    salts = np.frombuffer(digests, np.int64)[::2] % (
        ROUTES_PER_PART * part_counts[rows]
    )
    shuffle_keys = minimizers[rows] + salts
    order = np.argsort(shuffle_keys)
    run_starts, run_lengths = find_equal_runs(shuffle_keys[order])
    packed = to_binary_array(
        np.rec.fromarrays(columns, WITNESS)[order], lengths_to_offsets(run_lengths)
    )
    return pa.table({"route": shuffle_keys[order][run_starts], "witnesses": packed})


def _find_repeats_across_parts(matcher: Matcher, batch: pa.RecordBatch) -> Columns:
    """Find repeats across parts by digest and append them to those found within parts."""
    summaries = flatten_bytes(batch["witnesses"])[0].view(WITNESS)
    group_ids = np.unique(summaries["digest"], return_inverse=True)[1]
    repeated = summaries[_is_repeated(group_ids, summaries["id"], matcher.keeps_first)]
    across_parts = {name: repeated[name] for name in (*KEY, "start")}
    across_parts["windows"] = np.ones(len(repeated), np.int32)
    within_parts = batch.filter(batch["witnesses"].is_null())
    return {
        name: np.concatenate([within_parts[name], values])
        for name, values in across_parts.items()
    }


def _is_repeated(
    group_ids: np.ndarray, ids: np.ndarray, keeps_first: bool
) -> np.ndarray:
    counts = np.bincount(group_ids)
    if not keeps_first:
        return counts[group_ids] > 1
    min_ids = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, ids)
    return ids > min_ids[group_ids]


def _locate_windows(
    window_indices: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each flat window index to its packed string's row and its offset within that string."""
    rows = np.searchsorted(bounds, window_indices, "right") - 1
    return rows, window_indices - bounds[rows]


def _take_keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in KEY}
