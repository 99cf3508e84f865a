"""Sum-of-squares bin packing of document pieces into training sequences.

Let N(g) be the number of open sequences with remaining capacity g. Each piece is placed to minimize
the sum of N(g)^2. This keeps gaps of every size available, so later pieces tend to fit exactly
(Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006). Pieces are hashed into
shards that are packed independently, at a cost of about one extra sequence per shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import summarize
from closebell.llm.arrays import lengths_to_offsets, find_equal_runs
from closebell.llm.batches import Columns, map_groups, columns_to_numpy
from closebell.llm.frames import restore_passthrough_columns, alias_passthrough_columns
from closebell.sources.workspace import materialize

MAX_PASSES = 8
INFEASIBLE_COST = 1 << 40


def pack_pieces(
    pieces: DataFrame, capacity: int = 2_048, shard_pieces: int = 50_000
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Pieces in a sequence are contiguous from offset 0. Duplicate rows are packed separately, and
    ties are broken by tightest fit. Raises ``ValueError`` if any length is null or not between 1
    and ``capacity``. Other columns do not affect packing and are passed through unless they share
    a name with an output column. Empty input produces empty output.
    """
    # Materialize the row IDs so they stay stable across task retries and recomputation.
    pieces_with_ids = alias_passthrough_columns(pieces, "length").withColumn(
        "row", F.monotonically_increasing_id()
    )
    keyed_pieces = materialize(pieces_with_ids)
    valid_count_sql = f"count_if(length BETWEEN 1 AND {capacity})"
    total_count, valid_count = keyed_pieces.selectExpr(
        "count(*)", valid_count_sql
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    shard_sql = f"pmod(xxhash64(row), {total_count // shard_pieces + 1}) AS shard"
    assignments = map_groups(
        keyed_pieces.selectExpr("row", "length", shard_sql),
        ["shard"],
        partial(_pack_shards, capacity),
        "row long, sequence_id long, offset long",
    )
    packed_pieces = keyed_pieces.join(assignments, "row")
    return restore_passthrough_columns(
        packed_pieces, pieces, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and list the ``doc_ids`` and ``lengths`` of its pieces."""
    parts_sql = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return summarize(packed_pieces, ["sequence_id"], parts=parts_sql).selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        "aggregate(parts.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
    )


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items in the given order and return each item's zero-based bin index.

    ``remove_cost[g]`` and ``add_cost[g]`` hold the change in the sum of squares from removing or
    adding a bin with remaining capacity ``g``. Empty and full bins are excluded from the sum.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    remove_cost = np.full(capacity + 1, INFEASIBLE_COST)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity] = add_cost[0] = 0
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    for item, length in enumerate(lengths.tolist()):
        remaining = int((remove_cost[length:] + add_cost[:-length]).argmin())
        if remaining + length == capacity:
            bins[item], num_bins = num_bins, num_bins + 1
        else:
            bins[item] = bins_by_gap[remaining + length].pop()
        bins_by_gap[remaining].append(bins[item])
        for gap in (remaining, remaining + length):
            if 0 < gap < capacity:
                count = len(bins_by_gap[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * count if count else INFEASIBLE_COST
                ), 2 * count + 1
    return bins


def _pack_multi_pass(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack all items, then repack underfilled bins while doing so reduces the bin count.

    The heuristic reserves gaps for items that never arrive; each extra pass leaves fewer of them.
    """
    bins = pack_by_sum_of_squares(lengths, capacity)
    for _ in range(MAX_PASSES - 1):
        in_underfilled_bin = np.bincount(bins, lengths)[bins] < capacity
        repacked_bins = pack_by_sum_of_squares(lengths[in_underfilled_bin], capacity)
        if len(np.unique(repacked_bins)) >= len(np.unique(bins[in_underfilled_bin])):
            break
        bins[in_underfilled_bin] = bins.max() + 1 + repacked_bins
    return bins


def _pack_shards(capacity: int, batch: pa.RecordBatch) -> Columns:
    """Pack each shard, longest pieces first. A sequence's ID is the row ID of its first piece."""
    sort_keys = {"shard": "ascending", "length": "descending", "row": "ascending"}
    shards, lengths, row_ids = columns_to_numpy(
        batch.sort_by(list(sort_keys.items())), *sort_keys
    )
    lengths_by_shard = np.split(lengths, find_equal_runs(shards)[0][1:])
    bins = np.concatenate(
        [
            _pack_multi_pass(shard_lengths, capacity)
            for shard_lengths in lengths_by_shard
        ]
    )
    order = np.lexsort([bins, shards])
    first_indices, piece_counts = find_equal_runs(shards[order], bins[order])
    offsets = lengths_to_offsets(lengths[order])[:-1]
    return {
        "row": row_ids[order],
        "sequence_id": np.repeat(row_ids[order][first_indices], piece_counts),
        "offset": offsets - np.repeat(offsets[first_indices], piece_counts),
    }
