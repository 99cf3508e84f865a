"""Find connected components within groups from a pairwise predicate, without materializing pairs.

Each task only compares members it has not yet connected, and emits one edge per member. A large
group is hash-partitioned into blocks, and its most central member (the hub) is replicated to each
block. Members connected to the hub within their block need no further comparison with each other,
so a large group of duplicates takes linear time. Only the remaining (``loose``) members are
compared with every other member, one pair of blocks at a time.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebell.functions.sql import join_aggregate_skew_aware, summarize, with_sql
from closebell.llm.arrays import mark_run_starts, find_equal_runs
from closebell.llm.batches import Columns, map_groups, columns_to_numpy
from closebell.sources.workspace import materialize

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Tester = Callable[[pa.RecordBatch], PairPredicate]


def find_spanning_edges(members: DataFrame, tester: Tester) -> DataFrame:
    """Return edges (``node``, ``root``) spanning the components of each group's matching pairs.

    Each member has a ``group``, a ``key`` unique within that group, the ``node`` it represents,
    a ``centrality``, a ``weight`` as a fraction of block capacity, and any columns the predicate
    reads. ``tester`` takes a batch of members and returns a predicate on two arrays of row indices.
    """
    group_stats = summarize(
        members,
        ["group"],
        blocks="ceil(sum(weight))",
        hub="max(struct(centrality, key)).key",
    )
    blocked_members = with_sql(
        join_aggregate_skew_aware(members, group_stats, "group"),
        block="explode(IF(key = hub, sequence(0, blocks - 1), array(pmod(xxhash64(key), blocks))))",
    )
    schema = "group long, key long, node long, root long, blocks long, weight double, loose boolean"
    local_components = materialize(
        map_groups(
            blocked_members,
            ["group", "block"],
            partial(_link_within_blocks, tester),
            schema,
        )
    )
    edges = local_components.select("node", "root")
    multi_block_members = local_components.filter("blocks > 1")
    if not multi_block_members.filter("loose").isEmpty():
        block_pairs = _build_block_pairs(members, multi_block_members)
        link_pairs = partial(_link_block_pairs, tester)
        cross_block_edges = map_groups(
            block_pairs, ["group", "low", "high"], link_pairs, "node long, root long"
        )
        edges = edges.union(cross_block_edges)
    return edges.filter("node != root")


def _build_block_pairs(members: DataFrame, multi_block_members: DataFrame) -> DataFrame:
    """Reassign members to blocks and replicate them to their block pairs that have a loose block.

    Loose blocks hold the members not connected to the hub, and are numbered first.
    """
    group_stats = summarize(
        multi_block_members,
        ["group"],
        loose_blocks="ceil(sum(IF(loose, weight, 0)))",
        hub_blocks="ceil(sum(IF(loose, 0, weight)))",
        hub_root="min(IF(loose, NULL, root))",
    )
    member_states = summarize(
        multi_block_members, ["group", "key"], loose="any(loose)", root="min(root)"
    )
    unresolved = join_aggregate_skew_aware(
        member_states, group_stats.filter("loose_blocks > 0"), "group"
    )
    blocked_members = with_sql(
        members.join(unresolved, ["group", "key"]),
        root="IF(loose, root, hub_root)",
        block="""IF(loose, pmod(xxhash64(key), loose_blocks),
                    loose_blocks + pmod(xxhash64(key), hub_blocks))""",
        partner="explode(sequence(0, loose_blocks - 1 + IF(loose, hub_blocks, 0)))",
    )
    pair_key_exprs = [
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    ]
    return blocked_members.selectExpr(
        *members.columns, "root", "block", *pair_key_exprs
    )


def _link_within_blocks(tester: Tester, batch: pa.RecordBatch) -> Columns:
    group, block, key, hub, node = columns_to_numpy(
        batch, "group", "block", "key", "hub", "node"
    )
    _, block_sizes = find_equal_runs(group, block)
    component_ids = _find_component_roots(
        np.arange(len(batch)), block_sizes, tester(batch)
    )
    is_loose = component_ids != np.repeat(component_ids[key == hub], block_sizes)
    passthrough_cols = {
        name: batch[name] for name in ("group", "key", "node", "blocks", "weight")
    }
    return {
        **passthrough_cols,
        "root": _min_node_per_component(node, component_ids),
        "loose": is_loose,
    }


def _link_block_pairs(tester: Tester, batch: pa.RecordBatch) -> Columns:
    group, low, high, block, root = columns_to_numpy(
        batch, "group", "low", "high", "block", "root"
    )
    component_keys = np.stack(
        [np.cumsum(mark_run_starts(group, low, high)), root], axis=1
    )
    _, first_rows, inverse = np.unique(
        component_keys, axis=0, return_index=True, return_inverse=True
    )
    predicate = tester(batch)

    def match_across_blocks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = (block[left] != block[right]) | (low[left] == high[left])
        matches[matches] = predicate(left[matches], right[matches])
        return matches

    component_ids = _find_component_roots(
        first_rows[inverse], find_equal_runs(group, low, high)[1], match_across_blocks
    )
    new_root = _min_node_per_component(root, component_ids)
    changed_rows = first_rows[root[first_rows] != new_root[first_rows]]
    return {"node": root[changed_rows], "root": new_root[changed_rows]}


def _find_component_roots(
    parents: np.ndarray, group_sizes: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Run union-find within contiguous groups, mapping each row to its component's first row.

    Vectorized across groups: each row is compared with the row one ahead, then two, and so on.
    """
    group_ends = np.repeat(np.cumsum(group_sizes), group_sizes)
    rows = np.arange(len(parents))
    for offset in range(1, group_sizes.max()):
        rows = rows[rows + offset < group_ends[rows]]
        candidates = rows[parents[rows] != parents[rows + offset]]
        to_merge = (
            candidates[predicate(candidates, candidates + offset)]
            if len(candidates)
            else candidates
        )
        while len(to_merge):
            left = parents[to_merge]
            right = parents[to_merge + offset]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parents[parents], parents):
                parents = parents[parents]
            to_merge = to_merge[parents[to_merge] != parents[to_merge + offset]]
    return parents


def _min_node_per_component(nodes: np.ndarray, component_ids: np.ndarray) -> np.ndarray:
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, component_ids, nodes)
    return min_nodes[component_ids]
