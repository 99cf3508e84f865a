"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

A router trained on a sample assigns each vector to one partition. A query probes its most likely
partitions and is compared exactly with every vector in them. The number of probes needed depends
on the data, so it is tuned by measuring recall against a brute-force search.

Vectors and queries are compared in block pairs of bounded size. Large partitions are split into
blocks, as are the queries routed to a hot partition. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import is_finite, summarize, with_sql
from closebell.llm.arrays import mark_run_starts, find_equal_runs, normalize_rows
from closebell.llm.batches import (
    Columns,
    compute_struct_column,
    map_groups,
    map_slices,
    list_array_to_matrix,
    columns_to_numpy,
    matrix_to_list_array,
)
from closebell.llm.frames import sample_by_hash
from closebell.llm.router import Router, fit_router
from closebell.sources.workspace import materialize

SAMPLE_ROWS_PER_PARTITION = 32
SMALLEST_BLOCK = 512
LARGEST_BLOCK = 8_192
QUERIES_PER_PRODUCT = 256
PRODUCT_ERROR = 1e-12
MATCH = "query_id long, vec_id long, score double, partition int"


class PartitionIndex(NamedTuple):
    """Indexed ``vectors`` with their ``partition``, and the ``recall`` measured at ``probes``."""

    vectors: DataFrame
    router: Router
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    neighbours: int = 5,
    min_recall: float = 0.97,
    sample_rows: int = 8_192,
    max_eval_queries: int = 400,
) -> PartitionIndex:
    """Index every valid ``embedding`` by its ``vec_id``.

    The router is trained on at most ``sample_rows`` vectors, with at most one partition per
    ``SAMPLE_ROWS_PER_PARTITION`` of them. Up to ``max_eval_queries`` held-out vectors are searched
    by brute force over all rows. The index uses the fewest probes that achieve ``min_recall`` on
    their top ``neighbours`` results.

    A row is invalid if its ID or vector is null, or if the vector is all zeros, contains a null,
    infinite or NaN value, or does not have the most common dimension. Other columns are ignored.
    An empty index returns no matches.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimension, num_rows = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = _filter_valid_vectors(vectors, dimension)
    sample = sample_by_hash(
        valid_vectors, "vec_id", sample_rows + max_eval_queries
    ).toArrow()
    eval_queries = sample[: min(max_eval_queries, len(sample) // 3)]
    train_vectors = (
        np.unique(_normalize_embeddings(sample[len(eval_queries) :]), axis=0)
        if num_rows
        else np.zeros((0, dimension))
    )
    max_partitions = min(
        math.sqrt(num_rows), len(train_vectors) / SAMPLE_ROWS_PER_PARTITION
    )
    router = fit_router(train_vectors, int(math.log2(max(max_partitions, 1))))
    assignment = compute_struct_column(
        partial(_home, router), "partition int", embedding=F.col("embedding")
    )
    indexed = materialize(
        valid_vectors.withColumn("partition", assignment["partition"])
    )
    if len(router.biases) == 1 or not len(eval_queries):
        return PartitionIndex(indexed, router, len(router.biases), 1.0)
    required_probes = _count_required_probes(indexed, router, eval_queries, neighbours)
    probes = int(np.quantile(required_probes, min_recall, method="higher"))
    return PartitionIndex(
        indexed, router, probes, float(np.mean(required_probes <= probes))
    )


def search(index: PartitionIndex, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """Return each query's top matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the double-precision cosine similarity, with ties broken by ascending ID. Queries
    have the same columns as the indexed rows and never match their own ID. Invalid queries return
    no matches. Duplicate rows count once, and results are merged for queries that share an ID.
    """
    route_fn = partial(_route_to_partitions, index.router, index.probes)
    probed_partitions = compute_struct_column(
        route_fn, "partitions array<int>", embedding=F.col("embedding")
    )["partitions"]
    valid_queries = _filter_valid_vectors(queries, len(index.router.weights))
    routed_queries = materialize(
        valid_queries.withColumn("partitions", probed_partitions)
    )
    query_probes = routed_queries.selectExpr(
        "vec_id", "embedding", "explode(partitions) AS partition"
    )
    vector_block_counts = summarize(
        index.vectors, ["partition"], down=_block_count_sql()
    )
    query_block_counts = summarize(
        query_probes, ["partition"], across=_block_count_sql()
    )
    # Safe to broadcast: the table has at most one row per router partition.
    block_counts = F.broadcast(
        vector_block_counts.join(query_block_counts, "partition")
    )
    vector_blocks = with_sql(
        index.vectors.join(block_counts, "partition"),
        is_query="false",
        row="pmod(xxhash64(vec_id), down)",
        column="explode(sequence(0, across - 1))",
    )
    query_blocks = with_sql(
        query_probes.join(block_counts, "partition"),
        is_query="true",
        row="explode(sequence(0, down - 1))",
        column="pmod(xxhash64(vec_id), across)",
    )
    block_pairs = vector_blocks.unionByName(query_blocks).drop("down", "across")
    search_fn = partial(_search_block_pairs, neighbours)
    matches = map_groups(block_pairs, ["partition", "row", "column"], search_fn, MATCH)
    return _select_top_matches(matches.drop("partition"), neighbours).select(
        "query_id", "rank", "vec_id", "score"
    )


def _block_count_sql() -> str:
    """Build SQL for the number of blocks in a partition.

    The other side is replicated once per block, so larger partitions use larger blocks.
    """
    block_size = (
        f"least(greatest(8 * sqrt(count(*)), {SMALLEST_BLOCK}), {LARGEST_BLOCK})"
    )
    return f"ceil(count(*) / {block_size})"


def _filter_valid_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    )
    valid_vectors = (
        vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding")
        .dropna()
        .filter(is_valid)
    )
    return (
        valid_vectors
        if length is None
        else valid_vectors.filter(f"size(embedding) = {length}")
    )


def _select_top_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` distinct matches per query.

    Spark plans the rank filter as a per-query limit both before and after the shuffle.
    """
    rank_sql = "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return with_sql(matches, rank=rank_sql).filter(f"rank <= {count}").distinct()


def _count_required_probes(
    indexed: DataFrame, router: Router, eval_queries: pa.Table, count: int
) -> np.ndarray:
    """Count the probes needed to retrieve each true neighbour of the evaluation queries."""
    ids, first_indices = np.unique(eval_queries["vec_id"].to_numpy(), return_index=True)
    query_vectors = _normalize_embeddings(eval_queries)[first_indices]

    def search_brute_force(batch: pa.RecordBatch) -> Columns:
        return _concat_matches(_find_nearest_in_block(ids, query_vectors, batch, count))

    ground_truth = _select_top_matches(
        map_slices(indexed, search_brute_force, MATCH), count
    ).toArrow()
    query_ids, partitions = columns_to_numpy(ground_truth, "query_id", "partition")
    return (
        1
        + np.argsort(router.ranked(query_vectors))[
            np.searchsorted(ids, query_ids), partitions
        ]
    )


def _normalize_embeddings(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """L2-normalize the embeddings.

    Prescaling by a power of two is exact and keeps the norm from overflowing or underflowing.
    """
    vectors = list_array_to_matrix(rows["embedding"]).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return normalize_rows(np.ldexp(vectors, -exponents))


def _home(router: Router, batch: pa.RecordBatch) -> Columns:
    return {"partition": router.home(_normalize_embeddings(batch))}


def _route_to_partitions(router: Router, probes: int, batch: pa.RecordBatch) -> Columns:
    return {
        "partitions": matrix_to_list_array(
            router.ranked(_normalize_embeddings(batch))[:, :probes]
        )
    }


def _search_block_pairs(count: int, batch: pa.RecordBatch) -> Columns:
    matches = []
    for start, size in zip(
        *find_equal_runs(*columns_to_numpy(batch, "partition", "row", "column"))
    ):
        block_pair = batch.slice(start, size)
        ids, is_query = columns_to_numpy(block_pair, "vec_id", "is_query")
        if is_query.any() and not is_query.all():
            query_vectors = _normalize_embeddings(block_pair.filter(is_query))
            matches.extend(
                _find_nearest_in_block(
                    ids[is_query], query_vectors, block_pair.filter(~is_query), count
                )
            )
    return _concat_matches(matches)


def _find_nearest_in_block(
    query_ids: np.ndarray, queries: np.ndarray, stored: pa.RecordBatch, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's top ``count`` matches within a block.

    Candidates are selected by matrix multiplication. Its rounding error depends on a vector's
    position in the block, so candidates are rescored individually to make equal vectors tie exactly.
    """
    (ids, partitions), vectors = columns_to_numpy(
        stored, "vec_id", "partition"
    ), _normalize_embeddings(stored)
    depth = min(count + 1 + len(ids) - len(np.unique(ids)), len(ids))
    for query_id, query, is_candidate in zip(
        query_ids, queries, _find_candidates(queries, vectors, depth)
    ):
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        scores = np.clip((vectors[candidates] * query).sum(axis=1), -1, 1)
        order = np.lexsort([ids[candidates], -scores])
        top_k = order[mark_run_starts(scores[order], ids[candidates[order]])][:count]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[
            top_k
        ], partitions[candidates[top_k]]


def _find_candidates(
    queries: np.ndarray, vectors: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(queries), QUERIES_PER_PRODUCT):
        scores = queries[start : start + QUERIES_PER_PRODUCT] @ vectors.T
        yield from scores >= np.partition(scores, -depth, axis=1)[
            :, [-depth]
        ] - PRODUCT_ERROR


def _concat_matches(matches: Iterator[tuple[np.ndarray, ...]]) -> Columns:
    empty_columns = dict.fromkeys(("query_id", "vec_id", "score", "partition"), ())
    return empty_columns | dict(zip(empty_columns, map(np.concatenate, zip(*matches))))
