"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. Compute each text's shingle set digest, LSH band keys and odd sketch in a single pass.
2. Deduplicate identical shingle sets, regardless of how many documents share them.
3. Compare the sketches of sets that share an LSH bucket, and cluster the candidate pairs.
4. Recompute each candidate set, shuffle it once to its cluster, and verify the edges there.
5. Group near duplicates by taking the connected components of the verified edges.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import join_aggregate_skew_aware, summarize, with_sql
from closebell.llm import odd_sketch
from closebell.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_slices,
    list_array_to_matrix,
    matrix_to_list_array,
)
from closebell.llm.frames import (
    broadcast_if_small,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from closebell.llm.linking import PairPredicate, find_spanning_edges
from closebell.operators.components import connected_components
from closebell.operators.ranking import first_rows
from closebell.sources.workspace import materialize, materialize_and_clean_up

SKETCHES_PER_BLOCK = 512
SETS_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 1_000_000
SIGNATURE = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
)


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are ASCII-lowercased and compared as sets of shingles of ``shingle_words`` words. Two
    texts match if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest ID in the connected component, and the document with that ID is kept. Every match is
    verified exactly. The false negative rate of the LSH and sketch filters is below one in a
    million for a pair at the threshold, and far lower for more similar pairs.

    A text shorter than ``shingle_words`` forms one shingle. Null texts and texts without words
    have no shingles and never match. Texts are never truncated. Rows that share an ID are treated
    as one document, which matches whenever any of its texts does. Rows with a null ID never match,
    have no component and are kept. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")

    def build_groups() -> DataFrame:
        texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
        signature_fn = partial(
            _compute_signatures, shingle_words, odd_sketch.choose_band_shape(threshold)
        )
        signatures = materialize(map_slices(texts, signature_fn, SIGNATURE))
        valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_sets = _deduplicate_shingle_sets(valid_signatures)
        exact_duplicates = valid_signatures.join(
            unique_sets.filter("holders > 1").select("digest", "node"), "digest"
        )
        verified_edges = _verify_candidate_edges(
            texts,
            _find_candidate_clusters(unique_sets, threshold),
            threshold,
            shingle_words,
        )
        components = connected_components(
            verified_edges.union(exact_duplicates.select("doc_id", "node"))
        )
        return signatures.join(components, F.expr("doc_id = node"), "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )

    return materialize_and_clean_up(build_groups)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_near_duplicate_groups``.

    If several rows share the retained ID, the one whose text sorts first is kept. All rows with a
    null ID are kept.
    """
    groups = find_near_duplicate_groups(docs, threshold, shingle_words).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = summarize(groups, ["doc_id"], kept="every(kept)", holders="count(*)")
    affected_ids = materialize(
        id_stats.filter("NOT kept OR holders > 1").drop("holders")
    )
    aliased_docs = alias_passthrough_columns(docs, "doc_id", "text")
    deduplicated = aliased_docs.join(broadcast_if_small(affected_ids), "doc_id", "anti")
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        duplicate_id_rows = aliased_docs.join(
            broadcast_if_small(duplicate_ids), "doc_id", "semi"
        )
        deduplicated = deduplicated.unionByName(
            first_rows(duplicate_id_rows, ["doc_id"], ["text NULLS LAST"])
        )
    return restore_passthrough_columns(deduplicated, docs)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per shingle set, with a surrogate ``key`` and its smallest ID as ``node``."""
    unique_sets = summarize(
        signatures,
        ["digest"],
        node="min(doc_id)",
        holders="count(*)",
        bands="first(bands)",
        sketch="first(sketch)",
    )
    return materialize(unique_sets.withColumn("key", F.monotonically_increasing_id()))


def _find_candidate_clusters(unique_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``group`` and ``centrality`` of each ``node`` with at least one sketch match.

    Centrality is the sum of a set's LSH bucket sizes, because the original of many edited copies
    falls in the largest bucket of every band.
    """
    bucket_entries = unique_sets.selectExpr("key", "explode(bands) AS bucket")
    collisions = join_aggregate_skew_aware(
        bucket_entries,
        bucket_entries.groupBy("bucket").count().filter("count > 1"),
        "bucket",
    )
    buckets_by_set = summarize(
        collisions, ["key"], buckets="collect_set(bucket)", centrality="sum(count)"
    )
    candidates = materialize(
        unique_sets.select("key", "node", "sketch").join(buckets_by_set, "key")
    )
    bucket_members = with_sql(
        candidates, group="explode(buckets)", weight=f"1 / {SKETCHES_PER_BLOCK}"
    )
    edges = find_spanning_edges(
        bucket_members.drop("buckets"), partial(_make_sketch_predicate, threshold)
    )
    node_roots = connected_components(edges).selectExpr(
        "explode(array(node, root)) AS node", "root"
    )
    clustered = candidates.join(node_roots.distinct(), "node")
    return materialize(
        summarize(clustered, ["node"], group="min(root)", centrality="max(centrality)")
    )


def _verify_candidate_edges(
    texts: DataFrame, clusters: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    clustered = texts.toDF("node", "text").join(broadcast_if_small(clusters), "node")
    schema = (
        "group long, node long, centrality long, sketch array<long>, shingles binary"
    )
    cluster_members = with_sql(
        map_slices(
            clustered, partial(_compute_shingles_and_sketches, shingle_words), schema
        ),
        key="monotonically_increasing_id()",
        weight=f"""least(1, greatest(1 / {SETS_PER_BLOCK},
                                     length(shingles) / {8 * SHINGLES_PER_BLOCK}))""",
    )
    return find_spanning_edges(
        materialize(cluster_members), partial(_make_exact_predicate, threshold)
    )


def _compute_signatures(
    shingle_words: int, shape: tuple[int, int], batch: pa.RecordBatch
) -> Columns:
    shingles, offsets = odd_sketch.build_shingle_sets(batch["text"], shingle_words)
    minhashes = odd_sketch.compute_minhash_signatures(shingles, offsets)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        "bands": matrix_to_list_array(odd_sketch.compute_band_keys(minhashes, *shape)),
        "sketch": matrix_to_list_array(odd_sketch.build_odd_sketches(minhashes)),
    }


def _compute_shingles_and_sketches(
    shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    shingles, offsets = odd_sketch.build_shingle_sets(batch["text"], shingle_words)
    sketches = odd_sketch.build_odd_sketches(
        odd_sketch.compute_minhash_signatures(shingles, offsets)
    )
    passthrough = {name: batch[name] for name in ("group", "node", "centrality")}
    return {
        **passthrough,
        "sketch": matrix_to_list_array(sketches),
        "shingles": to_binary_array(shingles, offsets),
    }


def _make_sketch_predicate(threshold: float, batch: pa.RecordBatch) -> PairPredicate:
    sketches = list_array_to_matrix(batch["sketch"])
    cutoff = odd_sketch.compute_estimate_cutoff(threshold)
    return lambda left, right: (
        odd_sketch.estimate_jaccard(sketches[left], sketches[right]) >= cutoff
    )


def _make_exact_predicate(threshold: float, batch: pa.RecordBatch) -> PairPredicate:
    is_candidate = _make_sketch_predicate(threshold, batch)
    data, offsets = flatten_bytes(batch["shingles"])
    shingle_sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        overlap = int(
            np.count_nonzero(
                right_set.take(right_set.searchsorted(left_set), mode="clip")
                == left_set
            )
        )
        return denominator * overlap >= numerator * (
            len(left_set) + len(right_set) - overlap
        )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = is_candidate(left, right)
        mask[mask] = [
            meets_threshold(shingle_sets[a], shingle_sets[b])
            for a, b in zip(left[mask], right[mask])
        ]
        return mask

    return verify_pairs
