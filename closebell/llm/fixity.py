"""Audit replicas of a WARC collection with Merkle trees.

Records are the leaves. The levels above are progressively wider offset ranges, archives, hash
buckets of archives, and finally the replica's root. A node's digest covers the sorted keys and
digests of its children. Nodes are keyed by offset rather than by ordinal, so corruption that
merges or drops records only affects its own branch.

If all roots match, the replicas are identical and the audit stops early. Otherwise it descends
level by level, comparing only the children of mismatched nodes. A tree is an ordinary table:
persist it when a collection is finalized, and audit later trees against it.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.sql import summarize, with_sql
from closebell.llm import warc
from closebell.sources.workspace import materialize

NODE_KEYS = ["archive", "position"]
ARCHIVE_BUCKETS = 1_024
# SQL expressions for the parent's (archive, position) key at each level, from the leaves up. The
# parents are 128 KiB ranges, 16 MiB ranges, archives, archive buckets and the root.
PARENT_KEY_EXPRS = [
    ("archive", "shiftright(position, 17)"),
    ("archive", "shiftright(position, 7)"),
    ("archive", "0L"),
    ("''", f"pmod(xxhash64(archive), {ARCHIVE_BUCKETS})"),
    ("''", "0L"),
]
ROOT_LEVEL = len(PARENT_KEY_EXPRS)


def audit_replicas(spark: SparkSession, replica_paths: Mapping[str, str]) -> DataFrame:
    """Run ``locate_damage`` on WARC files, given a mapping of replica name to directory."""
    records = (
        warc.read_records(warc.read_archives(spark, path), payloads=False).withColumn(
            "replica", F.lit(name)
        )
        for name, path in replica_paths.items()
    )
    return locate_damage(
        build_merkle_trees(reduce(DataFrame.union, records)), list(replica_paths)
    )


def build_merkle_trees(records: DataFrame) -> DataFrame:
    """Build a tree per ``replica``, with nodes keyed by ``level``, ``archive`` and ``position``.

    The input is ``read_records`` output plus ``replica``; other columns are ignored. Leaves retain
    ``length``, ``url`` and ``intact``. Duplicate rows count once, and a replica without records
    has no nodes.
    """
    leaves = records.selectExpr(
        "replica",
        "archive",
        "offset AS position",
        "sha256 AS digest",
        "length",
        "intact",
        "url",
    )
    levels = [materialize(leaves)]
    for level in range(ROOT_LEVEL):
        children_expr = "sort_array(collect_set(struct(archive, position, digest)))"
        parents = summarize(
            _with_parent(levels[-1], level),
            ["replica", "parent_archive", "parent_position"],
            digest=f"unhex(sha2(to_json({children_expr}), 256))",
        )
        levels.append(materialize(parents.toDF("replica", *NODE_KEYS, "digest")))
    level_dfs = [
        nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )


def locate_damage(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return one row per damaged copy of each record on which the replicas disagree.

    A record's consensus version is the intact version held by more replicas than any other.
    ``finding`` is ``missing`` if no record starts at that ``offset`` of the ``archive``,
    ``corrupt`` if the bytes there fail their integrity checks, and ``differs`` otherwise.
    ``length`` is the size of the damaged copy. ``repair_from`` is the first replica with the
    consensus version, and ``url`` comes from that version. A tie has no consensus, so all copies
    are reported. Identical or empty replicas produce no rows, and damage shared by all replicas
    is not reported.
    """
    trees = trees.filter(F.col("replica").isin(list(replicas)))

    def find_mismatches(nodes: DataFrame) -> DataFrame:
        versions_expr = "collect_set(struct(replica, digest, length, intact, url))"
        node_versions = summarize(nodes, NODE_KEYS, versions=versions_expr)
        all_match = f"size(versions) = {len(replicas)} AND size(array_distinct(versions.digest)) = 1"
        return materialize(node_versions.filter(f"NOT ({all_match})"))

    mismatches = find_mismatches(trees.filter(f"level = {ROOT_LEVEL}"))
    for level in () if mismatches.isEmpty() else reversed(range(ROOT_LEVEL)):
        parents = mismatches.select(*NODE_KEYS).toDF(
            "parent_archive", "parent_position"
        )
        nodes = _with_parent(trees.filter(f"level = {level}"), level)
        mismatches = find_mismatches(nodes.join(parents, parents.columns, "semi"))
    return _classify_damaged_records(mismatches, replicas)


def _with_parent(nodes: DataFrame, level: int) -> DataFrame:
    archive_expr, position_expr = PARENT_KEY_EXPRS[level]
    return with_sql(nodes, parent_archive=archive_expr, parent_position=position_expr)


def _classify_damaged_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    def count_votes(version: str) -> str:
        return f"size(filter(versions, voter -> voter.intact AND voter.digest = {version}.digest))"

    wins_vote = f"other -> other.digest = one.digest OR {count_votes('other')} < {count_votes('one')}"
    consensus_expr = f"array_min(filter(versions, one -> one.intact AND forall(versions, {wins_vote})))"
    per_replica = with_sql(records, sound=consensus_expr).withColumn(
        "replica", F.explode(F.lit(list(replicas)))
    )
    replica_versions = with_sql(
        per_replica, own="get(filter(versions, one -> one.replica = replica), 0)"
    )
    is_damaged = (
        "IF(own IS NULL, array_max(versions.intact), NOT own.digest <=> sound.digest)"
    )
    return replica_versions.filter(is_damaged).selectExpr(
        "replica",
        "archive",
        "position AS offset",
        "own.length",
        "CASE WHEN own IS NULL THEN 'missing' WHEN own.intact THEN 'differs' ELSE 'corrupt' END"
        " AS finding",
        "sound.url",
        "sound.replica AS repair_from",
    )
