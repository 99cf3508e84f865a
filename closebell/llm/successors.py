"""Pair each document with its successor by id, without a global sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.frames import (
    sample_by_hash,
    restore_passthrough_columns,
    alias_passthrough_columns,
)

RANGES_PER_PARTITION = 16
MOST_RANGES = 200_000


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the next document's text by ``doc_id``, wrapping from last to first.

    Ids are range-partitioned on hash-sampled boundaries. The first document of each range is
    replicated to the previous range, flagged ``guest``, so one shuffle and a small window suffice.

    Rows with the same id are ordered by text. A row with a null id gets a null ``next_text`` and
    is never a successor. Other columns pass through, and empty input gives empty output.
    """
    rows = alias_passthrough_columns(docs, "doc_id", "text")
    boundaries = _sample_range_boundaries(rows)
    boundary_array = F.from_json(F.lit(str(boundaries)), "array<bigint>")
    null_id_range = -1 - F.pmod(F.xxhash64("text"), F.lit(MOST_RANGES))
    has_id = F.col("doc_id").isNotNull()
    range_index = F.col("home")
    bucketed_docs = rows.withColumn(
        "home",
        F.when(has_id, _find_range_index(boundary_array, len(boundaries))).otherwise(
            null_id_range
        ),
    )
    is_boundary = F.get(boundary_array, range_index.cast("int")) == F.col("doc_id")
    replica_flags = F.when(is_boundary, F.lit([False, True])).otherwise(F.lit([False]))
    target_range = F.when(
        F.col("guest"), F.pmod(range_index - 1, F.lit(max(len(boundaries), 1)))
    ).otherwise(range_index)
    replicated_docs = bucketed_docs.withColumn(
        "guest", F.explode(replica_flags)
    ).withColumn("range", target_range)
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    )
    paired_docs = replicated_docs.withColumn(
        "next_text", F.when(has_id, next_text)
    ).filter("NOT guest")
    return restore_passthrough_columns(paired_docs, docs, next_text=F.col("next_text"))


def _sample_range_boundaries(rows: DataFrame) -> list[int]:
    """Return the minimum id and up to ``MOST_RANGES`` sampled ids, in ascending order."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select("doc_id").dropna()
    sample_size = min(RANGES_PER_PARTITION * num_partitions, MOST_RANGES)
    sampled_rows = sample_by_hash(ids, "doc_id", sample_size).collect()
    return sorted({row[0] for row in (*sampled_rows, *ids.orderBy("doc_id").take(1))})


def _find_range_index(boundaries: Column, count: int) -> Column:
    """Binary search for the index of the last boundary less than or equal to ``doc_id``."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step) <= F.col("doc_id"), index + step
        ).otherwise(index)

    steps = [2**power for power in range(count.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
