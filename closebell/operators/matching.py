"""A co-located join whose partitioning is reused by the downstream step."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def colocated_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    repartition: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join on ``keys``, preserving the partitioning applied by ``repartition``.

    A regular join hash-partitions on all its keys, so a downstream window or write shuffles again.
    Here both sides are unioned and shuffled once, with any partitioning that co-locates equal keys.
    """
    payload = F.struct(*(name for name in right.columns if name not in keys))
    joinable = right.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    unioned = left.unionByName(
        joinable.select(*keys, payload.alias("_match")), allowMissingColumns=True
    )
    matches = F.collect_list("_match").over(Window.partitionBy(*keys))
    joined = (
        repartition(unioned).withColumn("_matches", matches).filter("_match IS NULL")
    )
    return joined.select(*left.columns, F.inline_outer("_matches"))
