"""Deterministic sampling, for choosing range boundaries or classifier training examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def hash_sample(df: DataFrame, columns: Sequence[str], fraction: float) -> DataFrame:
    """Keep rows whose ``columns`` hash into the lowest ``fraction`` of the hash range.

    Unlike a random sample, this selects the same rows regardless of partitioning or retries,
    and Spark pushes the predicate down below joins.
    """
    if fraction >= 1:
        return df
    return df.filter(
        f"xxhash64({', '.join(columns)}) < {int(fraction * 2**64) - 2**63}"
    )
