"""Distribution statistics for the mart's features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebell.functions.sql import summarize


def compute_quantile_boundaries(
    df: DataFrame, features: Sequence[str], bins: int = 32, accuracy: int = 4_000
) -> DataFrame:
    """Compute equal-frequency bin boundaries per feature, within a rank error of 1 / accuracy."""
    values = df.unpivot([], list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
    probabilities = ", ".join(f"{i / bins}D" for i in range(1, bins))
    quantiles = summarize(
        values,
        ["feature"],
        value_count="count(*)",
        cuts=f"percentile_approx(value, array({probabilities}), {accuracy})",
    )
    exploded = quantiles.selectExpr("*", "posexplode(cuts) AS (place, cut_value)")
    return exploded.selectExpr(
        "feature", "place + 1 AS cut_no", "value_count", "cut_value"
    )
