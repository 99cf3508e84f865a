"""Aggregate training rows into weighted grid cells to avoid rescanning them during boosting.

Trees compare each feature with a few dozen thresholds at most, and under squared error they
need only the row count and mean target between thresholds. Rows are therefore binned once into
a quantile grid. The hundred or so passes of a fit then read at most one row per cell, about a
million for four features, regardless of the size of the training set.

Each value is quantized to the nearest level of its feature. MLlib splits at midpoints between
observed values, which match the cell boundaries, so the trees also apply to unquantized values.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import is_finite, safe_divide, summarize, with_sql
from closebell.sources.workspace import materialize

QUANTILE_LEVELS = 32
# MLlib treats values missing from its own sample as zeros, so zero is always an extra level.
MAX_LEVELS = QUANTILE_LEVELS + 1
LEVEL_BITS = 16
CELLS_PER_TASK = 15_000
MAX_SMALL_TASKS = 24
MAX_CELLS_PER_TASK = 250_000


def build_weighted_cells(scaled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``features``, mean ``target`` and row count (``weight``) for each non-empty cell.

    The cells and their order are independent of the input file layout, so training is
    reproducible. Empty input yields a single placeholder cell with a zero target.
    """
    scores = {name: F.col("scores")[index] for index, name in enumerate(features)}
    return build_cells_from_scores(
        scaled.withColumn("scores", vector_to_array("features")), scores
    )


def build_cells_from_scores(
    train: DataFrame, scores: Mapping[str, Column]
) -> DataFrame:
    """Build cells like ``build_weighted_cells``, from scaled columns instead of a vector."""
    if train.isEmpty():
        one_row = train.sparkSession.range(1, numPartitions=1)
        placeholder = one_row.selectExpr("0D AS target", "1D AS weight")
        return placeholder.withColumn(
            "features", array_to_vector(F.lit([0.0] * len(scores)))
        )

    imputed = {
        f"z_{name}": F.nanvl(score, F.lit(0.0)) for name, score in scores.items()
    }
    df = train.withColumns(imputed)
    z_cols = list(imputed)
    grid = compute_quantile_levels(df, z_cols)
    splits = [_bucket_splits(levels) for levels in grid.values()]
    binned = Bucketizer(
        splitsArray=splits, inputCols=z_cols, outputCols=list(grid)
    ).transform(df)
    cells = materialize(
        summarize(
            binned,
            grid,
            target=safe_divide("sum(target)", "count(*)"),
            weight="count(*)",
        )
    )
    repartitioned = cells.repartition(_task_count(cells.count()), *grid)
    level_sql = ", ".join(
        f"{_array_literal(levels)}[int({name})]" for name, levels in grid.items()
    )
    vector = array_to_vector(F.expr(f"array({level_sql})")).alias("features")
    return repartitioned.sortWithinPartitions(*grid).select(vector, "target", "weight")


def compute_quantile_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Return each column's quantiles, rounded to ``LEVEL_BITS`` significant bits, plus zero.

    Quantiles come from a histogram of the rounded values. It is exact and independent of row
    order, and its size is bounded by the rounding precision rather than the row count.
    """
    factor = f"{2 ** (sys.float_info.mant_dig - LEVEL_BITS) + 1}D"
    rounded = ", ".join(
        f"{name} * {factor} - ({name} * {factor} - {name})" for name in columns
    )
    exploded = df.selectExpr(f"posexplode(array({rounded})) AS (place, level)")
    counts = with_sql(
        exploded.filter(is_finite("level")).groupBy("place", "level").count(),
        through="sum(count) OVER (PARTITION BY place ORDER BY level)",
        total="sum(count) OVER (PARTITION BY place)",
    )
    bin_index = f"floor(({{}}) * {QUANTILE_LEVELS} / total + 0.5D)".format
    quantiles = counts.filter(
        f"{bin_index('through')} > {bin_index('through - count')}"
    ).collect()
    return {
        f"{name}_level": sorted(
            {0.0, *(round(row.level, 12) for row in quantiles if row.place == i)}
        )
        for i, name in enumerate(columns)
    }


def _task_count(num_cells: int) -> int:
    """Return the task count, favouring larger tasks because each training pass relaunches them."""
    small_tasks = min(math.ceil(num_cells / CELLS_PER_TASK), MAX_SMALL_TASKS)
    return max(small_tasks, math.ceil(num_cells / MAX_CELLS_PER_TASK))


def _bucket_splits(levels: Sequence[float]) -> list[float]:
    """Return Bucketizer splits that assign midpoints to the lower level, as tree splits do.

    The last bucket stays empty; it gives a constant feature the two buckets that MLlib requires.
    """
    inner_splits = [
        math.nextafter((low + high) / 2, math.inf) for low, high in pairwise(levels)
    ]
    return [-math.inf, *inner_splits, sys.float_info.max, math.inf]


def _array_literal(levels: Sequence[float]) -> str:
    return f"array({', '.join(f'{level!r}D' for level in levels)})"
