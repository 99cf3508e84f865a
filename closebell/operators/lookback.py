"""Read the lookback and lookahead rows needed to recompute a date range of a series.

``read(since, before)`` returns the rows in a date range, and a series is ordered by date first.
Window frames are row-based, so no fixed number of days is always enough. A few months cover most
keys; the remaining dates are scanned only if some keys have too few rows, such as new listings
and stocks that resume trading after a suspension.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.ranking import top_n_per_group
from closebell.operators.series import SeriesSpec
from closebell.sources.workspace import materialize

DAYS_PER_ROW = 2

DateRangeReader = Callable[[date | None, date | None], DataFrame]


def read_rows_before(
    read: DateRangeReader, series: SeriesSpec, keys: DataFrame, day: date, length: int
) -> DataFrame:
    """Read each key's last ``length`` rows before ``day``. ``keys`` may have duplicates."""
    horizon = day - timedelta(days=DAYS_PER_ROW * length)
    descending = [f"{name} DESC" for name in series.order]
    return _read_nearest_rows(
        read, [(horizon, day), (None, horizon)], series.key, descending, keys, length
    )


def read_rows_from(
    read: DateRangeReader, series: SeriesSpec, keys: DataFrame, day: date, length: int
) -> DataFrame:
    """Read each key's first ``length`` rows on or after ``day``. ``keys`` may have duplicates."""
    horizon = day + timedelta(days=DAYS_PER_ROW * length)
    ascending = list(series.order)
    return _read_nearest_rows(
        read, [(day, horizon), (horizon, None)], series.key, ascending, keys, length
    )


def filter_by_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in the single-column ``keys``, using a null-safe semi join.

    No downstream step can reuse the partitioning of a null-safe join. That lets Spark split
    a hot key's partition when there are too many keys to broadcast.
    """
    return df.join(keys.toDF("_wanted"), F.expr(f"{key} <=> _wanted"), "left_semi")


def _read_nearest_rows(
    read: DateRangeReader,
    ranges: list[tuple],
    key: str,
    order: list[str],
    keys: DataFrame,
    length: int,
) -> DataFrame:
    def limit_per_key(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, [key], order, length, "_place").drop("_place")

    (initial_range, fallback_range), distinct_keys = ranges, keys.select(key).distinct()
    initial_rows = materialize(
        limit_per_key(filter_by_keys(read(*initial_range), key, distinct_keys))
    )
    counts = distinct_keys.union(initial_rows.select(key)).groupBy(key).count()
    incomplete_keys = materialize(counts.filter(f"count <= {length}").select(key))
    if incomplete_keys.isEmpty():
        return initial_rows
    return limit_per_key(
        initial_rows.unionByName(
            filter_by_keys(read(*fallback_range), key, incomplete_keys)
        )
    )
