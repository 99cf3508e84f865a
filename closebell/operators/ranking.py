"""Select the first, last or top N rows per group.

All of these reduce each group map-side before the shuffle, so a hot key with a third of the
rows sends no more data to its reducer than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebell.functions.sql import summarize, with_sql


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``n`` rows by SQL ``order``, numbered from 1 in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return with_sql(rows, **{rank_col: rank_expr}).filter(f"{rank_col} <= {n}")


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each group's first row by the ``order`` columns."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return each group's last ``n`` rows by the ``order`` columns."""
    descending = [f"{name} DESC" for name in order]
    return top_n_per_group(rows, keys, descending, n, "_place").drop("_place")


def aggregate_with_last_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return each group's last row with SQL aggregates over the group. Supports streaming."""
    value_cols = ", ".join(name for name in rows.columns if name not in keys)
    last_row_expr = f"max_by(struct({value_cols}), struct({', '.join(order)}))"
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return summarize(rows, keys, _row=last_row_expr, **aggregates).selectExpr(
        *columns, *aggregates
    )
