"""Correlations between two blocks of return series, computed inside a task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive this module's code itself, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANCELLATION_LIMIT = 1e-6


def build_return_matrix(series: pa.ChunkedArray) -> np.ndarray:
    """Lists of (day, value) as one row per list and one column per day, with NaN in the gaps."""
    lists = series.combine_chunks()
    points = lists.flatten()
    days, columns = np.unique(points.field("day").to_numpy(), return_inverse=True)
    matrix = np.full((len(lists), len(days)), np.nan)
    matrix[lists.value_parent_indices().to_numpy(), columns] = points.field(
        "value"
    ).to_numpy()
    return matrix


def correlate(
    left: np.ndarray, right: np.ndarray, least_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each left and right row: the number of shared days, and Pearson's r over just those.

    The correlation is NaN with fewer than ``least_days``, or if either row is constant on them.
    """
    in_left = np.isfinite(left) * 1.0
    in_right = np.isfinite(right) * 1.0
    x = np.nan_to_num(left - np.nanmedian(left, axis=1, keepdims=True))
    y = np.nan_to_num(right - np.nanmedian(right, axis=1, keepdims=True))
    shared = in_left @ in_right.T
    sum_x = x @ in_right.T
    sum_y = in_left @ y.T
    squares_x = shared * (x**2 @ in_right.T)
    squares_y = shared * (in_left @ (y**2).T)
    spread_x = squares_x - sum_x**2
    spread_y = squares_y - sum_y**2
    eligible = (shared >= least_days) & (squares_x > 0) & (squares_y > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (shared * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    r[~eligible] = np.nan
    # Where a spread nearly cancels out, sums cannot tell a flat series from an almost flat one.
    doubtful = spread_x < CANCELLATION_LIMIT * squares_x
    doubtful |= spread_y < CANCELLATION_LIMIT * squares_y
    for row, column in np.argwhere(eligible & doubtful):
        days = in_left[row] * in_right[column] > 0
        a, b = left[row, days], right[column, days]
        r[row, column] = np.corrcoef(a, b)[0, 1] if np.ptp(a) and np.ptp(b) else np.nan
    return shared.astype(np.int64), r


def find_min_connected_ids(
    linked: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """For each row of a matrix of links, the least number among all that it is connected to.

    ``rows`` and ``columns`` give the numbers of the nodes on the two sides.
    """
    least, is_open = rows.copy(), linked.any(axis=1)
    while is_open.any():
        in_rows = np.zeros(len(rows), bool)
        in_columns = np.zeros(len(columns), bool)
        frontier = np.arange(len(rows)) == is_open.argmax()
        while frontier.any():
            in_rows |= frontier
            reached = linked[frontier].any(axis=0) & ~in_columns
            in_columns |= reached
            frontier = linked[:, reached].any(axis=1) & ~in_rows
        least[in_rows] = min(rows[in_rows].min(), columns[in_columns].min())
        is_open &= ~in_rows
    return least
