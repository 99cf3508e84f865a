"""Return correlations between stocks in the same sector.

Stock pairs are never materialized as rows. Each sector is hash-partitioned into blocks of bounded
size, and each task correlates two blocks by matrix multiplication and emits a few rows per stock.
This spreads large sectors evenly across tasks while keeping the results exact.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.correlation import (
    correlate,
    find_min_connected_ids,
    build_return_matrix,
)
from closebell.functions.sql import summarize, with_sql
from closebell.marts.daily import get_closing_prices
from closebell.marts.features import join_stocks
from closebell.operators.components import connected_components
from closebell.operators.ranking import top_n_per_group
from closebell.schemas import UNKNOWN
from closebell.sources.workspace import materialize

MIN_OVERLAP_DAYS = 60
STOCKS_PER_BLOCK = 1_000


def find_correlation_clusters(
    prices: DataFrame,
    stocks: DataFrame,
    min_correlation: float = 0.5,
    min_days: int = MIN_OVERLAP_DAYS,
    block_stocks: int = STOCKS_PER_BLOCK,
) -> DataFrame:
    """Cluster stocks into connected components, linking pairs at or above ``min_correlation``."""

    def build_edges(symbols, stock_idx, peer_idx, _overlap, correlations):
        adjacency = correlations >= min_correlation
        return {
            "stock_symbol": symbols.take(stock_idx),
            "reaches": symbols.take(
                find_min_connected_ids(adjacency, stock_idx, peer_idx)
            ),
            "links": adjacency.sum(axis=1),
        }

    series = _build_return_series(prices, stocks)
    schema = "stock_symbol string, reaches string, links bigint"
    block_edges = _apply_to_block_pairs(
        series, build_edges, schema, min_days, block_stocks
    )
    edges = materialize(block_edges)
    roots = connected_components(edges.select("stock_symbol", "reaches"))
    all_edges = (
        series.selectExpr("stock_symbol", "stock_symbol AS reaches", "0L AS links")
        .union(edges)
        .union(roots.selectExpr("node", "root", "0L"))
    )
    members = summarize(
        all_edges, ["stock_symbol"], group_symbol="min(reaches)", links="sum(links)"
    )
    sizes = summarize(roots, ["root"], others="count(*)")
    return members.join(sizes, F.expr("group_symbol = root"), "left").selectExpr(
        "stock_symbol", "group_symbol", "coalesce(others, 0) + 1 AS group_size", "links"
    )


def find_top_correlated_peers(
    prices: DataFrame,
    stocks: DataFrame,
    top_n: int = 3,
    min_days: int = MIN_OVERLAP_DAYS,
    block_stocks: int = STOCKS_PER_BLOCK,
) -> DataFrame:
    """Return each stock's most correlated sector peers, breaking ties at six decimals by symbol."""

    def select_top_peers(symbols, stock_idx, peer_idx, overlap, correlations):
        top_idx = np.argsort(-correlations, axis=1, kind="stable")[:, :top_n]
        row, rank = np.nonzero(
            np.isfinite(np.take_along_axis(correlations, top_idx, axis=1))
        )
        column = top_idx[row, rank]
        return {
            "stock_symbol": symbols.take(stock_idx[row]),
            "peer_symbol": symbols.take(peer_idx[column]),
            "shared_days": overlap[row, column],
            "correlation": correlations[row, column],
        }

    schema = "stock_symbol string, peer_symbol string, shared_days bigint, correlation double"
    series = _build_return_series(prices, stocks)
    candidates = _apply_to_block_pairs(
        series, select_top_peers, schema, min_days, block_stocks
    )
    order = ["correlation DESC", "peer_symbol"]
    return top_n_per_group(
        candidates, ["stock_symbol"], order, top_n, "peer_rank"
    ).select("stock_symbol", "peer_rank", "peer_symbol", "shared_days", "correlation")


def _build_return_series(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return each stock's sector and daily returns array, bounded by the number of trading days."""
    point = (
        "named_struct('day', unix_date(trade_date), 'value', double(daily_change_pct))"
    )
    series = summarize(
        get_closing_prices(prices),
        ["stock_symbol"],
        returns=f"collect_list({point}) FILTER (WHERE daily_change_pct IS NOT NULL)",
    )
    return materialize(
        join_stocks(series, stocks).select("stock_symbol", "sector", "returns")
    )


def _apply_to_block_pairs(
    series: DataFrame,
    summary_fn: Callable,
    schema: str,
    min_days: int,
    block_stocks: int,
) -> DataFrame:
    """Apply ``summary_fn`` to every ordered pair of blocks in a sector, including self-pairs.

    The function receives the sorted symbols, each block's indices into them, and matrices of
    overlapping day counts and correlations rounded to six decimals. Both matrices have one row
    per stock in the first block.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("stock_symbol")
        symbols = tile["stock_symbol"]
        returns = build_return_matrix(tile["returns"])
        block = tile["block"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        overlap, correlations = correlate(returns[left], returns[right], min_days)
        rounded = np.round(correlations, 6)
        if low == high:
            np.fill_diagonal(rounded, np.nan)
            return pa.table(summary_fn(symbols, left, right, overlap, rounded))
        directions = [
            (left, right, overlap, rounded),
            (right, left, overlap.T, rounded.T),
        ]
        return pa.concat_tables(
            pa.table(summary_fn(symbols, *args)) for args in directions
        )

    eligible = series.filter(
        f"sector != '{UNKNOWN}' AND size(returns) >= {max(min_days, 1)}"
    )
    sizes = summarize(eligible, ["sector"], blocks=f"ceil(count(*) / {block_stocks})")
    bucketed = with_sql(
        eligible.join(sizes, "sector"), block="pmod(xxhash64(stock_symbol), blocks)"
    )
    replicated = with_sql(bucketed, other="explode(sequence(0, blocks - 1))")
    tiles = with_sql(
        replicated, low="least(block, other)", high="greatest(block, other)"
    )
    return tiles.groupBy("sector", "low", "high").applyInArrow(correlate_tile, schema)
