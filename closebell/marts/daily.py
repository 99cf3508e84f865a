"""Daily mart with one row per stock and day, used as the base for all daily analysis.

Snapshots are reduced to the latest per day before the shuffle, which removes skew from heavily
polled stocks. Each stock then has at most one row per day, so ordinary windows partitioned by
symbol stay balanced.
"""

from pyspark.sql import DataFrame

from closebell.marts import features
from closebell.marts.signals import MART_KEYS, trade_signals
from closebell.marts.staging import (
    stage_indices,
    select_staged_columns,
    filter_valid_prices,
)
from closebell.operators.matching import colocated_left_join
from closebell.operators.ranking import last_rows, aggregate_with_last_row
from closebell.operators.series import SeriesSpec

DAILY_KEYS = ("stock_symbol", "trade_date")
DAILY_SERIES = SeriesSpec("stock_symbol", ("trade_date",), serial="fact_id")
DAILY_WINDOW = "OVER (PARTITION BY stock_symbol ORDER BY trade_date)"

# Sort keys that order snapshots within a day.
PRICE_ORDER = ("extracted_at", "fact_id")
INDEX_ORDER = ("extracted_at", "sector_id")


def get_closing_prices(prices: DataFrame) -> DataFrame:
    """Return the latest valid snapshot per stock and day, in the staging schema."""
    valid_df = filter_valid_prices(prices).filter("stock_symbol IS NOT NULL")
    closes = last_rows(valid_df, ["trade_date", "stock_symbol"], PRICE_ORDER)
    return select_staged_columns(closes).drop("extracted_at")


def get_closes_with_snapshot_counts(staged_prices: DataFrame) -> DataFrame:
    """Return the latest staged price per stock and day, with that day's ``snapshots`` count."""
    valid_df = staged_prices.filter("stock_symbol IS NOT NULL")
    closes = aggregate_with_last_row(
        valid_df, DAILY_KEYS, PRICE_ORDER, snapshots="count(*)"
    )
    return closes.drop("extracted_at")


def get_closing_indices(indices: DataFrame) -> DataFrame:
    """Return the latest snapshot per index and day, in the staging schema."""
    return last_rows(stage_indices(indices), ["trade_date", "sector_name"], INDEX_ORDER)


def compute_daily_signals(
    closes: DataFrame, stocks: DataFrame, index_closes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute features and signals from daily closes, passing through ``extra_columns``.

    The joins run first, while the rows are narrow. The window functions then leave the data
    partitioned by symbol and sorted by date, which labels and other downstream windows reuse.
    """
    joined_df = features.join_indices(
        features.join_stocks(closes, stocks), index_closes
    )
    windowed_df = joined_df.withColumns(features.rolling_columns(DAILY_SERIES.window()))
    return trade_signals(features.with_ratios(windowed_df), *extra_columns).drop(
        *MART_KEYS
    )


def build_daily_mart(
    prices: DataFrame, stocks: DataFrame, indices: DataFrame
) -> DataFrame:
    """Build the signal mart from the warehouse tables, with one row per stock and quoted day."""
    return compute_daily_signals(
        get_closing_prices(prices), stocks, get_closing_indices(indices)
    )


def build_daily_mart_by_date(
    prices: DataFrame, stocks: DataFrame, indices: DataFrame
) -> DataFrame:
    """Build the daily mart ordered by date. The index join reuses the range-partitioning shuffle."""
    enriched_df = features.join_stocks(get_closing_prices(prices), stocks)
    join_keys = ["trade_date", "sector"]
    joined_df = colocated_left_join(
        enriched_df.withColumns(features.rolling_columns(DAILY_SERIES.window())),
        features.select_index_columns(get_closing_indices(indices), "trade_date"),
        join_keys,
        lambda df: df.repartitionByRange(*join_keys),
    )
    return trade_signals(features.with_ratios(joined_df)).drop(*MART_KEYS)
