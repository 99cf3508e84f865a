"""Signal mart: a rule-based trade signal and a market cap segment for every feature row."""

from datetime import date

from pyspark.sql import DataFrame

from closebell.functions.sql import day_literal, safe_divide, with_sql
from closebell.marts.features import (
    LOOKBACK_ROWS,
    PRICE_SERIES,
    SURGE_THRESHOLD,
    build_stock_features,
)
from closebell.marts.staging import (
    stage_indices,
    stage_prices,
    select_staged_columns,
    filter_valid_prices,
)
from closebell.operators.lookback import filter_by_keys
from closebell.operators.ranking import last_rows
from closebell.schemas import SIGNALS
from closebell.sources.workspace import materialize
from closebell.warehouse.store import MarketStore

MART_KEYS = ("fact_id", "sector_id")

# Exclusive lower bound on market cap for each segment, in local currency.
CAP_SEGMENTS = {"MEGA_CAP": 50e9, "LARGE_CAP": 10e9, "MID_CAP": 2e9}
SMALLEST_SEGMENT = "SMALL_CAP"

IS_STRONG = "algorithmic_signal IN ('STRONG_BUY', 'STRONG_SELL')"

# The price relative to the 20-row moving average sets the direction. The signal is strong when
# volume surges and alpha versus the sector has the same direction.
IS_SURGE = f"volume_surge_ratio > {SURGE_THRESHOLD}D"
SIGNAL = f"""CASE sign(double(last_price) - sma_20)
    WHEN 1 THEN IF({IS_SURGE} AND alpha_vs_sector > 0, 'STRONG_BUY', 'BULLISH_HOLD')
    WHEN -1 THEN IF({IS_SURGE} AND alpha_vs_sector < 0, 'STRONG_SELL', 'BEARISH_HOLD')
    ELSE 'NEUTRAL' END"""

DERIVED = {
    "trend_momentum_ratio": safe_divide("sma_5 - sma_20", "sma_20"),
    "algorithmic_signal": SIGNAL,
}


def cap_segment_sql(market_cap: str) -> str:
    """Return a SQL expression for the market cap segment. Unknown market caps count as small."""
    when_clauses = [
        f"WHEN {market_cap} > {threshold} THEN '{name}'"
        for name, threshold in CAP_SEGMENTS.items()
    ]
    return f"CASE {' '.join(when_clauses)} ELSE '{SMALLEST_SEGMENT}' END"


def trade_signals(features: DataFrame, *also: str) -> DataFrame:
    """Compute signal mart rows from features, passing through the columns in ``also``."""
    return with_signals(select_signal_inputs(features, *also), *also)


def select_signal_inputs(features: DataFrame, *also: str) -> DataFrame:
    """Add the market cap segment and select the mart columns, excluding those in ``DERIVED``."""
    segmented_df = with_sql(
        features, market_cap_segment=cap_segment_sql("market_cap_total")
    )
    return segmented_df.select(
        *(name for name in SIGNALS.names if name not in DERIVED), *also
    )


def with_signals(inputs: DataFrame, *also: str) -> DataFrame:
    """Add the derived signal columns to the output of ``select_signal_inputs``."""
    return with_sql(inputs, **DERIVED).select(*SIGNALS.names, *also)


def build_signal_mart(
    prices: DataFrame, stocks: DataFrame, indices: DataFrame
) -> DataFrame:
    """Build the full signal mart from the three warehouse tables."""
    return trade_signals(
        build_stock_features(stage_prices(prices), stocks, stage_indices(indices))
    )


def build_signals_since(
    warehouse: MarketStore, since: date, lookback_df: DataFrame
) -> DataFrame:
    """Build mart rows from ``since`` onward, reading earlier prices only from ``lookback_df``."""
    return _build_incremental_signals(
        warehouse, lookback_df, stage_prices(warehouse.prices.read(since)), since
    )


def build_latest_signals(warehouse: MarketStore) -> DataFrame:
    """Build mart rows for the latest trade date.

    The first scan finds that date. The second keeps each stock's lookback rows plus all rows for
    that date, which are retained by giving each its own group key.
    """

    def get_max_trade_date(since: date | None) -> date | None:
        return (
            filter_valid_prices(warehouse.prices.read(since))
            .selectExpr("max(trade_date)")
            .first()[0]
        )

    latest_date = (
        get_max_trade_date(warehouse.prices.last_day())
        or get_max_trade_date(None)
        or date.max
    )
    is_latest = f"trade_date = {day_literal(latest_date)}"
    group_keys = [PRICE_SERIES.key, f"IF({is_latest}, fact_id, NULL)"]
    valid_prices = filter_valid_prices(warehouse.prices.read())
    staged_df = materialize(
        select_staged_columns(
            last_rows(valid_prices, group_keys, PRICE_SERIES.order, LOOKBACK_ROWS)
        )
    )
    return _build_incremental_signals(
        warehouse,
        staged_df.filter(f"NOT {is_latest}"),
        staged_df.filter(is_latest),
        latest_date,
    )


def _build_incremental_signals(
    warehouse: MarketStore, lookback_df: DataFrame, new_prices: DataFrame, since: date
) -> DataFrame:
    """Compute signals for staged prices from ``since`` onward, seeding windows with lookback rows."""
    history_df = filter_by_keys(
        lookback_df, PRICE_SERIES.key, new_prices.select(PRICE_SERIES.key).distinct()
    )
    prices = materialize(new_prices.unionByName(history_df, allowMissingColumns=True))
    trade_dates = {
        row.trade_date for row in prices.select("trade_date").distinct().collect()
    }
    indices = stage_indices(warehouse.indices.read_days(trade_dates))
    features = build_stock_features(prices, warehouse.stocks.read(), indices)
    return trade_signals(features.filter(f"trade_date >= {day_literal(since)}"))
