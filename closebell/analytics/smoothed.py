"""Exponentially weighted versions of the mart's moving averages and true range."""

from pyspark.sql import DataFrame

from closebell.functions.sql import with_sql
from closebell.marts.daily import DAILY_WINDOW, DAILY_KEYS, get_closing_prices
from closebell.marts.features import MOVING_AVERAGE_ROWS, TRUE_RANGE
from closebell.operators.smoothing import ewma_sorted

ATR_DAYS = 14


def compute_smoothed_indicators(prices: DataFrame) -> DataFrame:
    """Compute exponential moving averages and average true range over each stock's full history."""
    closes = get_closing_prices(prices)
    ema_alphas = {f"ema_{days}": 2 / (days + 1) for days in MOVING_AVERAGE_ROWS}
    inputs = with_sql(
        closes, prev_close_val=f"lag(last_price) {DAILY_WINDOW}"
    ).selectExpr(
        *DAILY_KEYS,
        *(f"double(last_price) AS {name}" for name in ema_alphas),
        f"{TRUE_RANGE} AS atr_{ATR_DAYS}",
    )
    alphas = {**ema_alphas, f"atr_{ATR_DAYS}": 1 / ATR_DAYS}
    return ewma_sorted(inputs.sortWithinPartitions(*DAILY_KEYS), "stock_symbol", alphas)
