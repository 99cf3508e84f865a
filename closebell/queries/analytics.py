"""Analytical queries on signals, prices, sectors and macro rates."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import (
    comovement,
    macro,
    price_history,
    sectors,
    signal_history,
)
from closebell.analytics.distributions import compute_quantile_boundaries
from closebell.analytics.shortlists import select_top_buys
from closebell.analytics.smoothed import compute_smoothed_indicators
from closebell.feeds.companies import get_valid_lookups
from closebell.ml.datasets import FEATURES
from closebell.queries.market import MarketContext


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next-day returns by signal and market cap segment to evaluate the signal rules."""
    return signal_history.outcomes(MarketContext(spark, data_dir).daily)


def signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of signals."""
    return signal_history.count_signal_transitions(MarketContext(spark, data_dir).daily)


def signal_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's streaks of consecutive days with the same signal."""
    return signal_history.find_signal_streaks(MarketContext(spark, data_dir).daily)


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each position opened by a strong buy with the strong sell that closed it, if any."""
    return signal_history.build_round_trip_trades(MarketContext(spark, data_dir).daily)


def signal_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and cumulative growth of an equal-weighted portfolio per signal."""
    return signal_history.compute_portfolio_returns(
        MarketContext(spark, data_dir).daily
    )


def rolling_signal_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stocks per signal over daily, rolling 30-day and cumulative windows."""
    return signal_history.count_distinct_stocks_by_signal(
        MarketContext(spark, data_dir).daily
    )


def top_daily_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten strong buys by alpha for each day and market cap segment."""
    return select_top_buys(MarketContext(spark, data_dir).daily)


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock's 5-day and 20-day simple moving averages cross."""
    return price_history.find_ma_crossovers(MarketContext(spark, data_dir).prices)


def previous_close_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the exchange's previous close differs from the stored close.

    A mismatch indicates a stock split or a bad load.
    """
    return price_history.find_prev_close_mismatches(
        MarketContext(spark, data_dir).prices
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closing prices and volumes for subsequent stock splits."""
    return price_history.adjust_for_splits(MarketContext(spark, data_dir).prices)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a stock has no closing price."""
    return price_history.find_trading_gaps(MarketContext(spark, data_dir).prices)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's prices into weekly OHLCV bars with turnover."""
    return price_history.build_weekly_bars(MarketContext(spark, data_dir).prices)


def stock_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's volatility, maximum drawdown, and estimated and published beta."""
    return price_history.compute_risk_profiles(*MarketContext(spark, data_dir).tables)


def point_in_time_cap_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each close to a segment using the market cap known as of its trade date."""
    market = MarketContext(spark, data_dir)
    return price_history.join_market_caps_asof(
        market.prices, get_valid_lookups(market.read("company_feed"))
    )


def smoothed_trend_and_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the average true range for each close."""
    return compute_smoothed_indicators(MarketContext(spark, data_dir).prices)


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and signals per sector and day, with the advance-decline line."""
    return sectors.compute_sector_breadth(MarketContext(spark, data_dir).daily)


def sector_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing index matches, join fan-out and turnover coverage per sector and day."""
    return sectors.reconcile_indices(*MarketContext(spark, data_dir).tables)


def sector_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of daily stock returns per sector and month."""
    market = MarketContext(spark, data_dir)
    return sectors.compute_return_quantiles(market.prices, market.stocks)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stocks in each sector that are linked by return correlations of at least 0.5."""
    market = MarketContext(spark, data_dir)
    return comovement.find_correlation_clusters(market.prices, market.stocks)


def closest_sector_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's top three sector peers by return correlation."""
    market = MarketContext(spark, data_dir)
    return comovement.find_top_correlated_peers(market.prices, market.stocks)


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boundaries of 32 quantile bins for each model feature and for sector alpha."""
    return compute_quantile_boundaries(
        MarketContext(spark, data_dir).mart, [*FEATURES, "alpha_vs_sector"]
    )


def join_macro_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily signal to the USD and interest rates known as of its trade date."""
    market = MarketContext(spark, data_dir)
    return macro.join_signals_with_rates(market.daily, market.read("macro_rates"))


def macro_filtered_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strong signals that do not conflict with the trailing 30-day rate regime."""
    market = MarketContext(spark, data_dir)
    return macro.filter_signals_by_rate_regime(market.daily, market.read("macro_rates"))


def dollar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert closing prices and turnover to USD and compute USD-denominated growth."""
    market = MarketContext(spark, data_dir)
    return macro.convert_to_usd(market.prices, market.read("macro_rates"))
