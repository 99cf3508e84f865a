"""Signal history analytics and backtests. Every function takes the daily signal mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.sql import safe_divide, summarize, with_sql
from closebell.marts.daily import DAILY_WINDOW
from closebell.marts.signals import IS_STRONG


def outcomes(daily: DataFrame) -> DataFrame:
    """Summarize returns on each stock's next quoted day, by signal and market cap segment."""
    return summarize(
        with_sql(daily, outcome=f"lead(daily_change_pct) {DAILY_WINDOW}"),
        ["algorithmic_signal", "market_cap_segment"],
        signals="count(*)",
        outcomes="count(outcome)",
        mean_return=safe_divide("sum(outcome)", "count(outcome)"),
        stddev_return="stddev_samp(outcome)",
        up_share=safe_divide("count_if(outcome > 0)", "count(outcome)"),
        down_share=safe_divide("count_if(outcome < 0)", "count(outcome)"),
    )


def count_signal_transitions(daily: DataFrame) -> DataFrame:
    """Compute the count, distinct stock count and probability of each signal transition."""
    transitions = daily.selectExpr(
        "stock_symbol",
        "algorithmic_signal AS from_signal",
        f"lead(algorithmic_signal) {DAILY_WINDOW} AS to_signal",
    )
    counts = summarize(
        transitions.filter("to_signal IS NOT NULL"),
        ["from_signal", "to_signal"],
        transitions="count(*)",
        stocks="count(DISTINCT stock_symbol)",
    )
    total_outgoing = "sum(transitions) OVER (PARTITION BY from_signal)"
    return with_sql(counts, probability=f"transitions / {total_outgoing}")


def find_signal_streaks(daily: DataFrame) -> DataFrame:
    """Group each stock's consecutive equal signals into streaks, with length and price return."""
    df = with_sql(
        daily,
        previous_signal=f"lag(algorithmic_signal) {DAILY_WINDOW}",
        is_last=f"lead(trade_date) {DAILY_WINDOW} IS NULL",
    )
    df = with_sql(
        df, spell=f"count_if(algorithmic_signal != previous_signal) {DAILY_WINDOW}"
    )
    first_price = "min_by(last_price, trade_date)"
    last_price = "max_by(last_price, trade_date)"
    return summarize(
        df,
        ["stock_symbol", "spell"],
        start_date="min(trade_date)",
        end_date="max(trade_date)",
        algorithmic_signal="min(algorithmic_signal)",
        previous_signal="min_by(previous_signal, trade_date)",
        days="count(*)",
        price_return=safe_divide(f"{last_price} - {first_price}", first_price),
        is_current="any(is_last)",
    ).drop("spell")


def build_round_trip_trades(daily: DataFrame) -> DataFrame:
    """Simulate trades that enter on a strong buy and exit on the next strong sell.

    Only the first of consecutive equal strong signals changes the position. The remaining rows
    alternate between buys and sells, so each buy is closed by the next row.
    """
    previous = f"lag(algorithmic_signal, 1, 'STRONG_SELL') {DAILY_WINDOW}"
    strong_signals = with_sql(
        daily.filter(IS_STRONG), is_trade=f"algorithmic_signal != {previous}"
    )
    trades = with_sql(
        strong_signals.filter("is_trade"),
        exit_date=f"lead(trade_date) {DAILY_WINDOW}",
        exit_price=f"lead(last_price) {DAILY_WINDOW}",
    )
    return trades.filter("algorithmic_signal = 'STRONG_BUY'").selectExpr(
        "stock_symbol",
        "trade_date AS entry_date",
        "last_price AS entry_price",
        "exit_date",
        "exit_price",
        "datediff(exit_date, trade_date) AS days_held",
        f"{safe_divide('exit_price - last_price', 'last_price')} AS trade_return",
    )


def compute_portfolio_returns(daily: DataFrame) -> DataFrame:
    """Compute daily returns and compounded growth of an equal-weighted portfolio per signal.

    Holdings are based on the signal in each stock's previous row to avoid look-ahead bias.
    """
    holdings = with_sql(daily, held_signal=f"lag(algorithmic_signal) {DAILY_WINDOW}")
    returns = summarize(
        holdings.filter("held_signal IS NOT NULL AND daily_change_pct IS NOT NULL"),
        ["held_signal", "trade_date"],
        stocks="count(*)",
        mean_return_pct=safe_divide("sum(daily_change_pct)", "count(*)"),
    )
    window = Window.partitionBy("held_signal").orderBy("trade_date")
    return returns.withColumn(
        "growth", F.product(F.expr("1 + mean_return_pct / 100")).over(window)
    )


def count_distinct_stocks_by_signal(daily: DataFrame, days: int = 30) -> DataFrame:
    """Count distinct stocks per signal on each date, over the trailing ``days``, and cumulatively.

    The counts are exact and require no sets or sketches. A stock emits +1 when it has the signal
    for the first time in the trailing window and -1 when its last occurrence leaves the window,
    so the rolling count is a running sum of these deltas.
    """
    stock_window = (
        "OVER (PARTITION BY stock_symbol, algorithmic_signal ORDER BY trade_date)"
    )
    with_gaps = with_sql(
        daily,
        pause_before=f"datediff(trade_date, lag(trade_date) {stock_window})",
        pause_after=f"datediff(lead(trade_date) {stock_window}, trade_date)",
    )
    is_entry, is_exit = (
        f"int(nvl(pause_{side} >= {days}, true))" for side in ("before", "after")
    )
    deltas = with_gaps.selectExpr(
        "algorithmic_signal",
        f"""stack(2,
            trade_date, 1, {is_entry}, int(pause_before IS NULL),
            date_add(trade_date, {days}), 0, -{is_exit}, 0) AS (trade_date, today, lately, ever)""",
    )
    keys = ["trade_date", "algorithmic_signal"]
    totals = summarize(
        deltas, keys, today="sum(today)", lately="sum(lately)", ever="sum(ever)"
    )
    signal_window = "OVER (PARTITION BY algorithmic_signal ORDER BY trade_date)"
    return totals.selectExpr(
        *keys,
        "today AS stocks_today",
        f"sum(lately) {signal_window} AS stocks_{days}d",
        f"sum(ever) {signal_window} AS stocks_ever",
    ).filter("stocks_today > 0")
