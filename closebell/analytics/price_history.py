"""Analytics on daily closing prices. Every function takes the warehouse's price snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.feeds.companies import get_latest_lookups
from closebell.functions.sql import safe_divide, summarize, with_sql
from closebell.marts import features
from closebell.marts.daily import (
    DAILY_WINDOW,
    DAILY_KEYS,
    DAILY_SERIES,
    get_closing_indices,
    get_closing_prices,
)
from closebell.marts.signals import cap_segment_sql
from closebell.marts.staging import stage_prices

# Allowed values for the smaller term of a split or reverse split ratio, e.g. 200-for-1 or 4-for-5.
SPLIT_UNITS = (1, 2, 3, 4, 5)


def find_ma_crossovers(prices: DataFrame) -> DataFrame:
    """Find crossovers of the 5-day and 20-day moving averages, requiring a full 20-day window."""
    window = DAILY_SERIES.window()
    rolling = get_closing_prices(prices).withColumns(
        {**features.rolling_columns(window), "seen": F.row_number().over(window)}
    )
    eligible = rolling.filter("seen >= 20 AND sma_5 != sma_20").selectExpr(
        *DAILY_KEYS,
        "IF(sma_5 > sma_20, 'up', 'down') AS direction",
        "sma_5",
        "sma_20",
        f"{features.VOLUME_SURGE_RATIO} AS volume_surge_ratio",
    )
    lagged = with_sql(eligible, previous=f"lag(direction) {DAILY_WINDOW}")
    return lagged.filter("direction != previous").drop("previous")


def find_prev_close_mismatches(prices: DataFrame) -> DataFrame:
    """Find days where the exchange's previous close differs from the stored close by over 1%."""
    lagged = get_closing_prices(prices).selectExpr(
        *DAILY_KEYS,
        f"lag(trade_date) {DAILY_WINDOW} AS prior_date",
        f"lag(last_price) {DAILY_WINDOW} AS prior_price",
        "prev_close",
    )
    mismatches = lagged.filter(
        "prev_close > 0 AND abs(prev_close - prior_price) * 100 > prior_price"
    )
    return with_sql(
        mismatches, adjustment_factor=safe_divide("prior_price", "prev_close")
    )


def adjust_for_splits(prices: DataFrame, tick: float = 0.05) -> DataFrame:
    """Back-adjust closes and volumes for stock splits, so that splits do not appear as price moves.

    The exchange adjusts its previous close for a split and rounds it to the ``tick`` size. A split
    is detected when that value and the stored close form a simple ratio within rounding tolerance,
    and the day's price is closer to the adjusted value. Other discontinuities, such as those caused
    by a missed load, are not adjusted.
    """
    closes = with_sql(
        get_closing_prices(prices), prior=f"lag(last_price) {DAILY_WINDOW}"
    )

    def build_ratio_clause(unit: int) -> str:
        new = f"greatest({unit}, bigint(rint({unit} * {safe_divide('prior', 'prev_close')})))"
        old = f"greatest({unit}, bigint(rint({unit} * {safe_divide('prev_close', 'prior')})))"
        is_match = f"2 * abs(prior * {old} - prev_close * {new}) <= 0.01 * {old} + {tick} * {new}"
        return f"WHEN {new} != {old} AND {is_match} THEN {new} / {old}"

    is_discontinuity = f"""least(prior, prev_close) > 0 AND abs(prior - prev_close) > {tick}
        AND abs(last_price - prev_close) < abs(last_price - prior)"""
    simplest_ratio = f"CASE {' '.join(map(build_ratio_clause, SPLIT_UNITS))} END"
    splits = with_sql(
        closes, split_ratio=f"IF({is_discontinuity}, {simplest_ratio}, NULL)"
    )
    desc_window = Window.partitionBy("stock_symbol").orderBy(F.desc("trade_date"))
    factor = F.product("split_ratio").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.withColumn("shares_today", F.coalesce(factor, F.lit(1.0))).selectExpr(
        *DAILY_KEYS,
        "last_price",
        "split_ratio",
        f"{safe_divide('last_price', 'shares_today')} AS adjusted_price",
        "trade_volume * shares_today AS adjusted_volume",
    )


def find_trading_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of trading days with no close for a stock, after its first close.

    Gaps are detected from consecutive closes that are not adjacent in the trading calendar, which
    avoids generating a row for each missing day.
    """
    quotes = stage_prices(prices).filter("stock_symbol IS NOT NULL").select(*DAILY_KEYS)
    trading_days = quotes.select("trade_date").distinct()
    calendar = (
        trading_days.selectExpr("sort_array(collect_list(trade_date)) AS days")
        .selectExpr("days", "posexplode(days) AS (day_no, trade_date)")
        .selectExpr(
            "trade_date",
            "size(days) - day_no AS days_left",
            "get(days, day_no - 1) AS day_before",
            "get(days, day_no + 1) AS day_after",
            "element_at(days, -1) AS last_day",
        )
    )
    # Safe to broadcast: the calendar has one row per trading day regardless of the stock count.
    joined = quotes.distinct().join(F.broadcast(calendar), "trade_date")
    return joined.selectExpr(
        "stock_symbol",
        "day_after AS gap_start",
        f"coalesce(lead(day_before) {DAILY_WINDOW}, last_day) AS gap_end",
        f"bigint(days_left - lead(days_left, 1, 0) {DAILY_WINDOW} - 1) AS missed_days",
        f"lead(trade_date) {DAILY_WINDOW} AS resumed_on",
    ).filter("missed_days > 0")


def build_weekly_bars(prices: DataFrame) -> DataFrame:
    """Build weekly OHLCV bars. A high or low of 0 marks a day without trades and is ignored."""
    return summarize(
        with_sql(get_closing_prices(prices), week_start="trunc(trade_date, 'week')"),
        ["stock_symbol", "week_start"],
        days="count(*)",
        week_open="min_by(open_price, trade_date) FILTER (WHERE open_price IS NOT NULL)",
        week_high="max(day_high) FILTER (WHERE day_high > 0)",
        week_low="min(day_low) FILTER (WHERE day_low > 0)",
        week_close="max_by(last_price, trade_date)",
        week_volume="try_cast(sum(CAST(trade_volume AS decimal(19, 0))) AS bigint)",
        week_turnover="sum(trade_turnover)",
    )


def compute_risk_profiles(
    prices: DataFrame, stocks: DataFrame, indices: DataFrame
) -> DataFrame:
    """Return each stock's volatility, maximum drawdown, and estimated and published beta."""
    closes = features.join_stocks(get_closing_prices(prices), stocks)
    with_peak = with_sql(closes, peak=f"max(last_price) {DAILY_WINDOW}")
    paired_returns = with_sql(
        features.join_indices(with_peak, get_closing_indices(indices)),
        index_return="IF(daily_change_pct IS NULL, NULL, sector_daily_return_pct)",
    )
    slope = "regr_slope(daily_change_pct, index_return)"
    return summarize(
        paired_returns,
        ["stock_symbol"],
        days="count(*)",
        volatility="stddev_samp(daily_change_pct)",
        max_drawdown=f"max(coalesce({safe_divide('peak - last_price', 'peak')}, 0))",
        paired_days="count(index_return)",
        sector_beta=f"IF(min(index_return) < max(index_return), {slope}, NULL)",
        beta_value="max(beta_value)",
    )


def join_market_caps_asof(prices: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each close to the market cap from the stock's latest valid lookup as of that day.

    Closes are unioned with each day's latest lookup, and lookups are forward-filled per stock.
    Unlike a range join, this never matches a close to multiple lookups.
    """
    dated_lookups = lookups.selectExpr(
        "symbol",
        "date(fetched_at) AS trade_date",
        "fetched_at",
        "request_id",
        "market_cap_total",
    )
    market_caps = get_latest_lookups(dated_lookups, "trade_date").selectExpr(
        "symbol AS stock_symbol",
        "trade_date",
        "struct(fetched_at, market_cap_total) AS lookup",
    )
    closes = get_closing_prices(prices).select(*DAILY_KEYS, "trade_turnover")
    events = closes.unionByName(market_caps, allowMissingColumns=True)
    # The default RANGE frame includes all rows of a date, so a close picks up a same-day lookup.
    filled = with_sql(events, known=f"last(lookup, true) {DAILY_WINDOW}").filter(
        "lookup IS NULL"
    )
    return filled.selectExpr(
        *DAILY_KEYS,
        "known.fetched_at AS cap_fetched_at",
        "known.market_cap_total",
        f"{cap_segment_sql('known.market_cap_total')} AS market_cap_segment",
        f"{safe_divide('trade_turnover', 'known.market_cap_total')} AS turnover_to_mcap_ratio",
    )
