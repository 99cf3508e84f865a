"""DuckDB reference SQL for the analytical queries.

These queries favour readability over performance and are meant for small test tables.
"""

from closebell.queries.feeds_sql import USABLE_LOOKUPS
from closebell.queries.marts_sql import (
    CAP_SEGMENT,
    DAILY_CLOSES,
    DAILY_SIGNALS,
    index_closes,
    safe_divide,
)

_BY_DAY = "OVER (PARTITION BY stock_symbol ORDER BY trade_date)"
_CLOSES = f"closes AS MATERIALIZED ({DAILY_CLOSES})"
_DAILY = f"daily AS MATERIALIZED ({DAILY_SIGNALS})"
_INDEX_CLOSES = f"index_closes AS ({index_closes('fact_sector_indices')})"

SIGNAL_OUTCOMES = f"""
WITH {_DAILY}
SELECT algorithmic_signal, market_cap_segment, count(*) AS signals, count(outcome) AS outcomes,
    avg(outcome) AS mean_return, stddev_samp(outcome) AS stddev_return,
    avg((outcome > 0)::INTEGER) AS up_share, avg((outcome < 0)::INTEGER) AS down_share
FROM (SELECT *, lead(daily_change_pct) {_BY_DAY} AS outcome FROM daily) GROUP BY ALL"""

SIGNAL_TRANSITIONS = f"""
WITH {_DAILY}
SELECT algorithmic_signal AS from_signal, to_signal, count(*) AS transitions,
    count(DISTINCT stock_symbol) AS stocks,
    count(*) / sum(count(*)) OVER (PARTITION BY algorithmic_signal) AS probability
FROM (SELECT *, lead(algorithmic_signal) {_BY_DAY} AS to_signal FROM daily)
WHERE to_signal IS NOT NULL GROUP BY algorithmic_signal, to_signal"""

SIGNAL_SPELLS = f"""
WITH {_DAILY},
placed AS (
    SELECT *, row_number() {_BY_DAY} AS place, lag(algorithmic_signal) {_BY_DAY} AS previous_signal,
        lead(algorithmic_signal) {_BY_DAY} AS next_signal
    FROM daily)
SELECT a.stock_symbol, a.trade_date AS start_date, z.trade_date AS end_date, a.algorithmic_signal,
    a.previous_signal, z.place - a.place + 1 AS days,
    {safe_divide("z.last_price - a.last_price", "a.last_price")} AS price_return,
    z.next_signal IS NULL AS is_current
FROM (FROM placed WHERE previous_signal IS DISTINCT FROM algorithmic_signal) a
ASOF JOIN (FROM placed WHERE next_signal IS DISTINCT FROM algorithmic_signal) z
    ON a.stock_symbol = z.stock_symbol AND a.place <= z.place"""

SIGNAL_ROUND_TRIPS = f"""
WITH {_DAILY}
SELECT buy.stock_symbol, buy.trade_date AS entry_date, buy.last_price AS entry_price,
    sell.trade_date AS exit_date, sell.last_price AS exit_price,
    (exit_date - entry_date)::INTEGER AS days_held,
    {safe_divide("exit_price - entry_price", "entry_price")} AS trade_return
FROM (FROM daily WHERE algorithmic_signal = 'STRONG_BUY') buy
ASOF LEFT JOIN (FROM daily WHERE algorithmic_signal = 'STRONG_SELL') sell
    ON buy.stock_symbol = sell.stock_symbol AND buy.trade_date < sell.trade_date
QUALIFY row_number() OVER (PARTITION BY buy.stock_symbol, exit_date ORDER BY entry_date) = 1"""

SIGNAL_PORTFOLIO_RETURNS = f"""
WITH {_DAILY},
held AS (
    SELECT held_signal, trade_date, count(*) AS stocks, avg(daily_change_pct) AS mean_return_pct
    FROM (SELECT *, lag(algorithmic_signal) {_BY_DAY} AS held_signal FROM daily)
    WHERE held_signal IS NOT NULL AND daily_change_pct IS NOT NULL GROUP BY ALL)
SELECT *, product(1 + mean_return_pct / 100) OVER (PARTITION BY held_signal ORDER BY trade_date)
    AS growth
FROM held"""

ROLLING_SIGNAL_REACH = f"""
WITH {_DAILY}
SELECT today.trade_date, today.algorithmic_signal,
    count(*) FILTER (past.trade_date = today.trade_date) AS stocks_today,
    count(DISTINCT stock_symbol) FILTER (past.trade_date >= today.trade_date - 29) AS stocks_30d,
    count(DISTINCT stock_symbol) AS stocks_ever
FROM (SELECT DISTINCT trade_date, algorithmic_signal FROM daily) today
JOIN daily past
    ON past.algorithmic_signal = today.algorithmic_signal AND past.trade_date <= today.trade_date
GROUP BY ALL"""

TOP_DAILY_BUYS = f"""
WITH {_DAILY}
SELECT trade_date, market_cap_segment,
    row_number() OVER (PARTITION BY trade_date, market_cap_segment
        ORDER BY round(alpha_vs_sector, 6) DESC, stock_symbol)::INTEGER AS pick_rank,
    stock_symbol, last_price, alpha_vs_sector, volume_surge_ratio
FROM daily WHERE algorithmic_signal = 'STRONG_BUY' QUALIFY pick_rank <= 10"""

SMA_CROSSOVERS = f"""
WITH {_CLOSES},
considered AS (
    SELECT stock_symbol, trade_date,
        sign(4 * sum(last_price) OVER short - sum(last_price) OVER long) AS side,
        avg(last_price) OVER short AS sma_5, avg(last_price) OVER long AS sma_20,
        {safe_divide("trade_volume", "avg(trade_volume) OVER long")} AS volume_surge_ratio
    FROM closes
    WINDOW short AS (PARTITION BY stock_symbol ORDER BY trade_date ROWS 4 PRECEDING),
        long AS (PARTITION BY stock_symbol ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY count(*) OVER long = 20 AND side != 0)
SELECT stock_symbol, trade_date, IF(side > 0, 'up', 'down') AS direction, sma_5, sma_20,
    volume_surge_ratio
FROM considered QUALIFY side != lag(side) {_BY_DAY}"""

PREVIOUS_CLOSE_BREAKS = f"""
WITH {_CLOSES}
SELECT stock_symbol, trade_date, lag(trade_date) {_BY_DAY} AS prior_date,
    lag(last_price) {_BY_DAY} AS prior_price, prev_close,
    {safe_divide("prior_price", "prev_close")} AS adjustment_factor
FROM closes QUALIFY prev_close > 0 AND abs(prev_close - prior_price) > 0.01 * prior_price"""

SPLIT_ADJUSTED_CLOSES = f"""
WITH {_CLOSES},
compared AS (
    SELECT *, lag(last_price) {_BY_DAY} AS prior FROM closes QUALIFY prior > 0 AND prev_close > 0),
splits AS MATERIALIZED (
    SELECT stock_symbol, trade_date,
        round(greatest(prior / prev_close, prev_close / prior) * few)::HUGEINT AS many,
        IF(prior > prev_close, many, few) AS new_shares, many + few - new_shares AS old_shares,
        new_shares / old_shares AS split_ratio
    FROM compared, range(1, 6) AS units(few)
    WHERE 2 * abs((100 * prior)::HUGEINT * old_shares - (100 * prev_close)::HUGEINT * new_shares)
            <= old_shares + 5 * new_shares
        AND many > few AND abs(prior - prev_close) > 0.05
        AND abs(last_price - prev_close) < abs(last_price - prior)
    QUALIFY few = min(few) OVER (PARTITION BY stock_symbol, trade_date)),
factors AS (
    SELECT *, (SELECT coalesce(product(split_ratio), 1) FROM splits
        WHERE stock_symbol = closes.stock_symbol AND trade_date > closes.trade_date) AS factor
    FROM closes)
SELECT stock_symbol, trade_date, last_price, split_ratio, last_price / factor AS adjusted_price,
    trade_volume * factor AS adjusted_volume
FROM factors LEFT JOIN splits USING (stock_symbol, trade_date)"""

TRADING_GAPS = f"""
WITH {_CLOSES}
SELECT stock_symbol, min(market_day) AS gap_start, max(market_day) AS gap_end,
    count(*) AS missed_days, resumed_on
FROM (SELECT *, lead(trade_date) {_BY_DAY} AS resumed_on FROM closes)
JOIN (SELECT DISTINCT trade_date AS market_day FROM closes)
    ON market_day > trade_date AND market_day < coalesce(resumed_on, DATE 'infinity')
GROUP BY stock_symbol, resumed_on"""

WEEKLY_BARS = f"""
WITH {_CLOSES}
SELECT stock_symbol, date_trunc('week', trade_date)::DATE AS week_start, count(*) AS days,
    first(open_price ORDER BY trade_date) FILTER (open_price IS NOT NULL) AS week_open,
    max(day_high) FILTER (day_high > 0) AS week_high, min(day_low) FILTER (day_low > 0) AS week_low,
    last(last_price ORDER BY trade_date) AS week_close,
    TRY_CAST(sum(trade_volume) AS BIGINT) AS week_volume, sum(trade_turnover) AS week_turnover
FROM closes GROUP BY ALL"""

STOCK_RISK_PROFILE = f"""
WITH {_CLOSES}, {_INDEX_CLOSES},
paired AS (
    SELECT stock_symbol, beta_value, last_price, daily_change_pct::DOUBLE AS own,
        sector_daily_return_pct AS idx,
        max(last_price) OVER (PARTITION BY stock_symbol ORDER BY closes.trade_date) AS peak
    FROM closes LEFT JOIN dim_stocks ON symbol = stock_symbol
    LEFT JOIN index_closes i ON sector_name = sector AND i.trade_date = closes.trade_date)
SELECT stock_symbol, count(*) AS days, stddev_samp(own) AS volatility,
    max(IF(peak = 0, 0, {safe_divide("peak - last_price", "peak")})) AS max_drawdown,
    count(own + idx) AS paired_days,
    IF(count(DISTINCT idx) FILTER (own IS NOT NULL) > 1, regr_slope(own, idx), NULL) AS sector_beta,
    beta_value
FROM paired GROUP BY stock_symbol, beta_value"""

POINT_IN_TIME_CAP_SEGMENTS = f"""
WITH {_CLOSES}
SELECT stock_symbol, trade_date, fetched_at AS cap_fetched_at, market_cap_total,
    {CAP_SEGMENT} AS market_cap_segment,
    {safe_divide("trade_turnover", "market_cap_total")} AS turnover_to_mcap_ratio
FROM closes
LEFT JOIN ({USABLE_LOOKUPS}) ON symbol = stock_symbol AND fetched_at::DATE <= trade_date
QUALIFY row_number() OVER (
    PARTITION BY stock_symbol, trade_date ORDER BY fetched_at DESC, request_id DESC) = 1"""


def _ewma_sql(value: str, weight: str) -> str:
    value_history = f"list({value}::DOUBLE) FILTER ({value} IS NOT NULL) {_BY_DAY}"
    return f"list_reduce({value_history}, lambda average, next: average + (next - average) * {weight})"


SMOOTHED_TREND_AND_RANGE = f"""
WITH {_CLOSES},
ranged AS (
    SELECT *, lag(last_price) {_BY_DAY} AS prior,
        greatest(day_high - day_low, abs(day_high - prior), abs(day_low - prior)) AS true_range
    FROM closes)
SELECT stock_symbol, trade_date, {_ewma_sql("last_price", "2 / 6")} AS ema_5,
    {_ewma_sql("last_price", "2 / 21")} AS ema_20, {_ewma_sql("last_price", "2 / 51")} AS ema_50,
    {_ewma_sql("true_range", "1 / 14")} AS atr_14
FROM ranged"""

SECTOR_BREADTH = f"""
WITH {_DAILY},
counts AS (
    SELECT coalesce(sector, 'Unknown') AS sector, trade_date, count(*) AS stocks,
        count(*) FILTER (daily_change_pct > 0) AS advancers,
        count(*) FILTER (daily_change_pct < 0) AS decliners,
        count(*) FILTER (algorithmic_signal = 'STRONG_BUY') AS strong_buys,
        count(*) FILTER (algorithmic_signal = 'STRONG_SELL') AS strong_sells,
        avg((algorithmic_signal IN ('STRONG_BUY', 'BULLISH_HOLD'))::INTEGER) AS bullish_share
    FROM daily GROUP BY 1, 2)
SELECT *, sum(advancers - decliners) OVER (PARTITION BY sector ORDER BY trade_date)::BIGINT
    AS advance_decline_line
FROM counts"""

SECTOR_INDEX_RECONCILIATION = f"""
WITH {_CLOSES}, {_INDEX_CLOSES},
traded AS (
    SELECT coalesce(sector, 'Unknown') AS sector, trade_date, count(*) AS stocks,
        sum(snapshots)::BIGINT AS price_snapshots, sum(trade_turnover) AS stock_turnover
    FROM closes LEFT JOIN dim_stocks ON symbol = stock_symbol GROUP BY 1, 2)
SELECT traded.*, coalesce(index_snapshots, 0) AS index_snapshots,
    sector_turnover AS index_turnover,
    {safe_divide("stock_turnover", "sector_turnover")} AS turnover_coverage
FROM traded LEFT JOIN index_closes i ON sector_name = sector AND i.trade_date = traded.trade_date"""


def _rate_as_of_sql(series: str, day: str) -> str:
    return f"""(
        SELECT {{'rate': rate, 'obs_date': obs_date}} FROM macro_rates
        WHERE series = '{series}' AND isfinite(rate) AND rate > 0
            AND obs_date <= {day} AND published_at::DATE <= {day}
        ORDER BY obs_date DESC, published_at DESC, obs_id DESC LIMIT 1)"""


_RATES = f"""rates AS MATERIALIZED (
    SELECT trade_date, {_rate_as_of_sql("usd_rate", "trade_date")} AS usd,
        {_rate_as_of_sql("interest_rate", "trade_date")} AS interest,
        {_rate_as_of_sql("usd_rate", "trade_date - 30")} AS old_usd,
        {_rate_as_of_sql("interest_rate", "trade_date - 30")} AS old_interest
    FROM (SELECT DISTINCT extracted_at::DATE AS trade_date FROM fact_stock_prices))"""

JOIN_MACRO_RATES = f"""
WITH {_DAILY}, {_RATES}
SELECT stock_symbol, trade_date, algorithmic_signal, usd.rate AS usd_rate,
    usd.obs_date AS usd_obs_date, interest.rate AS interest_rate,
    interest.obs_date AS interest_obs_date
FROM daily JOIN rates USING (trade_date)"""

MACRO_FILTERED_SIGNALS = f"""
WITH {_DAILY}, {_RATES}
SELECT stock_symbol, trade_date, algorithmic_signal, usd.rate AS usd_rate,
    interest.rate AS interest_rate,
    CASE WHEN usd.rate + interest.rate + old_usd.rate + old_interest.rate IS NULL THEN 'unknown'
        WHEN usd.rate > old_usd.rate AND interest.rate > old_interest.rate THEN 'tightening'
        WHEN usd.rate < old_usd.rate AND interest.rate < old_interest.rate THEN 'easing'
        ELSE 'mixed' END AS macro_regime
FROM daily JOIN rates USING (trade_date)
WHERE (algorithmic_signal = 'STRONG_BUY' AND macro_regime != 'tightening')
    OR (algorithmic_signal = 'STRONG_SELL' AND macro_regime != 'easing')"""

DOLLAR_PRICES = f"""
WITH {_CLOSES}, {_RATES},
converted AS (
    SELECT stock_symbol, trade_date, usd.rate AS usd_rate, last_price / usd.rate AS price_usd,
        trade_turnover / usd.rate AS turnover_usd
    FROM closes JOIN rates USING (trade_date))
SELECT *, {safe_divide("price_usd", f"lag(price_usd) {_BY_DAY}")} AS growth_usd FROM converted"""
