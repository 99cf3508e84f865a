"""DuckDB reference SQL for the mart queries."""

from closebell.queries.feeds_sql import (
    INGEST_STOCK_DIMENSION,
    LOADED_INDICES,
    LOADED_PRICES,
)
from closebell.queries.warehouse_sql import (
    SYNC_SECTOR_INDICES,
    SYNC_STOCK_DIMENSION,
    SYNC_STOCK_PRICES,
)


def safe_divide(numerator: str, divisor: str) -> str:
    """Build SQL that divides as doubles and returns null for a zero divisor."""
    return f"CAST({numerator} AS DOUBLE) / nullif(CAST({divisor} AS DOUBLE), 0)"


def _finite_or_null(column: str) -> str:
    return f"IF(isfinite({column}), {column}, NULL)"


def _rounded(column: str, scale: int = 2) -> str:
    """Cast via VARCHAR to round the double's shortest decimal form, not its binary value."""
    return f"TRY_CAST(CAST({column} AS VARCHAR) AS DECIMAL(12, {scale}))"


def staged_prices_sql(table: str) -> str:
    """Build the staging query for a price table, including extraction timestamps."""
    return f"""
    SELECT fact_id, symbol AS stock_symbol, {_rounded("price")} AS last_price,
        {_rounded("open_price")} AS open_price, {_rounded("high")} AS day_high,
        {_rounded("low")} AS day_low, {_rounded("prev_close")} AS prev_close,
        volume AS trade_volume, {_finite_or_null("turnover")} AS trade_turnover, trade_count,
        {_rounded("change_percentage", 4)} AS daily_change_pct,
        CAST(extracted_at AS DATE) AS trade_date, extracted_at
    FROM {table} WHERE price > 0 AND last_price IS NOT NULL"""


def staged_indices_sql(table: str) -> str:
    """Build the staging query for an index table, including extraction timestamps."""
    return f"""
    SELECT sector_id, index_name AS sector_name, index_code,
        {_finite_or_null("index_value")} AS index_value, {_finite_or_null("sector_turnover")} AS sector_turnover,
        sector_volume, {_finite_or_null("change_percentage")} AS sector_daily_return_pct,
        CAST(extracted_at AS DATE) AS trade_date, extracted_at
    FROM {table}"""


def _daily_closes_sql(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (extracted_at),
        count(*) OVER (PARTITION BY stock_symbol, trade_date) AS snapshots
    FROM ({staged_prices_sql(table)}) WHERE stock_symbol IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_symbol, trade_date ORDER BY extracted_at DESC, fact_id DESC) = 1"""


def index_closes(table: str) -> str:
    """Build SQL that selects the latest staged row per index and day."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY sector_name, trade_date) AS index_snapshots
    FROM ({staged_indices_sql(table)})
    QUALIFY row_number() OVER (
        PARTITION BY sector_name, trade_date ORDER BY extracted_at DESC, sector_id DESC) = 1"""


def _metrics_sql(prices: str, stocks: str, indices: str) -> str:
    """Build the metrics query, computing rolling features from window frames collected as lists."""
    return f"""
    WITH joined AS (
        SELECT fact_id, sector_id, stock_symbol, last_price, open_price, day_high, day_low,
            prev_close, trade_volume, trade_turnover, trade_count, daily_change_pct,
            quote.trade_date, sector, market_cap_total, beta_value, sector_daily_return_pct,
            sector_turnover AS total_sector_turnover
        FROM ({prices}) quote
        LEFT JOIN {stocks} stock ON symbol = stock_symbol
        LEFT JOIN ({indices}) idx ON sector_name = sector AND idx.trade_date = quote.trade_date),
    framed AS (
        SELECT *, list_reverse(list(last_price) OVER (history ROWS 49 PRECEDING)) AS recent_prices,
            list(CAST(daily_change_pct AS DOUBLE)) OVER (history ROWS 19 PRECEDING) AS changes,
            list(trade_volume) OVER (history ROWS 19 PRECEDING) AS volumes
        FROM joined
        WINDOW history AS (PARTITION BY stock_symbol ORDER BY trade_date, fact_id, sector_id))
    SELECT *, recent_prices[2] AS prev_close_val,
        list_avg(recent_prices[:5]) AS sma_5, list_avg(recent_prices[:20]) AS sma_20,
        list_avg(recent_prices) AS sma_50,
        {safe_divide("day_high - day_low", "day_low")} AS intraday_volatility,
        list_stddev_samp(changes) AS rolling_volatility_20d,
        IF(day_high = day_low, 0, {safe_divide("last_price - day_low", "day_high - day_low")})
            AS price_range_proximity,
        list_avg(volumes) AS avg_vol_20d,
        {safe_divide("trade_turnover", "trade_count")} AS avg_value_per_trade,
        CAST(daily_change_pct AS DOUBLE) - sector_daily_return_pct AS alpha_vs_sector,
        {safe_divide("open_price - prev_close_val", "prev_close_val")} AS opening_gap_pct,
        CAST(greatest(day_high - day_low, abs(day_high - recent_prices[2]),
            abs(day_low - recent_prices[2])) AS DOUBLE) AS true_range,
        {safe_divide("trade_turnover", "total_sector_turnover")} AS sector_turnover_share,
        {safe_divide("trade_volume", "avg_vol_20d")} AS volume_surge_ratio,
        {safe_divide("trade_turnover", "market_cap_total")} AS turnover_to_mcap_ratio
    FROM framed"""


CAP_SEGMENT = """CASE WHEN market_cap_total > 50e9 THEN 'MEGA_CAP'
    WHEN market_cap_total > 10e9 THEN 'LARGE_CAP'
    WHEN market_cap_total > 2e9 THEN 'MID_CAP' ELSE 'SMALL_CAP' END"""


def _signals_sql(metrics: str) -> str:
    """Build the signals query, cross-multiplying comparisons to keep the arithmetic exact."""
    return f"""
    WITH compared AS (
        SELECT *, sign(last_price * len(recent_prices[:20]) - list_sum(recent_prices[:20])) AS side,
            sign(5 * CAST(trade_volume AS HUGEINT) * list_count(volumes) - 6 * list_sum(volumes))
                * sign(list_sum(volumes)) > 0 AND sign(alpha_vs_sector) = side AS is_strong
        FROM ({metrics}))
    SELECT fact_id, sector_id, stock_symbol, trade_date, sector, last_price, daily_change_pct,
        opening_gap_pct, alpha_vs_sector, sma_5, sma_20, sma_50,
        {safe_divide("sma_5 - sma_20", "sma_20")} AS trend_momentum_ratio, true_range,
        rolling_volatility_20d, price_range_proximity, trade_volume, volume_surge_ratio,
        sector_turnover_share, avg_value_per_trade,
        CASE side WHEN 1 THEN IF(is_strong, 'STRONG_BUY', 'BULLISH_HOLD')
            WHEN -1 THEN IF(is_strong, 'STRONG_SELL', 'BEARISH_HOLD')
            ELSE 'NEUTRAL' END AS algorithmic_signal,
        {CAP_SEGMENT} AS market_cap_segment
    FROM compared"""


def daily_signals_sql(prices: str, indices: str) -> str:
    """Build the daily mart query from a price table and an index table."""
    signals = _signals_sql(
        _metrics_sql(_daily_closes_sql(prices), "dim_stocks", index_closes(indices))
    )
    return f"SELECT * EXCLUDE (fact_id, sector_id) FROM ({signals})"


_PRICES = staged_prices_sql("fact_stock_prices")
_INDICES = staged_indices_sql("fact_sector_indices")
_METRICS = _metrics_sql(_PRICES, "dim_stocks", _INDICES)

STAGE_STOCK_PRICES = f"SELECT * EXCLUDE (extracted_at) FROM ({_PRICES})"
STAGE_SECTOR_INDICES = f"SELECT * EXCLUDE (extracted_at) FROM ({_INDICES})"
DAILY_CLOSES = _daily_closes_sql("fact_stock_prices")
STOCK_METRICS = f"SELECT * EXCLUDE (recent_prices, changes, volumes) FROM ({_METRICS})"
INVESTMENT_SIGNALS = _signals_sql(_METRICS)
DAILY_SIGNALS = daily_signals_sql("fact_stock_prices", "fact_sector_indices")
LATEST_SIGNALS = (
    f"FROM ({INVESTMENT_SIGNALS}) QUALIFY trade_date = max(trade_date) OVER ()"
)
DATABASE_SIGNAL_EXTRACT = (
    f"FROM ({INVESTMENT_SIGNALS}) WHERE trade_date > DATE '2026-04-07'"
)

PUBLISH_ANALYTICS_CATALOG = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation_name, '{kind}' AS relation_kind, trade_date,
        count(*) AS row_count, count(DISTINCT {entity_column}) AS entities
    FROM ({query}) GROUP BY trade_date"""
    for name, kind, entity_column, query in (
        ("stg_stock_prices", "view", "stock_symbol", STAGE_STOCK_PRICES),
        ("stg_sector_indices", "view", "sector_name", STAGE_SECTOR_INDICES),
        ("int_stock_metrics", "table", "stock_symbol", STOCK_METRICS),
        ("fct_investment_signals", "table", "stock_symbol", INVESTMENT_SIGNALS),
    )
)

SYNC_AND_TRANSFORM = _signals_sql(
    _metrics_sql(
        staged_prices_sql(f"({SYNC_STOCK_PRICES})"),
        f"({SYNC_STOCK_DIMENSION})",
        staged_indices_sql(f"({SYNC_SECTOR_INDICES})"),
    )
)

INCREMENTAL_SIGNAL_REFRESH = f"""
FROM ({SYNC_AND_TRANSFORM})
WHERE (trade_date < (SELECT max(extracted_at) FROM fact_stock_prices)::DATE
    AND trade_date < (SELECT max(extracted_at) FROM fact_sector_indices)::DATE) IS NOT TRUE"""

# Daily rows scored by the end-to-end pipeline. CTEs of the loaded data shadow the buffer tables.
SCORED_DAYS = f"""
WITH loaded_stocks AS MATERIALIZED ({INGEST_STOCK_DIMENSION}),
loaded_prices AS MATERIALIZED ({LOADED_PRICES}),
loaded_indices AS MATERIALIZED ({LOADED_INDICES})
SELECT stock_symbol, trade_date, last_price, algorithmic_signal, market_cap_segment
FROM (
    WITH buffer_stocks AS (FROM loaded_stocks), buffer_stock_prices AS (FROM loaded_prices),
        buffer_sector_indices AS (FROM loaded_indices)
    FROM ({SYNC_AND_TRANSFORM}))
WHERE trade_date > DATE '2026-04-07' AND stock_symbol IS NOT NULL
    AND volume_surge_ratio + rolling_volatility_20d IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stock_symbol, trade_date ORDER BY fact_id DESC, sector_id DESC) = 1"""
