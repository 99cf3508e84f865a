"""DuckDB reference SQL that computes the final streaming query results in batch."""

from closebell.queries.feeds_sql import (
    CHECKED_LOOKUPS,
    FEED_PAGE_STATUS,
    LAST_READABLE_RUNS,
    USABLE_LOOKUPS,
    VALIDATE_PRICE_RECORDS,
)
from closebell.queries.marts_sql import (
    daily_signals_sql,
    safe_divide,
    staged_indices_sql,
    staged_prices_sql,
)


def _upsert_sql(table: str, buffer_table: str, key: str) -> str:
    return f"""(SELECT *, true AS is_synced FROM {buffer_table}
        UNION ALL SELECT *, false FROM {table} ANTI JOIN {buffer_table} USING ({key}))"""


def _daily_summary_sql(name: str, rows: str, value: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, extracted_at::DATE AS load_date, count(*) AS row_count,
        count(*) FILTER (is_synced) AS synced_rows,
        sum({value}) FILTER (isfinite({value})) AS value_sum, max(extracted_at) AS last_at
    FROM {rows} GROUP BY load_date"""


_PRICES = _upsert_sql("fact_stock_prices", "buffer_stock_prices", "fact_id")
_INDICES = _upsert_sql("fact_sector_indices", "buffer_sector_indices", "sector_id")
_QUOTES = "fact_stock_prices WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0"

STREAM_PRICE_INGEST = f"""
SELECT * EXCLUDE (name, run_at), run_at AS extracted_at
FROM ({VALIDATE_PRICE_RECORDS}) WHERE run_at IN ({LAST_READABLE_RUNS})"""

STREAM_COMPANY_METADATA = f"""
SELECT symbol, request_id, isin, beta_value, market_cap_total, issued_quantity,
    fetched_at AS last_updated
FROM ({USABLE_LOOKUPS})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, request_id DESC) = 1"""

STREAM_FEED_HEALTH = f"""
WITH landed AS (
    SELECT 'trade' AS feed, page_id AS id FROM trade_feed
    UNION ALL SELECT 'sector', page_id FROM sector_feed
    UNION ALL SELECT 'company', request_id FROM company_feed),
judged AS (
    SELECT feed, page_id AS id, run_at AS asked_at, page_status AS status FROM ({FEED_PAGE_STATUS})
    UNION ALL
    SELECT 'company', request_id, fetched_at, coalesce(faults, 'ok') FROM ({CHECKED_LOOKUPS}))
SELECT feed, date_trunc('hour', asked_at) AS hour_start, count(DISTINCT id) AS responses,
    count(*) - responses AS redeliveries,
    count(DISTINCT id) FILTER (status = 'http_error') AS http_errors,
    count(DISTINCT id) FILTER (status NOT IN ('ok', 'http_error')) AS bad_bodies
FROM landed JOIN judged USING (feed, id) GROUP BY feed, hour_start"""

STREAM_BUFFER_SYNC = f"""
{_daily_summary_sql("fact_stock_prices", _PRICES, "price")}
UNION ALL {_daily_summary_sql("fact_sector_indices", _INDICES, "index_value")}"""

STREAM_LATEST_QUOTES = f"""
SELECT *, count(*) OVER (PARTITION BY symbol) AS snapshots FROM {_QUOTES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY extracted_at DESC, fact_id DESC) = 1"""

STREAM_INTRADAY_BARS = f"""
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, extracted_at) AS window_start,
    first(price ORDER BY extracted_at, fact_id) AS bar_open, max(price) AS bar_high,
    min(price) AS bar_low, last(price ORDER BY extracted_at, fact_id) AS bar_close,
    last(volume ORDER BY extracted_at, fact_id) AS day_volume, count(*) AS snapshots
FROM {_QUOTES} GROUP BY symbol, window_start"""

STREAM_DAILY_SIGNALS = daily_signals_sql(_PRICES, _INDICES)

STREAM_SECTOR_ALPHA = f"""
SELECT fact_id, sector_id, stock_symbol, sector, quote.extracted_at,
    daily_change_pct::DOUBLE - sector_daily_return_pct AS alpha_vs_sector,
    {safe_divide("trade_turnover", "sector_turnover")} AS sector_turnover_share
FROM ({staged_prices_sql("buffer_stock_prices")}) quote
JOIN dim_stocks ON symbol = stock_symbol
JOIN ({staged_indices_sql("buffer_sector_indices")}) idx ON sector_name = sector
    AND abs(epoch_us(quote.extracted_at) - epoch_us(idx.extracted_at)) <= 5 * 60 * 1000000"""
