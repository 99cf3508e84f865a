"""Explicit table schemas, used to avoid schema inference on read."""

from pyspark.sql.types import StructType


def build_schema(**column_types: str) -> StructType:
    """Build a schema of nullable columns from ``name="type"`` arguments."""
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


# Placeholder for a name or sector that is missing from all feeds.
UNKNOWN = "Unknown"

# Constraints a relational database enforces on these tables: maximum string lengths in
# characters, and non-key NOT NULL columns.
TEXT_WIDTHS = {
    "symbol": 20,
    "name": 255,
    "sector": 100,
    "isin": 20,
    "index_name": 100,
    "index_code": 20,
}
REQUIRED_COLUMNS = ("name", "price", "index_name", "extracted_at")

STOCKS = build_schema(
    symbol="string",
    name="string",
    sector="string",
    isin="string",
    beta_value="double",
    market_cap_total="double",
    issued_quantity="long",
    last_updated="timestamp_ntz",
)

PRICES = build_schema(
    fact_id="long",
    symbol="string",
    price="double",
    open_price="double",
    high="double",
    low="double",
    prev_close="double",
    volume="long",
    turnover="double",
    trade_count="integer",
    change_percentage="double",
    extracted_at="timestamp_ntz",
)

INDICES = build_schema(
    sector_id="long",
    index_name="string",
    index_code="string",
    index_value="double",
    sector_turnover="double",
    sector_volume="long",
    change_percentage="double",
    extracted_at="timestamp_ntz",
)

PAGES = build_schema(
    page_id="long", run_at="timestamp_ntz", http_status="integer", body="string"
)

LOOKUPS = build_schema(
    request_id="long",
    symbol="string",
    fetched_at="timestamp_ntz",
    http_status="integer",
    body="string",
)

LISTINGS = build_schema(record_id="long", received_at="timestamp_ntz", body="string")

MACRO_RATES = build_schema(
    obs_id="long",
    series="string",
    obs_date="date",
    rate="double",
    published_at="timestamp_ntz",
)

SIGNALS = build_schema(
    fact_id="long",
    sector_id="long",
    stock_symbol="string",
    trade_date="date",
    sector="string",
    last_price="decimal(12,2)",
    daily_change_pct="decimal(12,4)",
    opening_gap_pct="double",
    alpha_vs_sector="double",
    sma_5="double",
    sma_20="double",
    sma_50="double",
    trend_momentum_ratio="double",
    true_range="double",
    rolling_volatility_20d="double",
    price_range_proximity="double",
    trade_volume="long",
    volume_surge_ratio="double",
    sector_turnover_share="double",
    avg_value_per_trade="double",
    algorithmic_signal="string",
    market_cap_segment="string",
)

PREDICTIONS = build_schema(
    fact_id="long",
    sector_id="long",
    stock_symbol="string",
    trade_date="date",
    prediction="double",
)

INPUT_TABLES = {
    "dim_stocks": STOCKS,
    "fact_stock_prices": PRICES,
    "fact_sector_indices": INDICES,
    "buffer_stocks": STOCKS,
    "buffer_stock_prices": PRICES,
    "buffer_sector_indices": INDICES,
    "trade_feed": PAGES,
    "sector_feed": PAGES,
    "company_feed": LOOKUPS,
    "listing_feed": LISTINGS,
    "macro_rates": MACRO_RATES,
}
DERIVED_TABLES = {"investment_signals": SIGNALS}

WAREHOUSE_TABLES = ("dim_stocks", "fact_stock_prices", "fact_sector_indices")
BUFFER_TABLES = ("buffer_stocks", "buffer_stock_prices", "buffer_sector_indices")
FEED_TABLES = ("trade_feed", "sector_feed", "company_feed")
