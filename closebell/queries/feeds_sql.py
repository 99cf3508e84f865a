"""DuckDB reference SQL for the feed queries."""

_BLANK = r"[\t-\r\x{85}\p{Z}]"
_NUMERAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_PRICE_VALUES = """symbol, price, open_price, high, low, prev_close, volume, turnover, trade_count,
    change_percentage"""
_INDEX_VALUES = """index_name, index_code, index_value, sector_turnover, sector_volume,
    change_percentage"""


def _extract_json_field(column: str, feed_key: str | None = None) -> str:
    """Build SQL to extract a field as a struct of JSON type (null if absent) and trimmed text."""

    def build_struct_sql(key: str) -> str:
        text = f"regexp_replace(record ->> '$.{key}', '^{_BLANK}+|{_BLANK}+$', '', 'g')"
        return f"{{'kind': json_type(record, '$.{key}'), 'text': {text}}}"

    if feed_key is None:
        return f"{build_struct_sql(column)} AS j_{column}"
    has_feed_key = f"json_exists(record, '$.{feed_key}')"
    return f"IF({has_feed_key}, {build_struct_sql(feed_key)}, {build_struct_sql(column)}) AS j_{column}"


def _text(column: str) -> str:
    return f"IF(j_{column}.kind = 'VARCHAR', j_{column}.text, NULL) AS {column}"


def _numeric_text(column: str) -> str:
    return f"""CASE WHEN j_{column}.kind = 'BOOLEAN' THEN IF(j_{column}.text = 'true', '1', '0')
        WHEN regexp_full_match(j_{column}.text, '{_NUMERAL}') THEN j_{column}.text END"""


def _parse_double(column: str) -> str:
    value = f"TRY_CAST({_numeric_text(column)} AS DOUBLE)"
    return f"IF(isfinite({value}), {value}, NULL) AS {column}"


def _parse_integer(column: str, data_type: str = "BIGINT") -> str:
    is_integer = f"TRY_CAST({_numeric_text(column)} AS DOUBLE) % 1 = 0"
    return f"IF({is_integer}, TRY_CAST({_numeric_text(column)} AS {data_type}), NULL) AS {column}"


def _is_valid_optional(column: str) -> str:
    return f"{column} IS NOT NULL OR coalesce(j_{column}.kind, 'NULL') = 'NULL'"


def _bad_fields(**validation_rules: str) -> str:
    field_checks = ", ".join(
        f"IF({rule}, NULL, '{field}')" for field, rule in validation_rules.items()
    )
    invalid_fields = f"nullif(concat_ws(',', {field_checks}), '')"
    return f"IF(json_type(record) = 'OBJECT', {invalid_fields}, 'record') AS bad_fields"


def _pages_sql(feed: str, records: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, page_id, run_at, http_status,
        IF(http_status = 200, {records}, NULL) AS elements
    FROM (SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS document FROM {feed}_feed)"""


def _records_sql(pages: str) -> str:
    return f"""
    SELECT feed, page_id, CAST(unnest(range(len(elements))) AS INTEGER) AS record_no, run_at,
        unnest(elements) AS record
    FROM ({pages})"""


_TRADE_PAGES = _pages_sql(
    "trade",
    """CASE WHEN json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.reqTradeSummery'), 'ARRAY') = 'ARRAY'
        THEN json_extract(document, '$.reqTradeSummery[*]') END""",
)
_SECTOR_PAGES = _pages_sql(
    "sector",
    "CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END",
)

FEED_PAGE_STATUS = f"""
SELECT feed, page_id, run_at,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN elements IS NULL THEN 'malformed' ELSE 'ok' END AS page_status,
    len(elements) AS records
FROM ({_TRADE_PAGES} UNION ALL {_SECTOR_PAGES})"""

FEED_KEY_CENSUS = f"""
WITH records AS ({_records_sql(_TRADE_PAGES)} UNION ALL {_records_sql(_SECTOR_PAGES)}),
members AS (
    SELECT feed, run_at, unnest(json_keys(record)) AS json_key,
        unnest(json_type(record, '$.*')) AS kind
    FROM records WHERE json_type(record) = 'OBJECT')
SELECT feed, json_key,
    CASE WHEN kind IN {_NUMBER_TYPES} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM members GROUP BY ALL"""

_CHECKED_PRICES = f"""
WITH written AS (
    SELECT *, {_extract_json_field("symbol")}, {_extract_json_field("name")}, {_extract_json_field("price")},
        {_extract_json_field("open_price", "open")}, {_extract_json_field("high")}, {_extract_json_field("low")},
        {_extract_json_field("prev_close", "previousClose")}, {_extract_json_field("volume", "sharevolume")},
        {_extract_json_field("turnover")}, {_extract_json_field("trade_count", "tradevolume")},
        {_extract_json_field("change_percentage", "percentageChange")}
    FROM ({_records_sql(_TRADE_PAGES)})),
typed AS (
    SELECT *, {_text("symbol")}, {_text("name")}, {_parse_double("price")}, {_parse_double("open_price")},
        {_parse_double("high")}, {_parse_double("low")}, {_parse_double("prev_close")}, {_parse_integer("volume")},
        {_parse_double("turnover")}, {_parse_integer("trade_count", "INTEGER")}, {_parse_double("change_percentage")}
    FROM written)
SELECT *, {_bad_fields(
    symbol="symbol IS NOT NULL",
    name=_is_valid_optional("name"),
    price="price > 0",
    open_price=_is_valid_optional("open_price"),
    high="high >= 0",
    low="low >= 0",
    prev_close=_is_valid_optional("prev_close"),
    volume="volume >= 0",
    turnover="turnover >= 0",
    trade_count="trade_count >= 0",
    change_percentage="change_percentage IS NOT NULL",
)}
FROM typed"""

VALIDATE_PRICE_RECORDS = f"""
SELECT page_id, record_no, run_at, symbol, name, price, open_price, high,
    least(low, high) AS low, prev_close, volume, turnover, trade_count, change_percentage
FROM ({_CHECKED_PRICES}) WHERE bad_fields IS NULL"""

QUARANTINE_PRICE_RECORDS = f"""
SELECT page_id, record_no, run_at, symbol, bad_fields
FROM ({_CHECKED_PRICES}) WHERE bad_fields IS NOT NULL"""

VALIDATE_SECTOR_RECORDS = f"""
WITH written AS (
    SELECT *, {_extract_json_field("index_name", "name")}, {_extract_json_field("index_code", "indexCode")},
        {_extract_json_field("index_value", "indexValue")},
        {_extract_json_field("sector_turnover", "sectorTurnoverToday")},
        {_extract_json_field("sector_volume", "sectorVolumeToday")},
        {_extract_json_field("change_percentage", "percentage")}
    FROM ({_records_sql(_SECTOR_PAGES)})),
typed AS (
    SELECT *, {_text("index_name")}, {_text("index_code")}, {_parse_double("index_value")},
        {_parse_double("sector_turnover")}, {_parse_integer("sector_volume")}, {_parse_double("change_percentage")}
    FROM written),
checked AS (
    SELECT *, {_bad_fields(
        index_name="index_name IS NOT NULL",
        index_code=_is_valid_optional("index_code"),
        index_value="index_value IS NOT NULL OR j_index_value.kind = 'NULL'",
        sector_turnover=_is_valid_optional("sector_turnover"),
        sector_volume=_is_valid_optional("sector_volume"),
        change_percentage="change_percentage IS NOT NULL OR j_change_percentage.kind IS NULL",
    )}
    FROM typed)
SELECT page_id, record_no, run_at, index_name, index_code,
    coalesce(index_value, 0) AS index_value, coalesce(sector_turnover, 0) AS sector_turnover,
    IF(j_sector_volume.kind IS NULL, 0, sector_volume) AS sector_volume,
    coalesce(change_percentage, 0) AS change_percentage, bad_fields
FROM checked WHERE bad_fields IS NULL
UNION ALL BY NAME
SELECT page_id, record_no, run_at, bad_fields FROM checked WHERE bad_fields IS NOT NULL"""

VALIDATE_LISTING_RECORDS = f"""
WITH written AS (
    SELECT *, {_extract_json_field("symbol")}, {_extract_json_field("name")}, {_extract_json_field("sector")}, {_extract_json_field("isin")},
        {_extract_json_field("beta_value")}, {_extract_json_field("market_cap_total", "marketCap")},
        {_extract_json_field("issued_quantity", "quantityIssued")}
    FROM (SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS record FROM listing_feed)),
typed AS (
    SELECT *, {_text("symbol")}, {_text("name")}, {_text("sector")}, {_text("isin")},
        {_parse_double("beta_value")}, {_parse_double("market_cap_total")}, {_parse_integer("issued_quantity")}
    FROM written),
checked AS (
    SELECT *, {_bad_fields(
        symbol="length(symbol) BETWEEN 3 AND 20",
        name="length(name) > 0",
        sector=_is_valid_optional("sector"),
        isin=_is_valid_optional("isin"),
        beta_value=_is_valid_optional("beta_value"),
        market_cap_total=_is_valid_optional("market_cap_total"),
        issued_quantity=_is_valid_optional("issued_quantity"),
    )}
    FROM typed)
SELECT record_id, received_at, upper(symbol) AS symbol, name,
    IF(j_sector.kind IS NULL, 'Unknown', sector) AS sector, isin, beta_value, market_cap_total,
    issued_quantity, bad_fields
FROM checked WHERE bad_fields IS NULL
UNION ALL BY NAME
SELECT record_id, received_at, bad_fields FROM checked WHERE bad_fields IS NOT NULL"""

INGEST_RUN_REPORT = f"""
WITH items AS (
    SELECT run_at, 'page' AS item, page_status = 'ok' AS good FROM ({FEED_PAGE_STATUS})
    UNION ALL SELECT run_at, 'price', bad_fields IS NULL FROM ({_CHECKED_PRICES})
    UNION ALL SELECT run_at, 'sector', bad_fields IS NULL FROM ({VALIDATE_SECTOR_RECORDS})),
runs AS MATERIALIZED (
    SELECT run_at, count(*) FILTER (item = 'page') AS pages,
        count(*) FILTER (item = 'page' AND NOT good) AS bad_pages,
        count(*) FILTER (item = 'price' AND good) AS valid_prices,
        count(*) FILTER (item = 'price' AND NOT good) AS bad_prices,
        count(*) FILTER (item = 'sector' AND good) AS valid_sectors,
        count(*) FILTER (item = 'sector' AND NOT good) AS bad_sectors, bool_and(good) AS good
    FROM items GROUP BY run_at)
SELECT * EXCLUDE (good),
    CASE WHEN NOT good THEN 'failed'
        WHEN EXISTS (FROM runs later WHERE later.good AND later.run_at > runs.run_at
            AND later.run_at::DATE = runs.run_at::DATE) THEN 'replaced'
        ELSE 'loaded' END AS outcome
FROM runs"""


def _overwrite_days_sql(table: str, value_columns: str, runs: str, records: str) -> str:
    return f"""
    WITH loaded AS MATERIALIZED ({runs})
    SELECT {value_columns}, extracted_at FROM {table}
    WHERE extracted_at::DATE NOT IN (SELECT run_at::DATE FROM loaded)
    UNION ALL SELECT {value_columns}, run_at FROM ({records}) WHERE run_at IN (FROM loaded)"""


_LOADED_RUNS = f"SELECT run_at FROM ({INGEST_RUN_REPORT}) WHERE outcome = 'loaded'"

LAST_READABLE_RUNS = f"""
SELECT max(run_at) AS run_at FROM ({_TRADE_PAGES}) WHERE elements IS NOT NULL
GROUP BY run_at::DATE"""

INGEST_MARKET_FEEDS = _overwrite_days_sql(
    "buffer_stock_prices", _PRICE_VALUES, _LOADED_RUNS, VALIDATE_PRICE_RECORDS
)
INGEST_SECTOR_INDICES = _overwrite_days_sql(
    "buffer_sector_indices", _INDEX_VALUES, _LOADED_RUNS, VALIDATE_SECTOR_RECORDS
)
INGEST_WITH_QUARANTINE = _overwrite_days_sql(
    "buffer_stock_prices", _PRICE_VALUES, LAST_READABLE_RUNS, VALIDATE_PRICE_RECORDS
)


def _load_with_ids_sql(
    buffer_table: str, table: str, key: str, value_columns: str, records: str
) -> str:
    return f"""
    WITH loaded AS MATERIALIZED ({_LOADED_RUNS})
    FROM {buffer_table} WHERE extracted_at::DATE NOT IN (SELECT run_at::DATE FROM loaded)
    UNION ALL
    SELECT (SELECT coalesce(max({key}), 0) FROM (FROM {buffer_table} UNION ALL FROM {table}))
        + row_number() OVER (ORDER BY run_at, page_id, record_no), {value_columns}, run_at
    FROM ({records}) WHERE run_at IN (FROM loaded)"""


LOADED_PRICES = _load_with_ids_sql(
    "buffer_stock_prices",
    "fact_stock_prices",
    "fact_id",
    _PRICE_VALUES,
    VALIDATE_PRICE_RECORDS,
)
LOADED_INDICES = _load_with_ids_sql(
    "buffer_sector_indices",
    "fact_sector_indices",
    "sector_id",
    _INDEX_VALUES,
    VALIDATE_SECTOR_RECORDS,
)

CHECKED_LOOKUPS = f"""
WITH figures AS (
    SELECT * EXCLUDE (body),
        document -> '$.reqSymbolInfo.isin' AS j_isin,
        document -> '$.reqSymbolBetaInfo.triASIBetaValue' AS j_beta,
        document -> '$.reqSymbolInfo.marketCap' AS j_cap,
        document -> '$.reqSymbolInfo.quantityIssued' AS j_shares
    FROM (SELECT DISTINCT *, IF(json_valid(body), body, NULL) AS document FROM company_feed))
SELECT request_id, symbol, fetched_at, http_status, j_isin ->> '$' AS isin,
    TRY_CAST(j_beta ->> '$' AS DOUBLE) AS beta_value,
    TRY_CAST(j_cap ->> '$' AS DOUBLE) AS market_cap_total,
    TRY_CAST(j_shares ->> '$' AS BIGINT) AS issued_quantity,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        ELSE nullif(concat_ws(',',
            IF(json_type(document, '$.reqSymbolInfo') != 'OBJECT', 'reqSymbolInfo', NULL),
            IF(json_type(document, '$.reqSymbolBetaInfo') != 'OBJECT', 'reqSymbolBetaInfo', NULL),
            IF(json_type(j_isin) NOT IN ('NULL', 'VARCHAR') OR length(isin) > 20, 'isin', NULL),
            IF(nullif(json_type(j_beta), 'NULL') NOT IN {_NUMBER_TYPES}, 'beta_value', NULL),
            IF(nullif(json_type(j_cap), 'NULL') NOT IN {_NUMBER_TYPES}, 'market_cap_total', NULL),
            IF(json_type(j_shares) != 'NULL' AND (json_type(j_shares) NOT IN {_NUMBER_TYPES}
                OR issued_quantity IS NULL OR TRY_CAST(j_shares ->> '$' AS DOUBLE) % 1 != 0),
                'issued_quantity', NULL)), '') END AS faults
FROM figures"""

USABLE_LOOKUPS = f"SELECT * FROM ({CHECKED_LOOKUPS}) WHERE faults IS NULL"


def _with_metadata(stocks: str, lookups: str) -> str:
    return f"""
    WITH newest AS (
        FROM ({lookups})
        QUALIFY row_number() OVER (
            PARTITION BY symbol ORDER BY fetched_at DESC, request_id DESC) = 1)
    SELECT symbol, name, sector, n.isin, n.beta_value, n.market_cap_total, n.issued_quantity,
        fetched_at AS last_updated
    FROM {stocks} JOIN newest n USING (symbol)
    UNION ALL FROM {stocks} ANTI JOIN newest USING (symbol)"""


REFRESH_COMPANY_METADATA = _with_metadata("buffer_stocks", USABLE_LOOKUPS)

_FRIDAY_LOOKUPS = f"""
FROM ({USABLE_LOOKUPS}) l WHERE dayname(fetched_at) = 'Friday'
    AND EXISTS (FROM quoted q WHERE q.symbol = l.symbol AND run_at::DATE = fetched_at::DATE)"""

INGEST_STOCK_DIMENSION = f"""
WITH quoted AS MATERIALIZED (
    FROM ({VALIDATE_PRICE_RECORDS})
    WHERE run_at IN (SELECT run_at FROM ({INGEST_RUN_REPORT}) WHERE outcome != 'failed')),
last_quotes AS (
    SELECT symbol, coalesce(name, 'Unknown') AS last_name,
        min(run_at) OVER (PARTITION BY symbol) AS first_run_at
    FROM quoted QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY run_at DESC, page_id DESC, record_no DESC) = 1),
named AS (
    SELECT b.* REPLACE (coalesce(last_name, name) AS name)
    FROM buffer_stocks b LEFT JOIN last_quotes USING (symbol)
    UNION ALL BY NAME
    SELECT symbol, last_name AS name, 'Unknown' AS sector, first_run_at AS last_updated
    FROM last_quotes ANTI JOIN buffer_stocks USING (symbol))
FROM ({_with_metadata("named", _FRIDAY_LOOKUPS)})"""

FAILED_COMPANY_LOOKUPS = f"""
SELECT symbol, count(*) AS lookups, count(faults) AS failures,
    last(faults ORDER BY fetched_at, request_id) FILTER (faults IS NOT NULL) AS last_faults,
    max(fetched_at) FILTER (faults IS NOT NULL) AS last_failed_at,
    max(fetched_at) FILTER (faults IS NULL) AS last_usable_at
FROM ({CHECKED_LOOKUPS}) GROUP BY symbol HAVING failures > 0"""

COMPANY_METADATA_HISTORY = f"""
WITH readings AS (
    SELECT *, {{'isin': isin, 'beta': beta_value, 'shares': issued_quantity}} AS figures
    FROM ({USABLE_LOOKUPS})
    QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY request_id DESC) = 1),
starts AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY symbol) AS total
    FROM readings WINDOW history AS (PARTITION BY symbol ORDER BY fetched_at)
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER history)
SELECT symbol, fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to, isin,
    beta_value, issued_quantity, coalesce(lead(place) OVER history, total + 1) - place AS responses
FROM starts WINDOW history AS (PARTITION BY symbol ORDER BY fetched_at)"""
