"""DuckDB reference SQL for the warehouse queries."""

from closebell.queries.feeds_sql import (
    INGEST_STOCK_DIMENSION,
    LOADED_PRICES,
    VALIDATE_LISTING_RECORDS,
)

_PRICES = ("fact_stock_prices", "buffer_stock_prices", "fact_id", "symbol")
_INDICES = ("fact_sector_indices", "buffer_sector_indices", "sector_id", "index_name")


def _union_fact_queries(template: str) -> str:
    return " UNION ALL ".join(
        f"({_render_fact_query(template, identifiers)})"
        for identifiers in (_PRICES, _INDICES)
    )


def _render_fact_query(template: str, identifiers: tuple[str, ...]) -> str:
    return template.format(
        **dict(zip(("table", "buffer", "id", "entity"), identifiers))
    )


INIT_WAREHOUSE = f"""
FROM dim_stocks
UNION ALL BY NAME
SELECT symbol, name, sector, TIMESTAMP '2026-06-24 06:00:00' AS last_updated
FROM ({VALIDATE_LISTING_RECORDS})
WHERE bad_fields IS NULL AND symbol NOT IN (SELECT symbol FROM dim_stocks)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY received_at, record_id) = 1"""

BACKFILL_UNKNOWN_SECTORS = f"""
WITH offers AS (
    SELECT symbol, last(sector ORDER BY received_at, record_id) AS offered
    FROM ({VALIDATE_LISTING_RECORDS})
    WHERE sector IN (SELECT index_name FROM fact_sector_indices) GROUP BY symbol),
judged AS (
    SELECT *, CASE WHEN sector IN (SELECT index_name FROM fact_sector_indices) THEN 'kept'
        WHEN offered IS NULL THEN 'unmatched' ELSE 'filled' END AS sector_status
    FROM dim_stocks LEFT JOIN offers USING (symbol))
SELECT symbol, sector AS old_sector, IF(sector_status = 'filled', offered, sector) AS sector,
    sector_status
FROM judged"""

SYNC_STOCK_DIMENSION = """
SELECT b.* REPLACE (IF(d.symbol IS NULL, b.sector, d.sector) AS sector,
    TIMESTAMP '2026-05-30 06:00:00' AS last_updated)
FROM buffer_stocks b LEFT JOIN dim_stocks d ON b.symbol = d.symbol
UNION ALL FROM dim_stocks ANTI JOIN buffer_stocks USING (symbol)"""

_SYNC_STEPS = """
WITH batch AS (
    FROM {buffer} WHERE (extracted_at >= (SELECT max(extracted_at) FROM {table})) IS NOT FALSE),
kept AS (
    FROM {table} WHERE extracted_at NOT IN (SELECT extracted_at FROM batch)
        AND {id} NOT IN (SELECT {id} FROM batch)),
purged AS (FROM {buffer} WHERE extracted_at <= (SELECT max(extracted_at) FROM batch))"""

SYNC_STOCK_PRICES = _render_fact_query(
    f"{_SYNC_STEPS} FROM kept UNION ALL FROM batch", _PRICES
)
SYNC_SECTOR_INDICES = _render_fact_query(
    f"{_SYNC_STEPS} FROM kept UNION ALL FROM batch", _INDICES
)

# The load starts from an empty buffer, and the sync reads the populated buffer.
DATABASE_LOAD_AND_SYNC = f"""
WITH buffer_stocks AS (FROM dim_stocks LIMIT 0),
buffer_stock_prices AS (FROM fact_stock_prices LIMIT 0),
loaded_stocks AS MATERIALIZED ({INGEST_STOCK_DIMENSION}),
loaded_prices AS MATERIALIZED ({LOADED_PRICES})
FROM (
    WITH buffer_stocks AS (FROM loaded_stocks), buffer_stock_prices AS (FROM loaded_prices)
    SELECT p.symbol, s.name, p.* EXCLUDE (fact_id, symbol)
    FROM ({SYNC_STOCK_PRICES}) p LEFT JOIN ({SYNC_STOCK_DIMENSION}) s ON p.symbol = s.symbol)"""

COMPACT_FACT_TABLES = _union_fact_queries("""
SELECT '{table}' AS table_name, row_id, kept_id, {entity} AS entity, extracted_at
FROM (
    SELECT *, unnest(ids) AS row_id, list_max(ids) AS kept_id
    FROM (SELECT * EXCLUDE ({id}), list({id}) AS ids FROM {table} GROUP BY ALL))
WHERE row_id != kept_id""")

_SYNC_COUNTS = """
SELECT '{table}' AS table_name, (SELECT max(extracted_at) FROM {table}) AS old_watermark,
    max(extracted_at) AS new_watermark, count(*) AS rows_copied,
    (SELECT count(*) FROM {table}) - (SELECT count(*) FROM kept) AS rows_replaced,
    (SELECT count(*) FROM purged) AS rows_purged,
    (SELECT count(*) FROM kept) + count(*) AS warehouse_rows,
    (SELECT count(*) FROM {buffer}) - (SELECT count(*) FROM purged) AS buffer_rows
FROM batch"""

SYNC_BUFFER_TO_WAREHOUSE = f"""
{_union_fact_queries(_SYNC_STEPS + _SYNC_COUNTS)}
UNION ALL
SELECT 'dim_stocks', NULL, NULL, count(b.symbol), count(b.symbol = d.symbol), 0, count(*),
    count(b.symbol)
FROM buffer_stocks b FULL JOIN dim_stocks d ON b.symbol = d.symbol"""

PURGE_SYNCED_BUFFER = _union_fact_queries("""
SELECT '{buffer}' AS table_name, {id} AS row_id, {entity} AS entity, extracted_at FROM {buffer}
WHERE (extracted_at <= (SELECT max(extracted_at) FROM {table})) IS NOT TRUE""")

LATE_BUFFER_ROWS = _union_fact_queries("""
SELECT '{buffer}' AS table_name, {id} AS row_id, {entity} AS entity, extracted_at,
    CAST((SELECT max(extracted_at) FROM {table})::DATE - extracted_at::DATE AS INTEGER) AS days_late
FROM {buffer} ANTI JOIN {table} USING ({id})
WHERE extracted_at < (SELECT max(extracted_at) FROM {table})""")

MERGE_LATE_PRICES = """
SELECT b.*, CASE WHEN w.fact_id IS NULL THEN 'inserted'
    WHEN b IS NOT DISTINCT FROM w THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM buffer_stock_prices b LEFT JOIN fact_stock_prices w ON b.fact_id = w.fact_id
UNION ALL SELECT *, 'kept' FROM fact_stock_prices ANTI JOIN buffer_stock_prices USING (fact_id)"""


def _fields_where(condition: str) -> str:
    fields = ("name", "isin", "beta_value", "market_cap_total", "issued_quantity")
    name_exprs = ", ".join(
        f"IF({condition.format(name)}, '{name}', NULL)" for name in fields
    )
    return f"nullif(concat_ws(',', {name_exprs}), '')"


STOCK_DIMENSION_CHANGES = f"""
SELECT symbol, 'changed' AS change_type,
    {_fields_where("b.{0} IS DISTINCT FROM d.{0}")} AS changed_fields,
    {_fields_where("b.{0} IS NULL AND d.{0} IS NOT NULL")} AS erased_fields
FROM buffer_stocks b JOIN dim_stocks d USING (symbol) WHERE changed_fields IS NOT NULL
UNION ALL SELECT symbol, 'new', NULL, NULL FROM buffer_stocks ANTI JOIN dim_stocks USING (symbol)
UNION ALL SELECT symbol, 'warehouse_only', NULL, NULL
FROM dim_stocks ANTI JOIN buffer_stocks USING (symbol)"""


def _table_checks(table: str, key: str, **violation_conditions: str) -> list[str]:
    is_duplicate = (
        f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"
    )
    return [
        f"""SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS rows_checked,
            count(*) FILTER ({condition}) AS violations FROM {table}"""
        for name, condition in {
            "unique_key": f"{key} IS NULL OR {is_duplicate}",
            **violation_conditions,
        }.items()
    ]


def _store_checks(stocks: str, prices: str, indices: str) -> list[str]:
    return [
        *_table_checks(
            stocks,
            "symbol",
            not_null="name IS NULL",
            max_length="""length(symbol) > 20 OR length(isin) > 20 OR length(sector) > 100
                OR length(name) > 255""",
        ),
        *_table_checks(
            prices,
            "fact_id",
            not_null="price IS NULL OR extracted_at IS NULL",
            max_length="length(symbol) > 20",
            known_symbol=f"""symbol IS NOT NULL
                AND NOT EXISTS (FROM {stocks} s WHERE s.symbol = {prices}.symbol)""",
        ),
        *_table_checks(
            indices,
            "sector_id",
            not_null="index_name IS NULL OR extracted_at IS NULL",
            max_length="length(index_name) > 100 OR length(index_code) > 20",
        ),
    ]


CONSTRAINT_AUDIT = " UNION ALL ".join(
    _store_checks("dim_stocks", "fact_stock_prices", "fact_sector_indices")
    + _store_checks("buffer_stocks", "buffer_stock_prices", "buffer_sector_indices")
)

DAILY_LOAD_REPORT = _union_fact_queries("""
SELECT '{table}' AS table_name, extracted_at::DATE AS load_date, count(*) AS row_count,
    count(*) - count({entity}) AS unnamed_rows, count(DISTINCT {entity}) AS entities,
    row_count - unnamed_rows - entities AS surplus_rows, max(snapshots) AS most_snapshots,
    count(DISTINCT extracted_at) AS distinct_stamps, min(extracted_at) AS first_at,
    max(extracted_at) AS last_at
FROM (SELECT *, count({entity}) OVER (PARTITION BY {entity}, extracted_at::DATE) AS snapshots
    FROM {table})
GROUP BY load_date""")
