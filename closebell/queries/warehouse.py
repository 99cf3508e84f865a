"""Warehouse setup, sync and audit queries."""

import uuid
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from closebell.plans import ingest, setup, sync
from closebell.queries.market import MarketContext
from closebell.schemas import BUFFER_TABLES, FEED_TABLES, WAREHOUSE_TABLES
from closebell.session import map_concurrently
from closebell.sources.database import Database
from closebell.warehouse import audit
from closebell.warehouse.dimension import pending_changes
from closebell.warehouse.facts import FACT_KINDS
from closebell.warehouse.repeats import remove_repeats

# Fixed timestamps keep query results deterministic across runs.
SEED_TIME = datetime(2026, 6, 24, 6)
SYNC_TIME = datetime(2026, 5, 30, 6)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing tables and seed the stock dimension from master records; return it."""
    market = MarketContext(spark, data_dir)
    warehouse = market.create_warehouse()
    setup.initialize(warehouse, market.read("listing_feed"), SEED_TIME)
    return warehouse.stocks.read()


def backfill_unknown_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use master records to backfill sectors that match no index; return each stock's outcome."""
    market = MarketContext(spark, data_dir)
    return setup.backfill_sectors(
        market.create_warehouse(), market.read("listing_feed")
    )


def sync_buffer_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sync and purge the buffer; return watermarks and row counts per table."""
    market = MarketContext(spark, data_dir)
    return sync.sync(market.create_buffer(), market.create_warehouse(), SYNC_TIME)


def sync_stock_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the buffer's stocks, keeping the warehouse's sectors; return the dimension."""
    market = MarketContext(spark, data_dir)
    warehouse = market.create_warehouse()
    sync.sync_dimension(market.read("buffer_stocks"), warehouse, SYNC_TIME)
    return warehouse.stocks.read()


def sync_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buffered prices at or after the warehouse watermark; return the price fact table."""
    market = MarketContext(spark, data_dir)
    prices = market.create_warehouse().prices
    prices.pull(market.read("buffer_stock_prices"))
    return prices.read()


def sync_sector_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load buffered indices at or after the warehouse watermark; return the index fact table."""
    market = MarketContext(spark, data_dir)
    indices = market.create_warehouse().indices
    indices.pull(market.read("buffer_sector_indices"))
    return indices.read()


def database_load_and_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into a database and sync from it; return all prices with stock names."""
    market = MarketContext(spark, data_dir)
    database = Database.configured(spark, or_embedded=True)
    # A unique prefix gives this run empty tables and protects any real buffer from the purge.
    warehouse = market.create_warehouse()
    prefix = f"trial_{uuid.uuid4().hex[:16]}_"
    feeds = map(market.read, FEED_TABLES)
    ingest.load_feeds_into_database(*feeds, database, warehouse, prefix=prefix)
    sync.sync_from_database(database, warehouse, SYNC_TIME, purge=True, prefix=prefix)
    database.drop(spark, *(prefix + name for name in WAREHOUSE_TABLES))
    stock_names_df = warehouse.stocks.read().select("symbol", "name")
    return stock_names_df.join(
        warehouse.prices.read().drop("fact_id"), "symbol", "right"
    )


def compact_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both fact tables and rewrite them partitioned by day; return the removed rows."""
    tables = MarketContext(spark, data_dir).create_warehouse().facts
    return _union_all(map_concurrently(spark, remove_repeats, tables))


def purge_synced_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the buffer up to the warehouse watermarks; return the remaining rows."""
    market = MarketContext(spark, data_dir)
    buffer = market.create_buffer()
    sync.purge_buffer(buffer, market.create_warehouse())
    return _union_all(
        audit.normalize_buffer_rows(table.read(), table.kind) for table in buffer.facts
    )


def late_buffer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving buffer rows that the next sync would skip, with their delay in days."""
    market = MarketContext(spark, data_dir)
    tables = market.create_warehouse().facts
    return _union_all(
        audit.find_late_rows(market.read(table.kind.buffer_name), table)
        for table in tables
    )


def merge_late_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert buffered prices by id, including late rows; return all prices with merge actions."""
    market = MarketContext(spark, data_dir)
    return sync.merge_by_id(
        market.read("buffer_stock_prices"), market.create_warehouse().prices
    )


def stock_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a sync's changes to the stock dimension, including values it would set to null."""
    market = MarketContext(spark, data_dir)
    return pending_changes(market.stocks, market.read("buffer_stocks"))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, not-null, length and foreign key violations in all six tables."""
    read = MarketContext(spark, data_dir).read
    reports = []
    for stocks, prices, indices in (WAREHOUSE_TABLES, BUFFER_TABLES):
        reports.append(audit.count_constraint_violations(stocks, read(stocks)))
        reports.append(
            audit.count_constraint_violations(prices, read(prices), read(stocks))
        )
        reports.append(audit.count_constraint_violations(indices, read(indices)))
    return _union_all(reports)


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, entity and extra snapshot counts and the time range per fact table and day."""
    read = MarketContext(spark, data_dir).read
    return _union_all(
        audit.build_load_report(read(kind.table_name), kind) for kind in FACT_KINDS
    )


def _union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
