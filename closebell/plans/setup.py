"""Warehouse initialization and stock dimension maintenance."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from closebell.feeds.companies import validate_lookups, summarize_lookup_failures
from closebell.feeds.listings import get_valid_listings
from closebell.session import run_concurrently
from closebell.sources.tables import Table
from closebell.sources.workspace import materialize
from closebell.warehouse import dimension
from closebell.warehouse.store import MarketStore

log = logging.getLogger(__name__)


def initialize(store: MarketStore, listings_df: DataFrame, seeded_at: datetime) -> None:
    """Create any missing tables and insert listed stocks that are not yet in the dimension."""
    stocks = store.create().stocks
    stocks.overwrite(
        dimension.seed_stocks(stocks.read(), get_valid_listings(listings_df), seeded_at)
    )


def refresh_companies(stocks: Table, responses_df: DataFrame, failures: Table) -> None:
    """Update all existing stocks from lookup responses and record failed lookups by symbol."""
    validated_df = materialize(validate_lookups(responses_df))
    refreshed_df = dimension.refresh_metadata(
        stocks.read(), validated_df.filter("faults IS NULL")
    )
    run_concurrently(
        stocks.spark,
        lambda: stocks.overwrite(refreshed_df),
        lambda: failures.overwrite(summarize_lookup_failures(validated_df)),
    )
    log.info("Failed lookups are listed in %s", failures.location)


def backfill_sectors(store: MarketStore, listings_df: DataFrame) -> DataFrame:
    """Backfill sectors from master records where they match an index; return the outcomes."""
    stocks_df = store.stocks.read()
    backfill_df = materialize(
        dimension.sector_backfill(
            stocks_df, get_valid_listings(listings_df), store.indices.read()
        )
    )
    updates_df = backfill_df.filter("sector_status = 'filled'").select(
        "symbol", "sector"
    )
    store.stocks.overwrite(
        dimension.merge_stocks(stocks_df, updates_df, ["sector"], insert=False)
    )
    return backfill_df
