"""Check that jobs produce the same tables when restarted after a failure at any write."""

import pytest

from closebell.functions.sql import is_finite
from closebell.plans import setup, transform, workflow
from closebell.queries import marts_sql, warehouse_sql
from closebell.queries.market import MarketContext
from closebell.queries.warehouse import SEED_TIME, SYNC_TIME
from closebell.schemas import FEED_TABLES
from closebell.warehouse.facts import INDEX_FACTS, FactTable
from tests.support import InjectedFailure, assert_matches_sql


def run_warehouse_init(market: MarketContext, run_with_restarts) -> dict:
    warehouse = market.create_warehouse()
    run_with_restarts(
        lambda: setup.initialize(warehouse, market.read("listing_feed"), SEED_TIME)
    )
    return {warehouse_sql.INIT_WAREHOUSE: warehouse.stocks.read()}


def run_scheduled_sync(market: MarketContext, run_with_restarts) -> dict:
    buffer = market.create_buffer()
    warehouse = market.create_warehouse()
    marts = market.site.marts
    run_with_restarts(
        lambda: workflow.sync_then_transform(buffer, warehouse, marts, SYNC_TIME)
    )
    assert all(table.read().isEmpty() for table in buffer.facts)
    return {
        warehouse_sql.SYNC_STOCK_DIMENSION: warehouse.stocks.read(),
        warehouse_sql.SYNC_STOCK_PRICES: warehouse.prices.read(),
        warehouse_sql.SYNC_SECTOR_INDICES: warehouse.indices.read(),
        marts_sql.SYNC_AND_TRANSFORM: marts.signals.read(),
    }


def run_full_pipeline(market: MarketContext, run_with_restarts) -> dict:
    """Run the pipeline with a late failure, so the restart reloads feeds that were already synced."""
    market.create_buffer()
    market.create_warehouse()
    feed_dfs = [market.read(name) for name in FEED_TABLES]
    predictions_df = run_with_restarts(
        lambda: workflow.run_pipeline(*feed_dfs, market.site, SYNC_TIME),
        root=market.site.marts.features.location,
        moments=["before"],
    )
    scored_df = predictions_df.filter(is_finite("prediction")).drop("prediction")
    return {marts_sql.SCORED_DAYS: scored_df}


def test_failed_pull_preserves_buffer_and_skips_transform(
    spark, odd_tables, monkeypatch
):
    market = MarketContext(spark, odd_tables)
    original_pull = FactTable.pull

    def fail_on_index_pull(table: FactTable, source):
        if table.kind is INDEX_FACTS:
            raise InjectedFailure
        return original_pull(table, source)

    monkeypatch.setattr(FactTable, "pull", fail_on_index_pull)
    buffer = market.create_buffer()
    marts = market.site.marts
    with pytest.raises(InjectedFailure):
        workflow.sync_then_transform(
            buffer, market.create_warehouse(), marts, SYNC_TIME
        )
    assert_matches_sql(buffer.prices.read(), "FROM buffer_stock_prices", odd_tables)
    assert not marts.features.exists()
