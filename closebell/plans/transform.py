"""Transform jobs that build the feature table and signal marts from the warehouse."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.marts.daily import build_daily_mart_by_date
from closebell.marts.features import build_stock_features
from closebell.marts.signals import (
    select_signal_inputs,
    build_signal_mart,
    build_signals_since,
    with_signals,
)
from closebell.marts.staging import register_index_view, register_price_view
from closebell.marts.tails import PriceLookback
from closebell.session import run_concurrently, map_concurrently
from closebell.sources.tables import Table
from closebell.warehouse.facts import FactTable
from closebell.warehouse.store import MarketStore


class Marts:
    """The transform's output tables, under one directory. Signals are partitioned by date."""

    def __init__(self, spark: SparkSession, location: str):
        self.features = Table(spark, f"{location}/stock_metrics", "trade_date")
        self.signals = Table(spark, f"{location}/investment_signals", "trade_date")
        self.daily_signals = Table(spark, f"{location}/daily_signals", "trade_date")
        self.tails = PriceLookback(spark, f"{location}/price_tails")

    def register(self, *marts: Table) -> None:
        """Register existing marts (all by default) as temp views named after their directories."""
        for mart in marts or (self.features, self.signals, self.daily_signals):
            if mart.exists():
                mart.read().createOrReplaceTempView(posixpath.basename(mart.location))


def register_sources(warehouse: MarketStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register the source and staging temp views; return staged prices, stocks and indices."""
    sources = {name: table.read() for name, table in warehouse.tables.items()}
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
    stocks_df, prices_df, indices_df = sources.values()
    return register_price_view(prices_df), stocks_df, register_index_view(indices_df)


def transform(warehouse: MarketStore, marts: Marts) -> None:
    """Rebuild the feature table and the signal mart, which is stored in descending date order."""
    next_refresh_start, _ = run_concurrently(
        warehouse.spark,
        lambda: _prepare_refresh(warehouse, marts),
        lambda: build_features(warehouse, marts),
    )
    inputs_df = select_signal_inputs(marts.features.read())
    marts.signals.overwrite_by_day(
        inputs_df, "stock_symbol", with_signals, open_from=next_refresh_start
    )
    marts.register(marts.signals)


def build_features(warehouse: MarketStore, marts: Marts) -> None:
    """Register the source and staging temp views, and overwrite the feature table.

    Jobs always scan the full table, so its wide rows keep the window output's per-stock layout.
    This avoids a shuffle, and rows clustered by stock compress better than rows clustered by date.
    """
    marts.features.overwrite(build_stock_features(*register_sources(warehouse)))
    marts.register(marts.features)


def build_signals(warehouse: MarketStore, marts: Marts) -> None:
    """Rebuild the signal mart, unsorted within each date, without writing the feature table."""
    next_refresh_start = _prepare_refresh(warehouse, marts)
    marts.signals.overwrite_by_day(
        build_signal_mart(*_read_sources(warehouse)), open_from=next_refresh_start
    )
    marts.register(marts.signals)


def build_daily_signals(warehouse: MarketStore, marts: Marts) -> None:
    """Rebuild the daily mart (one row per stock and day), excluding buffered index snapshots."""
    daily_df = build_daily_mart_by_date(*_read_sources(warehouse))
    marts.daily_signals.overwrite_by_day(daily_df, in_order=True, index_checksums={})
    marts.register(marts.daily_signals)


def refresh_signals(warehouse: MarketStore, marts: Marts) -> DataFrame:
    """Incrementally refresh the mart dates that syncs may have changed, and return their rows.

    The mart's metadata records its first incomplete date, so one refresh covers any number of
    syncs, and a failure between a sync and its refresh loses no data. The feature table,
    late-arriving rows merged by id, and the effect of new market caps on historical dates are
    deferred to the next full transform.
    """
    mart = marts.signals
    saved_start = mart.notes().get("open_from")
    if saved_start is None:
        build_signals(warehouse, marts)
        return mart.read()
    start_date = date.fromisoformat(saved_start)
    next_refresh_start = _earliest_sync_date(warehouse)
    signals_df = build_signals_since(
        warehouse, start_date, marts.tails.before(start_date, warehouse.prices)
    )
    mart.replace_since(start_date, signals_df, open_from=next_refresh_start)
    marts.register(mart)
    return mart.read(start_date)


def _read_sources(warehouse: MarketStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    return warehouse.prices.read(), warehouse.stocks.read(), warehouse.indices.read()


def _prepare_refresh(warehouse: MarketStore, marts: Marts) -> str | None:
    """Save the price lookback rows for the next refresh and return its start date."""
    if next_refresh_start := _earliest_sync_date(warehouse):
        marts.tails.before(date.fromisoformat(next_refresh_start), warehouse.prices)
    return next_refresh_start


def _earliest_sync_date(warehouse: MarketStore) -> str | None:
    """Return the earliest date that the next sync can add rows to, or None if unbounded."""
    watermarks = map_concurrently(warehouse.spark, FactTable.watermark, warehouse.facts)
    return str(min(watermarks).date()) if all(watermarks) else None
