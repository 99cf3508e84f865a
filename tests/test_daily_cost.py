"""Test that daily jobs avoid unnecessary scans and rewrites of historical data.

Files that a job should skip are deliberately corrupted so that any attempt to read them fails.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebell import cli, schemas
from closebell.marts.daily import build_daily_mart
from closebell.marts.signals import build_latest_signals
from closebell.ml.model import TreeSettings
from closebell.plans import forecast, transform
from closebell.plans.live import LiveJobs
from closebell.queries.market import MarketContext
from closebell.warehouse.facts import FactTable
from tests.support import make_arrow_table, assert_same_rows, write_tables

DAYS = 110


def at(day_offset: int, hour: int = 15) -> datetime:
    return datetime(2025, 10, 1, hour) + timedelta(day_offset)


def day(day_offset: int) -> date:
    return at(day_offset).date()


def price_row(fact_id: int, symbol: str, extracted_at: datetime) -> dict:
    measures = {
        "price": 10.0 + fact_id % 7,
        "volume": fact_id,
        "change_percentage": fact_id % 5,
    }
    return {
        "fact_id": fact_id,
        "symbol": symbol,
        "extracted_at": extracted_at,
    } | measures


def corrupt_input_files(df) -> None:
    for path in df.inputFiles():
        Path(path.removeprefix("file://")).write_text("unreadable")


@pytest.fixture
def market(spark, tmp_path) -> MarketContext:
    """A market with two stocks that trade daily and one that is suspended after ten days."""
    trading_days = {"A": DAYS, "BANK": DAYS, "IDLE": 10}
    quotes = [
        (symbol, at(n))
        for n in range(DAYS)
        for symbol in trading_days
        if n < trading_days[symbol]
    ]
    prices = [price_row(fact_id, *quote) for fact_id, quote in enumerate(quotes, 1)]
    indices = [{"sector_id": 1, "index_name": "Tea", "extracted_at": at(DAYS - 1)}]
    data_dir = write_tables(
        tmp_path, fact_stock_prices=prices, fact_sector_indices=indices
    )
    return MarketContext(spark, data_dir)


def test_build_latest_signals_scans_prices_twice(market, monkeypatch):
    warehouse = market.create_warehouse()
    original_read = FactTable.read
    rows_scanned = market.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_and_count(table: FactTable, *date_bounds):
        return original_read(table, *date_bounds).mapInArrow(
            count_rows, table.kind.schema
        )

    monkeypatch.setattr(FactTable, "read", read_and_count)
    last_day_df = market.mart.filter(f"trade_date = '{day(DAYS - 1)}'")
    assert_same_rows(build_latest_signals(warehouse), last_day_df)
    assert rows_scanned.value == 2 * market.prices.count()


def test_late_row_rewrites_only_partitions_with_affected_windows(spark, market):
    late_prices = make_arrow_table(
        [price_row(900, "A", at(3, hour=18))], schemas.PRICES
    )
    pq.write_table(late_prices, market.path("buffer_stock_prices"))
    warehouse = market.create_warehouse()
    mart = market.site.marts.daily_signals
    transform.build_daily_signals(warehouse, market.site.marts)
    files_before = set(mart.read().inputFiles())
    corrupt_input_files(mart.read(since=day(102)))
    LiveJobs(market, market.site).daily_signals()
    rewritten_partitions = {
        Path(path).parent.name for path in set(mart.read().inputFiles()) - files_before
    }
    assert rewritten_partitions == {
        f"stored_day={day(day_offset)}" for day_offset in range(3, 53)
    }
    full_rebuild_df = build_daily_mart(
        warehouse.prices.read(before=day(102)), market.stocks, market.indices
    )
    assert_same_rows(mart.read(before=day(102)), full_rebuild_df)


def test_scoring_reads_only_partitions_after_cutoff(market):
    deployment, cutoff = market.site, day(DAYS - 4)
    transform.build_signals(market.create_warehouse(), deployment.marts)
    forecast.prepare(
        deployment.marts.signals.read(),
        deployment.training_sets,
        deployment.registry,
        cutoff=cutoff,
    )
    forecast.train(deployment.training_sets, deployment.registry, TreeSettings(1, 1))
    corrupt_input_files(deployment.marts.signals.read(before=cutoff + timedelta(1)))
    cli.main(["score", "--root", deployment.root, "--cutoff", str(cutoff)])
    assert deployment.predictions.row_count() == 2 * 3
