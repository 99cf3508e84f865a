"""Tests for staging, features and signals against hand-computed results."""

import math
import posixpath
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from closebell import schemas
from closebell.functions.sql import with_sql
from closebell.marts.daily import get_closing_prices
from closebell.marts.features import SMALL_INDEX_ROWS_SETTING, build_stock_features
from closebell.marts.signals import build_signal_mart
from closebell.marts.staging import stage_indices, stage_prices
from closebell.ml.datasets import label_prices
from closebell.operators.series import MIN_CHUNK_ROWS_SETTING, TASK_ROWS_SETTING
from closebell.plans import transform
from closebell.queries import marts_sql, models, models_sql
from closebell.queries.market import MarketContext
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    collect_sorted_rows,
)

START_TIMESTAMP = datetime(2026, 1, 5, 23, 30)


def make_daily_snapshots(symbol: str, *daily_values: dict) -> list[dict]:
    """Build one snapshot per day for consecutive days, starting at START_TIMESTAMP."""
    timestamps = (
        START_TIMESTAMP + timedelta(offset) for offset in range(len(daily_values))
    )
    return [
        {"symbol": symbol, "extracted_at": ts} | values
        for ts, values in zip(timestamps, daily_values)
    ]


def make_prices_df(spark, rows: list[dict]):
    return make_dataframe(
        spark, [row | {"fact_id": n} for n, row in enumerate(rows)], schemas.PRICES
    )


def make_tea_index_df(spark, *daily_changes: tuple[int, float]):
    rows = [
        (
            n,
            "Tea",
            None,
            None,
            8000.0,
            None,
            change,
            START_TIMESTAMP + timedelta(offset),
        )
        for n, (offset, change) in enumerate(daily_changes)
    ]
    return make_dataframe(spark, rows, schemas.INDICES)


def make_tea_stocks_df(spark, **market_caps: float | None):
    rows = [
        (symbol, symbol, "Tea", None, None, market_cap)
        for symbol, market_cap in market_caps.items()
    ]
    return make_dataframe(spark, rows, schemas.STOCKS)


def test_staging_rounds_half_up_and_drops_invalid_prices(spark):
    expected_by_price = {
        1.005: "1.01",
        2.675: "2.68",
        0.004: "0.00",
        9999999999.994: "9999999999.99",
    }
    invalid_prices = [0.0, -1.0, math.nan, math.inf, 9999999999.995]
    rows = make_daily_snapshots(
        "A",
        *(
            {"price": price, "high": math.inf}
            for price in (*expected_by_price, *invalid_prices)
        ),
    )
    staged_df = stage_prices(make_prices_df(spark, rows)).select(
        "last_price", "day_high"
    )
    assert_same_rows(
        staged_df, [(Decimal(text), None) for text in expected_by_price.values()]
    )


def test_closing_price_uses_latest_valid_snapshot_and_preserves_nulls(spark):
    later = {"extracted_at": START_TIMESTAMP + timedelta(minutes=1)}
    snapshots = [
        later | {"price": 2.0, "volume": 5},
        later | {"price": 3.0},
        {"price": 4.0},
    ]
    rows = [
        row
        for snapshot in (*snapshots, later | {"price": 0.0})
        for row in make_daily_snapshots("A", snapshot)
    ]
    closes_df = get_closing_prices(make_prices_df(spark, rows))
    assert collect_sorted_rows(
        closes_df, "trade_date", "last_price", "trade_volume"
    ) == [(START_TIMESTAMP.date(), 3, None)]


def test_feature_values_on_second_trading_day(spark):
    first_day = {"price": 10.0, "volume": 100, "change_percentage": 1.0}
    second_day = {
        "price": 13.0,
        "open_price": 11.0,
        "high": 16.0,
        "low": 12.0,
        "volume": 300,
    }
    second_day |= {
        "turnover": 2000.0,
        "trade_count": 8,
        "change_percentage": 3.0,
        "prev_close": 99.0,
    }
    features_df = build_stock_features(
        stage_prices(
            make_prices_df(spark, make_daily_snapshots("A", first_day, second_day))
        ),
        make_tea_stocks_df(spark, A=1e6),
        stage_indices(make_tea_index_df(spark, (1, 0.5))),
    )
    expected = {
        "prev_close_val": 10,
        "sma_5": 11.5,
        "sma_50": 11.5,
        "intraday_volatility": 1 / 3,
        "rolling_volatility_20d": math.sqrt(2),
        "price_range_proximity": 0.25,
        "avg_vol_20d": 200,
        "avg_value_per_trade": 250,
        "alpha_vs_sector": 2.5,
        "opening_gap_pct": 0.1,
        "true_range": 6,
        "sector_turnover_share": 0.25,
        "volume_surge_ratio": 1.5,
        "turnover_to_mcap_ratio": 0.002,
    }
    row = features_df.filter("fact_id = 1").first()
    assert {name: float(row[name]) for name in expected} == pytest.approx(expected)


def test_signals_and_segments_at_threshold_boundaries(spark):
    def make_price_move(
        symbol: str, price: float, volume: int, change: float | None
    ) -> list[dict]:
        second_day = {"price": price, "volume": volume, "change_percentage": change}
        return make_daily_snapshots(symbol, {"price": 0.1, "volume": 400}, second_day)

    rows = (
        make_price_move("BUY", 0.11, 601, 1.0)
        + make_price_move("SELL", 0.09, 601, 0.0)
        + make_price_move("FLAT", 0.1, 999, 1.0)
    )
    rows += make_price_move("NO_SURGE", 0.11, 600, 1.0) + make_price_move(
        "NO_ALPHA", 0.09, 999, None
    )
    stocks_df = make_tea_stocks_df(
        spark, BUY=50e9 + 1, SELL=50e9, FLAT=10e9, NO_SURGE=2e9, NO_ALPHA=None
    )
    mart_df = build_signal_mart(
        make_prices_df(spark, rows), stocks_df, make_tea_index_df(spark, (1, 0.5))
    )
    assert mart_df.schema.simpleString() == schemas.SIGNALS.simpleString()
    second_day_df = mart_df.filter("sector_id IS NOT NULL")
    assert_same_rows(
        second_day_df.select(
            "stock_symbol", "algorithmic_signal", "market_cap_segment"
        ),
        [
            ("BUY", "STRONG_BUY", "MEGA_CAP"),
            ("SELL", "STRONG_SELL", "LARGE_CAP"),
            ("FLAT", "NEUTRAL", "MID_CAP"),
            ("NO_SURGE", "BULLISH_HOLD", "SMALL_CAP"),
            ("NO_ALPHA", "BEARISH_HOLD", "SMALL_CAP"),
        ],
    )


def test_volume_surge_comparison_is_exact_for_extreme_volumes(spark):
    volumes = {
        "ABOVE": (4, 6, 1),
        "EQUAL": (4, 6, 0),
        "BELOW": (4, 6, -1),
        "MINUS": (-4, -6, -1),
    }
    rows = [
        row
        for symbol, (first_volume, second_volume, delta) in volumes.items()
        for row in make_daily_snapshots(
            symbol,
            {"price": 1.0, "volume": first_volume * 10**18},
            {
                "price": 2.0,
                "volume": second_volume * 10**18 + delta,
                "change_percentage": 9.0,
            },
        )
    ]
    stocks_df = make_tea_stocks_df(spark, **dict.fromkeys(volumes))
    mart_df = build_signal_mart(
        make_prices_df(spark, rows), stocks_df, make_tea_index_df(spark, (1, 0.5))
    )
    strong_buys_df = mart_df.filter("algorithmic_signal = 'STRONG_BUY'")
    assert collect_sorted_rows(strong_buys_df, "stock_symbol") == [
        ("ABOVE",),
        ("MINUS",),
    ]


def test_constant_series_has_no_trend(spark):
    prices_df = make_prices_df(
        spark, make_daily_snapshots("A", *[{"price": 0.07, "volume": 2**63 - 1}] * 60)
    )
    mart_df = build_signal_mart(
        prices_df, make_tea_stocks_df(spark), make_tea_index_df(spark)
    )
    distinct_rows = set(
        collect_sorted_rows(
            mart_df, "algorithmic_signal", "trend_momentum_ratio", "volume_surge_ratio"
        )
    )
    assert distinct_rows == {("NEUTRAL", 0.0, 1.0)}


def test_results_match_sql_with_chunked_series_and_auto_broadcast_disabled(
    spark, settings, odd_tables
):
    settings(MIN_CHUNK_ROWS_SETTING, 10)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        MarketContext(spark, odd_tables).mart, marts_sql.INVESTMENT_SIGNALS, odd_tables
    )
    labelled_df = label_prices(*MarketContext(spark, odd_tables).tables)
    assert_matches_sql(labelled_df, models_sql.LABELLED_SNAPSHOTS, odd_tables)
    prepared_df = models.prepare_training_sets(spark, odd_tables)
    assert_matches_sql(prepared_df, models_sql.PREPARE_TRAINING_SETS, odd_tables)


@pytest.mark.parametrize("piece_rows", [10, 20_000])
def test_large_index_join_strategy_matches_plain_joins(
    spark, settings, odd_tables, piece_rows
):
    prices_df, stocks_df, indices_df = MarketContext(spark, odd_tables).tables
    sector = (
        indices_df.groupBy("index_name").count().sort("count").tail(1)[0].index_name
    )
    relisted_stocks_df = with_sql(
        stocks_df.filter("hash(symbol) % 2 = 0"), sector=f"'{sector} II'"
    )
    renamed_indices_df = with_sql(
        indices_df, index_name="index_name || ' II'", sector_id="-1 - sector_id"
    )
    multi_sector_tables = (
        prices_df,
        stocks_df.union(relisted_stocks_df),
        indices_df.union(renamed_indices_df),
    )
    # With no index match, a price's two rows tie on the sort key, so sector order is nondeterministic.
    expected = label_prices(*multi_sector_tables).drop("sector").toArrow()
    settings(MIN_CHUNK_ROWS_SETTING, piece_rows)
    settings(SMALL_INDEX_ROWS_SETTING, 0)
    assert_same_rows(label_prices(*multi_sector_tables).drop("sector"), expected)
    features_df = build_stock_features(
        stage_prices(prices_df), stocks_df, stage_indices(indices_df)
    )
    assert_matches_sql(features_df, marts_sql.STOCK_METRICS, odd_tables)


@pytest.mark.parametrize("small_index_rows", [0, 1_000])
@pytest.mark.parametrize("polled_rows", [0, 2_000])
def test_partition_size_stays_bounded_as_price_row_count_grows(
    spark, settings, small_index_rows, polled_rows
):
    daily_values = [
        {"price": 1.0 + n, "volume": n, "change_percentage": n / 4} for n in range(10)
    ]
    symbols = [f"S{n}" for n in range(400)]
    rows = [
        row for symbol in symbols for row in make_daily_snapshots(symbol, *daily_values)
    ]
    rows += make_daily_snapshots("S0", *daily_values) * (
        polled_rows // len(daily_values)
    )
    tables = (
        stage_prices(make_prices_df(spark, rows)),
        make_tea_stocks_df(spark, **dict.fromkeys(symbols[:60], 1e6)),
        stage_indices(make_tea_index_df(spark, (1, 0.5), (1, 0.25), (7, 2.0))),
    )
    settings("spark.sql.shuffle.partitions", 1)
    settings(SMALL_INDEX_ROWS_SETTING, small_index_rows)
    expected = build_stock_features(*tables).toArrow()
    settings(MIN_CHUNK_ROWS_SETTING, 100)
    settings(TASK_ROWS_SETTING, 500)
    features = with_sql(
        build_stock_features(*tables), task="spark_partition_id()"
    ).toArrow()
    assert max(features["task"].value_counts().field("counts").to_pylist()) < 1_500
    sort_keys = [("fact_id", "ascending"), ("sector_id", "ascending")]
    assert (
        features.drop("task").sort_by(sort_keys).to_pylist()
        == expected.sort_by(sort_keys).to_pylist()
    )
