"""Tests for reports on small datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from closebell import schemas
from closebell.analytics import macro, price_history, signal_history
from closebell.feeds import companies
from closebell.ml.monitoring import drift_by_month
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

SIGNALS_SCHEMA = schemas.build_schema(
    stock_symbol="string",
    trade_date="date",
    algorithmic_signal="string",
    last_price="decimal(12,2)",
)
BUY, SELL = "STRONG_BUY", "STRONG_SELL"

# Each case is (close, next day's prev_close, next day's price, new shares per old share).
STOCK_SPLIT_CASES = {
    "3 for 2": (150.0, 100.0, 101.0, 1.5),
    "5 for 4": (33.33, 26.66, 26.0, 1.25),
    "10 for 1 on the tick": (249.8, 25.0, 25.05, 10.0),
    "2 for 3": (10.01, 15.02, 15.0, 2 / 3),
    "35 for 2": (175.0, 10.0, 10.0, 17.5),
    "1000 for 1": (5432.1, 5.43, 5.5, 1000.0),
    "1 for 200": (0.05, 10.0, 10.4, 1 / 200),
    "a missed load": (100.0, 66.0, 65.0, None),
    "a missed load near a ratio": (100.0, 50.05, 50.0, None),
    "one tick of a penny stock": (0.15, 0.1, 0.1, None),
    "a wrong previous close": (100.0, 50.0, 99.0, None),
}


def at(day_offset: int) -> datetime:
    return datetime(2026, 1, 1, 18) + timedelta(day_offset)


def day(day_offset: int) -> date:
    return at(day_offset).date()


def prices(spark, rows: list[dict]):
    rows_with_defaults = [
        {"fact_id": n, "price": 1.0} | row for n, row in enumerate(rows)
    ]
    return make_dataframe(spark, rows_with_defaults, schemas.PRICES)


def make_rates_df(spark, *observations: tuple[str, int, float, int]):
    """Build a macro rates DataFrame from (series, observation day, rate, publication day) tuples."""
    rows = [
        (n, f"{series}_rate", day(observation_day), rate, at(publication_day))
        for n, (series, observation_day, rate, publication_day) in enumerate(
            observations
        )
    ]
    return make_dataframe(spark, rows, schemas.MACRO_RATES)


@pytest.fixture(scope="module")
def adjusted(spark) -> dict:
    rows = [
        {"symbol": name, "volume": 600, "extracted_at": at(n)} | price_fields
        for name, (close, prev_close, price, _) in STOCK_SPLIT_CASES.items()
        for n, price_fields in enumerate(
            [{"price": close}, {"price": price, "prev_close": prev_close}]
        )
    ]
    return {
        row[:2]: row[3:]
        for row in collect_sorted_rows(
            price_history.adjust_for_splits(prices(spark, rows))
        )
    }


@pytest.mark.parametrize("name", STOCK_SPLIT_CASES)
def test_stock_split_adjusts_historical_price_and_volume(adjusted, name):
    close, _, price, ratio = STOCK_SPLIT_CASES[name]
    assert adjusted[name, day(0)] == pytest.approx(
        (None, close / (ratio or 1), 600 * (ratio or 1))
    )
    assert adjusted[name, day(1)] == pytest.approx((ratio, price, 600))


def test_gaps_count_only_trading_days(spark):
    days_by_symbol = {
        "ALWAYS": (0, 1, 4, 5, 6),
        "PAUSED": (0, 5),
        "LATE": (5, 6),
        None: (2,),
    }
    rows = [
        {"symbol": symbol, "extracted_at": at(n)}
        for symbol, days in days_by_symbol.items()
        for n in days
    ]
    rows.append({"symbol": "PAUSED", "price": 0.0, "extracted_at": at(4)})
    assert collect_sorted_rows(
        price_history.find_trading_gaps(prices(spark, rows))
    ) == [
        ("PAUSED", day(1), day(4), 2, day(5)),
        ("PAUSED", day(6), day(6), 1, None),
    ]


def test_position_opens_on_first_buy_and_closes_on_next_sell(spark):
    signals = [SELL, BUY, BUY, "NEUTRAL", SELL, SELL, BUY]
    rows = [
        ("A", day(2 * n), signal, Decimal(9 + n)) for n, signal in enumerate(signals)
    ]
    signals_df = make_dataframe(
        spark, [*rows, ("B", day(20), SELL, Decimal(1))], SIGNALS_SCHEMA
    )
    assert_same_rows(
        signal_history.build_round_trip_trades(signals_df),
        [
            ("A", day(2), 10, day(8), 13, 6, 0.3),
            ("A", day(12), 15, None, None, None, None),
        ],
    )


def test_rate_revision_applies_from_publication_until_newer_observation(spark):
    rates_df = make_rates_df(
        spark,
        ("usd", 1, 300.0, 1),
        ("usd", 2, 0.0, 2),
        ("usd", 1, 301.0, 3),
        ("usd", 4, 305.0, 5),
        ("usd", 1, 302.0, 6),
        ("interest", 6, 8.0, 0),
    )
    signals_df = make_dataframe(
        spark, [("A", day(offset), BUY) for offset in (*range(7), 400)], SIGNALS_SCHEMA
    )
    joined_rows = (
        macro.join_signals_with_rates(signals_df, rates_df)
        .orderBy("trade_date")
        .collect()
    )
    assert [
        (row.usd_rate, row.usd_obs_date, row.interest_rate) for row in joined_rows
    ] == [
        (None, None, None),
        *[(300.0, day(1), None)] * 2,
        *[(301.0, day(1), None)] * 2,
        (305.0, day(4), None),
        *[(305.0, day(4), 8.0)] * 2,
    ]


def test_drops_signals_that_conflict_with_rate_regime(spark):
    rate_history = [
        (0, 300.0, 8.0),
        (30, 310.0, 9.0),
        (60, 305.0, 7.0),
        (90, 320.0, 7.0),
    ]
    usd_rates = [("usd", offset, rate, offset) for offset, rate, _ in rate_history]
    interest_rates = [
        ("interest", offset, rate, offset) for offset, _, rate in rate_history
    ]
    signals = [
        (signal, day(n), signal)
        for n, _, _ in rate_history
        for signal in (BUY, SELL, "NEUTRAL")
    ]
    rates_df = make_rates_df(spark, *usd_rates, *interest_rates)
    filtered_df = macro.filter_signals_by_rate_regime(
        make_dataframe(spark, signals, SIGNALS_SCHEMA), rates_df
    )
    assert collect_sorted_rows(
        filtered_df, "trade_date", "algorithmic_signal", "macro_regime"
    ) == [
        *[(day(0), signal, "unknown") for signal in (BUY, SELL)],
        (day(30), SELL, "tightening"),
        (day(60), BUY, "easing"),
        *[(day(90), signal, "mixed") for signal in (BUY, SELL)],
    ]


def test_drift_is_measured_in_training_set_standard_deviations(spark):
    rows = [(day(n), "train", value) for n, value in enumerate((8.0, 10.0, 12.0))]
    rows += [(day(40 + n), "test", value) for n, value in enumerate((12.0, 16.0, 20.0))]
    schema = schemas.build_schema(trade_date="date", split="string", x="double")
    assert_same_rows(
        drift_by_month(make_dataframe(spark, rows, schema), ["x"]),
        [
            ("x", date(2026, 1, 1), 3, 0.0, 1.0, 0.0),
            ("x", date(2026, 2, 1), 3, 3.0, 2.0, 2 / 3),
        ],
    )


def test_failed_lookups_are_counted_once_with_their_latest_reason(spark):
    # The invalid responses are synthetic test data.
    responses = [
        (1, "A", at(0), 200, "{}"),
        *[(2, "A", at(1), 503, "{}")] * 2,
        (3, "A", at(2), 200, '{"reqSymbolInfo": {"isin": 7}}'),
        (4, "B", at(0), 200, "{"),
        (5, "C", at(0), 200, "{}"),
    ]
    validated_df = companies.validate_lookups(
        make_dataframe(spark, responses, schemas.LOOKUPS)
    )
    assert collect_sorted_rows(companies.summarize_lookup_failures(validated_df)) == [
        ("A", 3, 2, "isin", at(2), at(0)),
        ("B", 1, 1, "malformed", at(0), None),
    ]
