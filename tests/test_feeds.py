"""Test feed parsing and validation. All response bodies, including corrupt ones, are synthetic."""

import json
from datetime import datetime

import pytest

from closebell import schemas
from closebell.feeds import companies, pages
from closebell.feeds.listings import validate_listings
from closebell.feeds.pages import SECTOR_FEED, TRADE_FEED
from closebell.feeds.quarantine import Quarantine
from closebell.feeds.runs import build_run_report
from tests.odd_market import price_record
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

RUN_AT = datetime(2026, 6, 1, 15)


def drop_keys(record: dict, *keys: str) -> dict:
    return {key: value for key, value in record.items() if key not in keys}


def make_pages_df(spark, *bodies, run_at=RUN_AT):
    texts = (
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    )
    return make_dataframe(
        spark, [(n, run_at, 200, text) for n, text in enumerate(texts)], schemas.PAGES
    )


def trade_page(*records) -> dict:
    return {"reqTradeSummery": list(records)}


ACCEPTED_PRICES = {
    "feed keys": (
        price_record(),
        {"open_price": 10.0, "volume": 500, "turnover": 1.25e7},
    ),
    "padded text": (price_record(symbol="\u00a0 bank\t\n"), {"symbol": "bank"}),
    "number as text": (price_record(price="\u2003 1.5e1 "), {"price": 15.0}),
    "whole double": (
        price_record(sharevolume=500.0, tradevolume="4.0"),
        {"trade_count": 4},
    ),
    "booleans": (
        price_record(price=True, sharevolume=False),
        {"price": 1.0, "volume": 0},
    ),
    "largest volume": (price_record(sharevolume=2**63 - 1), {"volume": 2**63 - 1}),
    "large volume as text": (
        price_record(sharevolume=f" {2**53 + 1}"),
        {"volume": 2**53 + 1},
    ),
    "low above high": (price_record(low=12), {"low": 11.0}),
    "column name as key": (
        drop_keys(price_record(volume=9), "sharevolume"),
        {"volume": 9},
    ),
    "null feed key wins": (price_record(open=None, open_price=3), {"open_price": None}),
    "optional keys absent": (drop_keys(price_record(), "name", "open"), {"name": None}),
    "negative change": (price_record(percentageChange=-3), {"change_percentage": -3.0}),
}
REJECTED_PRICES = {
    "zero price": (price_record(price=0), "price"),
    "not finite": (
        price_record(price="NaN", high="Infinity", low="1e999"),
        "price,high,low",
    ),
    "other spellings": (
        price_record(price="1d", high="0x1p3", low="1,500"),
        "price,high,low",
    ),
    "fractions": (
        price_record(sharevolume=5.5, tradevolume=1e-30),
        "volume,trade_count",
    ),
    "large fraction": (price_record(sharevolume="10000000000000000.5"), "volume"),
    "tiny fractions": (
        price_record(
            sharevolume="5.0000000000000000001", tradevolume="4.0000000000000000001"
        ),
        "volume,trade_count",
    ),
    "too large": (
        price_record(sharevolume=2**63, tradevolume=2**31),
        "volume,trade_count",
    ),
    "number for text": (price_record(symbol=7, name=True), "symbol,name"),
    "bad optional": (price_record(open="", previousClose=[1]), "open_price,prev_close"),
    "null hides column": (price_record(sharevolume=None, volume=3), "volume"),
    "key in other case": (drop_keys(price_record(Price=3), "price"), "price"),
    "no object": ([price_record()], "record"),
    "null element": (None, "record"),
}


@pytest.fixture(scope="module")
def price_entries(spark) -> dict[str, dict]:
    cases = ACCEPTED_PRICES | REJECTED_PRICES
    pages_df = make_pages_df(
        spark, trade_page(*(record for record, _ in cases.values()))
    )
    entries = (
        pages.parse_and_validate_entries(pages_df, TRADE_FEED)
        .orderBy("record_no")
        .collect()
    )
    return {name: entry.asDict() for name, entry in zip(cases, entries, strict=True)}


@pytest.mark.parametrize("case", ACCEPTED_PRICES)
def test_price_record_is_accepted(price_entries, case):
    expected = ACCEPTED_PRICES[case][1] | {"faults": None}
    assert {name: price_entries[case][name] for name in expected} == expected


@pytest.mark.parametrize("case", REJECTED_PRICES)
def test_price_record_is_rejected_with_content_preserved(price_entries, case):
    record, expected_errors = REJECTED_PRICES[case]
    assert price_entries[case]["faults"] == expected_errors
    assert json.loads(price_entries[case]["content"]) == record


def test_sector_records_distinguish_null_from_missing_keys(spark):
    null_fields = dict.fromkeys(
        ["indexCode", "indexValue", "sectorTurnoverToday", "sectorVolumeToday"]
    )
    records = [
        {"name": "Tea", "indexValue": -2},
        {"name": "Tea"} | null_fields,
        {"name": "Tea", "percentage": None},
    ]
    entries_df = pages.parse_and_validate_entries(
        make_pages_df(spark, records), SECTOR_FEED
    )
    assert_same_rows(
        pages.get_records_with_validation(entries_df, SECTOR_FEED).drop(
            "page_id", "run_at"
        ),
        [
            (0, "Tea", None, -2.0, 0.0, 0, 0.0, None),
            (1, "Tea", None, 0.0, 0.0, None, 0.0, None),
            (2, *[None] * 6, "index_value,change_percentage"),
        ],
    )


def test_page_must_be_single_valid_json_value_of_expected_shape(spark):
    record_counts_by_body = {
        ' {"reqTradeSummery": [1, null, {}]}\n': 3,
        '{"REQTRADESUMMERY": [1]}': 0,
        '{"reqTradeSummery": null, "reqTradeSummery": [1]}': 1,
    }
    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{} {}",
        "{}, {}",
        "{}]",
        "{},",
        "{'a': 1}",
    ]
    malformed += [
        '{"reqTradeSummery": ' + suffix for suffix in ("null}", '"[]"}', "[NaN]}", "[1")
    ]
    statuses_df = pages.get_page_statuses(
        make_pages_df(spark, *record_counts_by_body, *malformed), TRADE_FEED
    )
    actual = [
        (row.page_status, row.records)
        for row in statuses_df.orderBy("page_id").collect()
    ]
    assert actual == [("ok", n) for n in record_counts_by_body.values()] + [
        ("malformed", None)
    ] * len(malformed)


def test_key_profile_counts_top_level_keys_by_type_of_last_value(spark):
    pages_df = make_pages_df(
        spark, '[{"a": 1, "a": "1", "A": {"a": 1}, "": null}, {"a": 1e3}, ["a"]]'
    )
    profile_df = pages.profile_record_keys(pages_df.union(pages_df), SECTOR_FEED)
    assert_same_rows(
        profile_df.select("json_key", "json_type", "records"),
        [("a", "string", 1), ("a", "number", 1), ("A", "object", 1), ("", "null", 1)],
    )


def test_single_error_fails_run_and_latest_valid_run_per_date_is_loaded(spark):
    run_times = [RUN_AT.replace(hour=hour) for hour in (10, 11, 12)]
    body = json.dumps(trade_page(price_record()))
    trades_df = make_dataframe(
        spark,
        [(n, run_at, 200, body) for n, run_at in enumerate(run_times)],
        schemas.PAGES,
    )
    report_df = build_run_report(
        pages.parse_and_validate_entries(trades_df, TRADE_FEED),
        pages.parse_and_validate_entries(
            make_pages_df(spark, [{"name": "Tea"}], run_at=run_times[2]), SECTOR_FEED
        ),
    )
    assert collect_sorted_rows(report_df, "run_at", "outcome") == list(
        zip(run_times, ["replaced", "loaded", "failed"])
    )


def test_quarantine_deduplicates_invalid_pages_and_records(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    pages_df = make_pages_df(spark, trade_page(price_record(), {"symbol": " X "}), "[{")
    for batch_df in (pages_df, pages_df.union(pages_df)):
        quarantine.admit(
            pages.parse_and_validate_entries(batch_df, TRADE_FEED), TRADE_FEED
        )
    quarantine.admit(
        pages.parse_and_validate_entries(make_pages_df(spark, [7]), SECTOR_FEED),
        SECTOR_FEED,
    )
    assert_same_rows(
        quarantine.read().select("feed", "page_id", "record_no", "entity", "content"),
        [
            ("trade", 0, 1, "X", '{"symbol":" X "}'),
            ("trade", 1, None, None, "[{"),
            ("sector", 0, 0, None, "7"),
        ],
    )


def test_listings_are_normalized_or_flagged(spark):
    records = [
        {"symbol": " abc ", "name": "A", "marketCap": None, "market_cap_total": 5},
        {"symbol": "ABC", "name": "A", "sector": None, "market_cap_total": "5"},
        {"symbol": " ab ", "name": "\t", "quantityIssued": 1.5},
    ]
    listings_df = make_dataframe(
        spark,
        [(n, RUN_AT, json.dumps(r)) for n, r in enumerate(records)],
        schemas.LISTINGS,
    )
    assert_same_rows(
        validate_listings(listings_df).select(
            "symbol", "sector", "market_cap_total", "bad_fields"
        ),
        [
            ("ABC", "Unknown", None, None),
            ("ABC", None, 5.0, None),
            (None, None, None, "symbol,name,issued_quantity"),
        ],
    )


def test_lookups_are_neither_trimmed_nor_coerced(spark):
    cases = [
        ({}, (None, None, None)),
        ({"reqSymbolInfo": {"isin": " Z ", "quantityIssued": 5.0}}, (" Z ", 5, None)),
        ({"reqSymbolInfo": None}, (None, None, "reqSymbolInfo")),
        ({"reqSymbolInfo": {"quantityIssued": "5"}}, (None, None, "issued_quantity")),
        ({"reqSymbolBetaInfo": {"triASIBetaValue": True}}, (None, None, "beta_value")),
        ({"reqSymbolInfo": {"isin": "Z" * 21}}, (None, None, "isin")),
        ([], (None, None, "malformed")),
    ]
    rows = [
        (n, "ABC", RUN_AT, 200, json.dumps(body)) for n, (body, _) in enumerate(cases)
    ]
    validated_df = companies.validate_lookups(
        make_dataframe(spark, rows, schemas.LOOKUPS)
    )
    assert_same_rows(
        validated_df.select("request_id", "isin", "issued_quantity", "faults"),
        [(n, *expected) for n, (_, expected) in enumerate(cases)],
    )


def test_oversized_extra_fields_do_not_drop_records(spark):
    valid_fields = [
        f'"{"k" * 60_000}": 1',
        f'"{"\\n\U0001f600" * 40_000}" : "{"v" * 60_000}"',
        f'"deep": {"[" * 1_100}{"]" * 1_100}',
        f'"deep": {'{"a":' * 20_000}"]"{"}" * 20_000}',
        f'"digits": {"7" * 1_200}',
    ]
    malformed_fields = [
        f'"{"k" * 60_000}\\x": 1',
        f'"deep": {"[" * 1_100}{"]" * 1_099}',
        "'a': 1",
    ]
    malformed_fields += ['"a": NaN', f'"deep": {"[" * 1_100}']
    body = json.dumps(trade_page(price_record()))
    pages_df = make_pages_df(
        spark,
        *(
            body.replace("[{", f"[{{{field}, ")
            for field in valid_fields + malformed_fields
        ),
    )
    entries = (
        pages.parse_and_validate_entries(pages_df, TRADE_FEED)
        .orderBy("page_id")
        .collect()
    )
    assert [entry.faults for entry in entries] == [None] * len(valid_fields) + [
        "malformed"
    ] * len(malformed_fields)
    key_profile = collect_sorted_rows(
        pages.profile_record_keys(pages_df, TRADE_FEED), "json_key", "json_type"
    )
    assert {("deep", "array"), ("deep", "object"), ("digits", "number")} < set(
        key_profile
    )
