"""Small synthetic market dataset covering the edge cases that the input schemas allow."""

import json
import math
from datetime import date, datetime, time, timedelta
from itertools import count
from random import Random

SECTORS = {
    "BANK": "Banks",
    "LOAN": "Banks",
    "ÄBC": "Banks",
    "HOT": "Tea",
    "FLAT": "Tea",
    "CASE": "banks",
    "VAGUE": "Unknown",
    "BLANK": None,
}
SYMBOLS = [*SECTORS, "UNLISTED", "bank", None]
MARKET_CAPS = [50e9, 50e9 + 1, math.nan, 10e9, 0.0, 2.5e9, math.inf, None]
EDGE_CASE_DOUBLES = [
    None,
    0.0,
    -0.0,
    -3.5,
    0.004,
    1.005,
    1e12,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_COUNTS = [None, 0, -7]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "1,500",
    "NaN",
    "1d",
    -1,
    5.5,
    [],
    {"a": 1},
    10**25,
    " 7\u00a0",
    True,
]

FIRST_DAY = date(2025, 12, 1)
LAST_DAY = date(2026, 5, 15)
WATERMARK = datetime(2026, 5, 15, 16)
# Falls in the daylight saving gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table."""
    random = Random(7)
    prices, buffered_prices = _generate_facts(random, "fact_id", _generate_daily_prices)
    indices, buffered_indices = _generate_facts(
        random, "sector_id", _generate_daily_indices
    )
    return {
        "dim_stocks": _generate_stocks(),
        "buffer_stocks": _generate_buffered_stocks(),
        "fact_stock_prices": prices,
        "buffer_stock_prices": buffered_prices,
        "fact_sector_indices": indices,
        "buffer_sector_indices": buffered_indices,
        **_generate_paged_feeds(random),
        "company_feed": _with_duplicates(random, _generate_lookups(random)),
        "listing_feed": _with_duplicates(random, _generate_listings(random)),
        "macro_rates": _generate_rates(random),
    }


def price_record(**overrides) -> dict:
    """Build a valid price feed record, then apply any field overrides."""
    record = {
        "symbol": "BANK",
        "name": "Bank plc",
        "price": 10.5,
        "open": 10,
        "high": 11,
        "low": 9.75,
        "previousClose": 10.25,
        "sharevolume": 500,
        "turnover": 1.25e7,
        "tradevolume": 4,
        "percentageChange": 2.5,
    }
    return record | overrides


def _days(start: date, end: date) -> list[date]:
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


def _maybe_edge_case(
    random: Random, value, edge_cases: list, probability: float = 0.04
):
    return random.choice(edge_cases) if random.random() < probability else value


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return [
        *rows,
        *random.choices(rows, k=len(rows) // 4),
        *[rows[0]] * (len(rows) // 2),
    ]


def _generate_stocks() -> list[dict]:
    return [
        {
            "symbol": symbol,
            "name": f'{symbol}, "Söhne" & Co' * (30 if symbol == "CASE" else 1),
            "sector": sector,
            "isin": None if market_cap is None else f"ZZ{symbol}",
            "beta_value": (
                market_cap if market_cap is None or math.isnan(market_cap) else 1.1
            ),
            "market_cap_total": market_cap,
            "issued_quantity": 1000,
            "last_updated": DST_GAP_TIMESTAMP,
        }
        for (symbol, sector), market_cap in zip(SECTORS.items(), MARKET_CAPS)
    ]


def _generate_buffered_stocks() -> list[dict]:
    renamed, nulled, *unchanged, _delisted, reclassified = _generate_stocks()
    return [
        renamed | {"name": "Renamed", "market_cap_total": 1e9},
        {"symbol": nulled["symbol"], "name": nulled["name"]},
        *unchanged,
        reclassified | {"sector": "Tea"},
        {"symbol": "UNLISTED", "name": "Listed at last", "sector": "Banks"},
        {"symbol": "A-SYMBOL-THAT-IS-TOO-LONG", "name": "Long"},
    ]


def _generate_daily_prices(random: Random, day: date) -> list[dict]:
    rows, drift = [], random.gauss(0, 2)
    for symbol in SYMBOLS:
        is_suspended = symbol == "LOAN" and date(2026, 1, 20) < day < LAST_DAY
        for _ in range(
            0
            if is_suspended
            else 6 if symbol == "HOT" else _maybe_edge_case(random, 1, [0, 2])
        ):
            price = 33.33 if symbol == "FLAT" else round(random.uniform(40, 60), 3)
            measures = {
                "open_price": price - 1,
                "high": price + random.choice([0, 2]),
                "low": price - random.choice([0, 1, -3]),
                "prev_close": price * random.choice([1, 2]),
                "turnover": random.uniform(1e5, 1e7),
                "change_percentage": (
                    0.0 if symbol == "FLAT" else drift + random.gauss(0, 1)
                ),
            }
            time_offset = timedelta(minutes=random.choice([0, 0, 5, 14, 15, 50]))
            rows.append(
                {
                    **{
                        name: _maybe_edge_case(
                            random, measures[name], EDGE_CASE_DOUBLES
                        )
                        for name in measures
                    },
                    "symbol": symbol,
                    "price": _maybe_edge_case(random, price, EDGE_CASE_DOUBLES[1:]),
                    "volume": _maybe_edge_case(
                        random, random.randrange(9000), [*EDGE_CASE_COUNTS, 2**63 - 1]
                    ),
                    "trade_count": _maybe_edge_case(
                        random, random.randrange(90), EDGE_CASE_COUNTS
                    ),
                    "extracted_at": datetime.combine(day, time(15)) + time_offset,
                }
            )
    return rows


def _generate_daily_indices(random: Random, day: date) -> list[dict]:
    return [
        {
            "index_name": name,
            "index_code": _maybe_edge_case(random, name.upper(), [None, "X" * 21]),
            "index_value": _maybe_edge_case(
                random, random.uniform(900, 1100), EDGE_CASE_DOUBLES
            ),
            "sector_turnover": _maybe_edge_case(
                random, random.uniform(1e7, 1e8), EDGE_CASE_DOUBLES, 0.1
            ),
            "sector_volume": _maybe_edge_case(random, 5000, EDGE_CASE_COUNTS),
            "change_percentage": _maybe_edge_case(
                random, round(random.gauss(0, 1), 2), EDGE_CASE_DOUBLES, 0.1
            ),
            "extracted_at": datetime.combine(day, time(15, random.choice([0, 9, 10]))),
        }
        for name in ("Banks", "Tea", "Without stocks")
        for _ in range(_maybe_edge_case(random, 1, [0, 2, 3], 0.2))
    ]


def _generate_facts(
    random: Random, id_column: str, generate_daily_rows
) -> tuple[list[dict], list[dict]]:
    """Generate a fact table and its buffer of new, duplicate, updated, re-dated and late rows."""
    ids = count(1)

    def generate_rows(*days: date, **overrides) -> list[dict]:
        return [
            row | overrides | {id_column: next(ids)}
            for day in days
            for row in generate_daily_rows(random, day)
        ]

    history = generate_rows(*_days(FIRST_DAY, LAST_DAY)) + generate_rows(
        FIRST_DAY, extracted_at=DST_GAP_TIMESTAMP
    )
    latest = generate_rows(LAST_DAY, LAST_DAY, extracted_at=WATERMARK)
    buffered = [
        history[-20],
        latest[0],
        latest[1] | {"change_percentage": 9.0},
        latest[2]
        | {
            id_column: history[-60][id_column],
            "extracted_at": WATERMARK + timedelta(days=4),
        },
        *generate_rows(
            date(2026, 4, 20), LAST_DAY, *_days(date(2026, 5, 18), date(2026, 5, 27))
        ),
        *generate_rows(LAST_DAY, extracted_at=datetime(2026, 5, 19, 23, 58)),
        *generate_rows(LAST_DAY, extracted_at=datetime(2026, 5, 20, 0, 3)),
    ]
    return history + latest, buffered


def _generate_paged_feeds(random: Random) -> dict[str, list[dict]]:
    """Generate valid runs (two on one date), an empty run, and runs with bad records or pages."""
    trades, sectors = [], []

    def append_page(
        feed: list, run_at: datetime, body, http_status: int | None = 200
    ) -> None:
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        page = {
            "page_id": len(feed),
            "run_at": run_at,
            "http_status": http_status,
            "body": text,
        }
        feed.append(page)

    def generate_quotes(**overrides) -> list[dict]:
        names = ["First", " Second\t", None]
        return [
            price_record(
                symbol=symbol, name=random.choice(names), price=random.uniform(40, 60)
            )
            | overrides
            for symbol in ("BANK", " HOT\n", "HOT", "fresh")
        ]

    index_record = {
        "name": "Tea",
        "indexValue": "1e3",
        "sectorVolumeToday": 7.0,
        "percentage": -0.5,
    }
    for day, hour in ((26, 15), (28, 15), (28, 17), (29, 15)):
        run_at = datetime(2026, 5, day, hour)
        append_page(
            trades,
            run_at,
            {"reqTradeSummery": generate_quotes(low=12, spare={"nested": [1]})},
        )
        append_page(
            trades,
            run_at,
            {"reqTradeSummery": generate_quotes(sharevolume="500.0", open=None)},
        )
        append_page(
            sectors, run_at, [index_record, {"index_name": "Banks", "indexValue": None}]
        )
    append_page(trades, datetime(2026, 5, 27, 15), {})

    bad_records_run_at = datetime(2026, 5, 29, 18)
    records = [
        price_record(**{key: value})
        for key in price_record()
        for value in EDGE_CASE_JSON_VALUES
    ]
    append_page(
        trades,
        bad_records_run_at,
        {"reqTradeSummery": [*records, *EDGE_CASE_JSON_VALUES]},
    )
    append_page(
        sectors,
        bad_records_run_at,
        [
            *(
                index_record | {key: value}
                for key in index_record
                for value in EDGE_CASE_JSON_VALUES
            ),
            *EDGE_CASE_JSON_VALUES,
        ],
    )

    bad_pages_run_at = datetime(2026, 6, 1, 15)
    append_page(trades, bad_pages_run_at, {"reqTradeSummery": generate_quotes()})
    for feed in (trades, sectors):
        for body in (
            None,
            "",
            "[{",
            "7",
            '{"reqTradeSummery": null}',
            "[] []",
            "<html>",
        ):
            append_page(feed, bad_pages_run_at, body)
        append_page(feed, datetime(2026, 6, 1, 19), [], http_status=503)
        append_page(feed, DST_GAP_TIMESTAMP, None, http_status=None)
    return {
        "trade_feed": _with_duplicates(random, trades),
        "sector_feed": _with_duplicates(random, sectors),
    }


def _generate_lookups(random: Random) -> list[dict]:
    rows = []
    for day in (
        date(2026, 1, 9),
        date(2026, 3, 6),
        date(2026, 5, 28),
        date(2026, 5, 29),
    ):
        for symbol in (*SECTORS, "fresh", *["HOT"] * 8):
            info = {
                "isin": _maybe_edge_case(
                    random, "ZZ1", [None, "ZZ2", "Z" * 21, 5], 0.2
                ),
                "marketCap": _maybe_edge_case(
                    random, random.uniform(1e9, 6e10), EDGE_CASE_JSON_VALUES, 0.2
                ),
                "quantityIssued": _maybe_edge_case(
                    random, 5.0, EDGE_CASE_JSON_VALUES, 0.2
                ),
            }
            beta = _maybe_edge_case(
                random, {"triASIBetaValue": 1.5}, [None, {}, [], 1], 0.2
            )
            body = json.dumps({"reqSymbolInfo": info, "reqSymbolBetaInfo": beta})
            rows.append(
                {
                    "request_id": len(rows),
                    "symbol": symbol,
                    "fetched_at": datetime.combine(day, time(18, random.randrange(4))),
                    "http_status": _maybe_edge_case(random, 200, [None, 404], 0.1),
                    "body": _maybe_edge_case(
                        random, body, [None, "{}", "[]", body[:-1]], 0.1
                    ),
                }
            )
    return rows


def _generate_listings(random: Random) -> list[dict]:
    rows = []
    for symbol in ("vague", " CASE ", "BLANK", "BANK", "new", "NO", "X" * 21, 1234) * 5:
        record = {
            "symbol": symbol,
            "name": _maybe_edge_case(random, "Listed plc", [" ", None], 0.1),
            "marketCap": _maybe_edge_case(random, 1e9, EDGE_CASE_JSON_VALUES, 0.2),
            "issued_quantity": _maybe_edge_case(random, 5, EDGE_CASE_JSON_VALUES, 0.2),
            **random.choice(
                [{}, {"sector": None}, {"sector": "Tea "}, {"sector": "Banks"}]
            ),
        }
        body = _maybe_edge_case(random, json.dumps(record), [None, "{", "[]"], 0.1)
        received_at = datetime(2026, 1, random.randint(1, 3))
        rows.append({"record_id": len(rows), "received_at": received_at, "body": body})
    return rows


def _generate_rates(random: Random) -> list[dict]:
    rows = []
    for series in ("usd_rate", "interest_rate", "inflation", "USD_RATE"):
        for day in random.choices(_days(date(2025, 12, 10), date(2026, 5, 1)), k=50):
            delay = timedelta(days=random.choice([-2, 0, 0, 1, 12]), hours=17)
            rows.append(
                {
                    "obs_id": len(rows),
                    "series": series,
                    "obs_date": day,
                    "rate": _maybe_edge_case(
                        random, random.choice([8.0, 9.0, 9.5]), EDGE_CASE_DOUBLES, 0.2
                    ),
                    "published_at": datetime.combine(day, time()) + delay,
                }
            )
    return rows
