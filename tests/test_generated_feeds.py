"""Fuzz tests comparing feed validation with a pure Python reference implementation.

All response bodies are synthetic, and some are deliberately corrupted.
"""

import json
import math
import re
from datetime import datetime
from decimal import Decimal
from random import Random

from closebell import schemas
from closebell.feeds import pages
from closebell.feeds.pages import TRADE_FEED
from tests.odd_market import price_record
from tests.support import assert_same_rows, make_dataframe

NUMERIC_LITERALS = """0 -0 -0.0 1 -1 5.0 5.5 1.25E7 1e+3 12e-1 0.1e1 1e-320 1e308 1e999 1e18 1e19
    2147483647 2147483648 9007199254740993
    9223372036854775807 9223372036854775808 9223372036854775807.0
    0.1234567890123456789012345678901234567890123 123456789012345678901234567890""".split()
STRING_VALUES = [
    "",
    " ",
    "+7",
    ".5",
    "5.",
    "1_0",
    "1e",
    "٣",
    "true",
    "-Infinity",
    "7f",
    "a\x00b",
    "😀 Ü",
]
WHITESPACE = "\t\n\r \x85\xa0\u2003\u2028\u3000"
JSON_LITERALS = [
    *NUMERIC_LITERALS,
    *(json.dumps(text) for text in NUMERIC_LITERALS + STRING_VALUES),
    *(
        json.dumps(WHITESPACE + text + WHITESPACE, ensure_ascii=False)
        for text in NUMERIC_LITERALS + STRING_VALUES
    ),
    *("null", "true", "false", "[]", "[1]", "{}", '{"price": 1}'),
]


def generate_record(rng: Random) -> str:
    """Mutate a valid JSON record by dropping, overriding or adding fields, using any key alias."""
    members = [f'"{key}": {json.dumps(value)}' for key, value in price_record().items()]
    keys = [key for field in TRADE_FEED.fields for key in field.keys]
    extra_keys = rng.sample(keys, 2) + [
        f"spare{n}" for n in range(rng.choice([0, 0, 40]))
    ]
    members = rng.sample(members, len(members) - rng.choice([0, 0, 1]))
    members += [f'"{key}": {rng.choice(JSON_LITERALS)}' for key in extra_keys]
    return f"{{{', '.join(members)}}}"


def try_cast(value, data_type: str):
    """Cast the value to the given column type, returning None if the cast fails."""
    if data_type == "string":
        return value.strip(WHITESPACE) if isinstance(value, str) else None
    if isinstance(value, str):
        numeric_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(WHITESPACE), re.A
        )
        value = numeric_match and Decimal(numeric_match[0])
    if not isinstance(value, int | Decimal) or not math.isfinite(value):
        return None
    if data_type == "double":
        return float(value)
    return (
        int(value)
        if value == int(value) < 2 ** (31 if data_type == "int" else 63)
        else None
    )


def expected_entry(record_json: str) -> tuple:
    record = json.loads(record_json, parse_float=Decimal)
    values = {}
    invalid_columns = []
    for field in TRADE_FEED.fields:
        raw_value = next((record[key] for key in field.keys if key in record), None)
        value = values[field.column] = try_cast(raw_value, field.data_type)
        if value is None:
            is_valid = raw_value is None and field.column in (
                "name",
                "open_price",
                "prev_close",
            )
        elif field.column in ("high", "low", "volume", "turnover", "trade_count"):
            is_valid = value >= 0
        else:
            is_valid = field.column != "price" or value > 0
        invalid_columns += [] if is_valid else [field.column]
    if invalid_columns:
        return *[None] * len(values), ",".join(invalid_columns)
    return *(values | {"low": min(values["low"], values["high"])}).values(), None


def expected_count(body: str) -> int | None:
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    records = (
        document.get("reqTradeSummery", []) if isinstance(document, dict) else None
    )
    return len(records) if isinstance(records, list) else None


def make_pages_df(spark, bodies: list[str]):
    rows = [
        (page_id, datetime(2026, 6, 1), 200, body)
        for page_id, body in enumerate(bodies)
    ]
    return make_dataframe(spark, rows, schemas.PAGES)


def test_validation_of_fuzzed_records_matches_reference(spark):
    rng = Random(11)
    records = [generate_record(rng) for _ in range(6_000)]
    responses_df = make_pages_df(
        spark, [f'{{"reqTradeSummery": [{record}]}}' for record in records]
    )
    validated_df = pages.get_records_with_validation(
        pages.parse_and_validate_entries(responses_df, TRADE_FEED), TRADE_FEED
    )
    expected = [
        (page_id, *expected_entry(record)) for page_id, record in enumerate(records)
    ]
    assert 0.2 < sum(row[-1] is None for row in expected) / len(expected) < 0.8
    assert_same_rows(validated_df.drop("record_no", "run_at"), expected)


def test_record_counts_of_truncated_or_mutated_pages_match_reference(spark):
    valid_body = '{"reqTradeSummery": [{"a": "x\\u00e4", "b": [1.5e3, -0, true]}, null], "n": {}}'
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)]
    for position in range(len(valid_body) + 1):
        for character in ["", *"{}[],:\"\\0.e-+ /#'\t\x00\ufeff"]:
            bodies += [
                valid_body[:position] + character + valid_body[end:]
                for end in (position, position + 1)
            ]
    statuses_df = pages.get_page_statuses(make_pages_df(spark, bodies), TRADE_FEED)
    assert_same_rows(
        statuses_df.select("page_id", "records"), enumerate(map(expected_count, bodies))
    )
