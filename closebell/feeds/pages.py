"""Parsing and validation of raw responses from the paged price and sector feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebell.functions import json_values
from closebell.functions.sql import summarize, with_sql
from closebell.operators.validation import FieldSpec, optional_field, validate

# Filter predicates for the output of ``parse_and_validate_entries``.
VALID_RECORD = "record_no IS NOT NULL AND faults IS NULL"
REJECTED_RECORD = "record_no IS NOT NULL AND faults IS NOT NULL"


@dataclass(frozen=True)
class PagedFeed:
    """A feed whose pages hold an array of records, at the top level or under ``records_key``."""

    name: str
    records_key: str | None
    fields: tuple[FieldSpec, ...]
    repairs: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names of a parsed record."""
        return [field.column for field in self.fields]


# JSON keys match the exchange's field names exactly.
TRADE_FEED = PagedFeed(
    name="trade",
    records_key="reqTradeSummery",
    fields=(
        FieldSpec("symbol", "string"),
        optional_field("name", "string"),
        FieldSpec("price", "double", check="price > 0"),
        optional_field("open_price", "double", "open"),
        FieldSpec("high", "double", check="high >= 0"),
        FieldSpec("low", "double", check="low >= 0"),
        optional_field("prev_close", "double", "previousClose"),
        FieldSpec("volume", "bigint", "sharevolume", check="volume >= 0"),
        FieldSpec("turnover", "double", check="turnover >= 0"),
        FieldSpec("trade_count", "int", "tradevolume", check="trade_count >= 0"),
        FieldSpec("change_percentage", "double", "percentageChange"),
    ),
    repairs=(("low", "least(low, high)"),),
)

# Defaults are needed because the exchange sends nulls or omits fields on non-trading days.
SECTOR_FEED = PagedFeed(
    name="sector",
    records_key=None,
    fields=(
        FieldSpec("index_name", "string", "name"),
        optional_field("index_code", "string", "indexCode"),
        FieldSpec("index_value", "double", "indexValue", if_null="0"),
        FieldSpec(
            "sector_turnover",
            "double",
            "sectorTurnoverToday",
            if_absent="0",
            if_null="0",
        ),
        FieldSpec(
            "sector_volume",
            "bigint",
            "sectorVolumeToday",
            if_absent="0",
            if_null="NULL",
        ),
        FieldSpec("change_percentage", "double", "percentage", if_absent="0"),
    ),
)


def parse_pages(responses: DataFrame, feed: PagedFeed) -> DataFrame:
    """Add ``feed``, ``page_status`` and ``records``, which is null unless the page is 'ok'."""
    parsed_df = json_values.with_parsed_json(
        responses, "records", _page_records_sql(feed)
    )
    status_sql = """CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN records IS NULL THEN 'malformed' ELSE 'ok' END"""
    return with_sql(parsed_df, feed=f"'{feed.name}'", page_status=status_sql)


def get_page_statuses(responses: DataFrame, feed: PagedFeed) -> DataFrame:
    """Return each distinct page's status and record count, without shuffling response bodies."""
    pages = with_sql(
        parse_pages(responses, feed), records="bigint(array_size(records))"
    )
    return pages.select(
        "feed", "page_id", "run_at", "page_status", "records"
    ).distinct()


def parse_and_validate_entries(responses: DataFrame, feed: PagedFeed) -> DataFrame:
    """Deduplicate a feed's pages, parse each one once and validate its records.

    Returns one row per record, plus one with a null ``record_no`` per page without records.
    ``faults`` holds a record's invalid fields or an unreadable page's status; ``content`` keeps
    the payload of those rows only.
    """
    exploded_df = parse_pages(responses.dropDuplicates(["page_id"]), feed).selectExpr(
        "feed",
        "page_id",
        "run_at",
        "page_status",
        "IF(page_status = 'ok', NULL, body) AS unreadable_body",
        "posexplode_outer(records) AS (record_no, record)",
    )
    entries = with_sql(
        validate(exploded_df, feed.fields),
        faults="IF(record_no IS NULL, nullif(page_status, 'ok'), bad_fields)",
        content="coalesce(unreadable_body, IF(bad_fields IS NULL, NULL, to_json(record)))",
        **dict(feed.repairs),
    )
    return entries.drop("record", "bad_fields", "unreadable_body")


def get_valid_records(entries: DataFrame, feed: PagedFeed) -> DataFrame:
    """Return a feed's valid records with their typed columns."""
    return entries.filter(VALID_RECORD).selectExpr(
        "page_id", "record_no", "run_at", *feed.columns
    )


def get_records_with_validation(entries: DataFrame, feed: PagedFeed) -> DataFrame:
    """Return all of a feed's records. Invalid records get ``bad_fields`` and null values."""
    value_exprs = [
        f"IF(faults IS NULL, {name}, NULL) AS {name}" for name in feed.columns
    ]
    return entries.filter("record_no IS NOT NULL").selectExpr(
        "page_id", "record_no", "run_at", *value_exprs, "faults AS bad_fields"
    )


def profile_record_keys(responses: DataFrame, feed: PagedFeed) -> DataFrame:
    """Return the record count and the first and last run for each JSON key and type."""
    pages = parse_pages(responses.dropDuplicates(["page_id"]), feed)
    records = pages.selectExpr("feed", "run_at", "explode_outer(records) AS record")
    key_values = records.selectExpr(
        "feed",
        "run_at",
        "explode(try_cast(record AS map<string, variant>)) AS (json_key, value)",
    )
    return summarize(
        with_sql(key_values, json_type=json_values.kind("value")),
        ["feed", "json_key", "json_type"],
        records="count(*)",
        first_run_at="min(run_at)",
        last_run_at="max(run_at)",
    )


def _page_records_sql(feed: PagedFeed) -> str:
    """Return SQL for a page's records: empty if the object lacks the key, null on HTTP errors."""
    path = f".{feed.records_key}" if feed.records_key else ""
    records_sql = json_values.body_at(path, "array<variant>")
    if feed.records_key:
        envelope_sql = json_values.body_at(
            "", json_values.variant_struct_type(feed.records_key)
        )
        is_key_missing = (
            f"{json_values.body_at(path)} IS NULL AND {envelope_sql} IS NOT NULL"
        )
        records_sql = f"coalesce({records_sql}, IF({is_key_missing}, array(), NULL))"
    return f"IF(http_status = 200, {records_sql}, NULL)"
