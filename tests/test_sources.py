"""Tests for JSON landing files and JDBC sources. All URLs and passwords are fake."""

import json
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from closebell import schemas
from closebell.feeds.pages import TRADE_FEED, parse_and_validate_entries
from closebell.feeds.runs import build_run_report
from closebell.sources.database import URL_SETTING, URL_VARIABLE, Database
from closebell.sources.landing import LandingFolder
from tests.support import (
    assert_same_rows,
    make_dataframe,
    write_text_files,
    collect_sorted_rows,
)

QUOTES_SCHEMA = schemas.build_schema(
    symbol="string", trade_date="date", price="decimal(12,2)"
)


def test_reads_landing_files_as_feed_rows(spark, tmp_path):
    write_text_files(
        tmp_path,
        {
            "trade_feed/20260308T023000/10.json": '{"a":\n"ä"}',
            "trade_feed/20260308T023000/9.json": "[{",
            "trade_feed/20260308T023000/8.json": "",
            "trade_feed/20260309T150000/0.json": "{}",
            "trade_feed/20260309T150000/1.json.partial": "{",
            "company_feed/20260306T180000/Ä+B C%.N1.json": "{}",
        },
    )
    landing = LandingFolder(spark, str(tmp_path))
    run_at = datetime(2026, 3, 8, 2, 30)
    pages_df = landing.read("trade_feed")
    lookups_df = landing.read("company_feed")
    assert pages_df.schema.simpleString() == schemas.PAGES.simpleString()
    assert lookups_df.schema.simpleString() == schemas.LOOKUPS.simpleString()
    assert [
        (page.run_at, page.body) for page in pages_df.orderBy("page_id").collect()
    ] == [
        (run_at, None),
        (run_at, ""),
        (run_at, "[{"),
        (run_at, '{"a":\n"ä"}'),
        (datetime(2026, 3, 9, 15), "{}"),
    ]
    assert collect_sorted_rows(lookups_df, "symbol", "fetched_at") == [
        ("Ä+B C%.N1", datetime(2026, 3, 6, 18))
    ]


def test_missing_or_failed_page_fails_its_run(spark, tmp_path):
    runs_by_outcome = {
        "loaded": [["0", "1"], ["0", "1@503", "1"], ["0@200"]],
        "failed": [["0", "2"], ["1"], ["0", "1@503"]],
    }
    cases = [
        (outcome, names) for outcome, runs in runs_by_outcome.items() for names in runs
    ]
    for day, (_, names) in enumerate(cases, 11):
        write_text_files(
            tmp_path,
            {f"trade_feed/202603{day}T150000/{name}.json": "{}" for name in names},
        )
    trades_df = parse_and_validate_entries(
        LandingFolder(spark, str(tmp_path)).read("trade_feed"), TRADE_FEED
    )
    report = build_run_report(trades_df, trades_df.limit(0)).orderBy("run_at").collect()
    assert [run.outcome for run in report] == [outcome for outcome, _ in cases]


def test_skips_directories_before_start_date(spark, tmp_path):
    skipped_days = ("20251231", "20260228", "20260318")
    expected_days = ("20260319", "20260320", "20270101")
    write_text_files(
        tmp_path,
        {f"sector_feed/{day}T150000/misnamed.json": "[]" for day in skipped_days},
    )
    write_text_files(
        tmp_path, {f"sector_feed/{day}T150000/0.json": "[]" for day in expected_days}
    )
    pages_df = LandingFolder(spark, str(tmp_path), since=date(2026, 3, 19)).read(
        "sector_feed"
    )
    assert (
        tuple(
            f"{run_at:%Y%m%d}" for (run_at,) in collect_sorted_rows(pages_df, "run_at")
        )
        == expected_days
    )
    assert (
        LandingFolder(spark, str(tmp_path), date(2030, 1, 1))
        .read("sector_feed")
        .isEmpty()
    )


@pytest.mark.parametrize("name", ["yesterday/0.json", "20260309T150000/first.json"])
def test_read_fails_on_misnamed_file(spark, tmp_path, name):
    write_text_files(tmp_path, {f"sector_feed/{name}": "[]"})
    with pytest.raises(PySparkException):
        LandingFolder(spark, str(tmp_path)).read("sector_feed").collect()


@pytest.mark.parametrize(
    "url",
    [
        "postgres://ann:p%40ss@db.example:5433/market",
        "postgresql+psycopg2://ann:p%40ss@db.example:5433/market",
        "jdbc:postgresql://db.example:5433/market?user=ann&password=p%40ss",
    ],
)
def test_moves_url_credentials_to_properties_hidden_from_repr(url):
    database = Database.from_url(url)
    assert database.url == "jdbc:postgresql://db.example:5433/market"
    assert (database.properties["user"], database.properties["password"]) == (
        "ann",
        "p@ss",
    )
    assert "p@ss" not in repr(database)


@pytest.mark.parametrize("character", "/?#")
def test_rejects_unescaped_password_without_leaking_it(character):
    with pytest.raises(ValueError) as exc_info:
        Database.from_url(f"postgresql://ann:hidden{character}word@db.example/market")
    assert "hidden" not in str(exc_info.value)


def test_database_url_in_spark_conf_overrides_environment(spark, settings, monkeypatch):
    monkeypatch.delenv(URL_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=URL_SETTING):
        Database.configured(spark)
    monkeypatch.setenv(URL_VARIABLE, "postgresql://one.example/market")
    assert "one.example" in Database.configured(spark).url
    settings(URL_SETTING, "postgresql://two.example/market")
    assert "two.example" in Database.configured(spark).url


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark, f"test_{uuid.uuid4().hex}")


def test_replaced_table_round_trips_with_predicate_pushdown(spark, database):
    recent_rows = [(f" Ä{n} ", date(2026, 3, 8 + n), Decimal("1.10")) for n in range(9)]
    recent_rows += [(None, date(2026, 3, 8), None), recent_rows[0]]
    database.replace_table(
        make_dataframe(spark, [("OLD", date(2027, 1, 1))], QUOTES_SCHEMA), "quotes"
    )
    database.replace_table(
        make_dataframe(spark, [*recent_rows, ("A", date(2026, 3, 7))], QUOTES_SCHEMA),
        "quotes",
    )
    result_df = database.read_after(spark, "quotes", "trade_date", date(2026, 3, 7))
    assert_same_rows(result_df, recent_rows)
    assert result_df.rdd.getNumPartitions() == database.connections
    assert (
        "*GreaterThan(trade_date,2026-03-07)"
        in result_df._jdf.queryExecution().simpleString()
    )


def test_retries_load_that_wrote_duplicate_rows(spark, database, monkeypatch):
    df = make_dataframe(spark, [("A", date(2026, 1, 1))], QUOTES_SCHEMA)
    original_write = DataFrameWriter.jdbc
    modes = []

    def duplicate_first_write(writer, url, table, mode, properties):
        for write_mode in [mode] if modes else [mode, "append"]:
            original_write(writer, url, table, write_mode, properties)
        modes.append(mode)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.replace_table(df, "quotes")
    assert modes.count("overwrite") == 2
    assert_same_rows(database.read(spark, "quotes"), df)


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        database.read(spark, "quotes; DROP TABLE quotes")


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


def test_timestamps_are_independent_of_jvm_timezone(spark, database, jvm_in_new_york):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    timestamps = [
        None,
        dst_gap_timestamp,
        datetime(2026, 6, 1, 1),
        datetime(2026, 6, 1, 23),
    ]
    timestamps += [datetime(2026, 11, 1, hour, 30) for hour in (1, 5, 6)]
    rows = list(enumerate(timestamps))
    df = make_dataframe(
        spark, rows, schemas.build_schema(fact_id="long", extracted_at="timestamp_ntz")
    )
    database.replace_table(df, "facts")
    assert_same_rows(database.read(spark, "facts"), rows)
    assert_same_rows(
        database.read(spark, "facts", "fact_id", extracted_at=timestamps[3]), rows[3:]
    )
    database.append(df.limit(0), "facts", extracted_at=[date(2026, 6, 1)])
    assert_same_rows(database.read(spark, "facts"), rows[:2] + rows[4:])
    database.delete_through(spark, "facts", "extracted_at", timestamps[5])
    assert_same_rows(database.read(spark, "facts"), [rows[0], rows[6]])
