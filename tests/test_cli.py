"""Test the CLI by invoking it as a scheduler would."""

import json
import shlex
from datetime import date

import pyarrow.parquet as pq
import pytest

from closebell import cli
from closebell.ml.datasets import select_z_scores
from closebell.plans.deployment import Deployment
from closebell.queries import marts_sql, streams_sql
from closebell.queries.catalog import all_queries
from tests.odd_market import price_record
from tests.support import assert_matches_sql, write_text_files, collect_sorted_rows


def run(command: str) -> None:
    cli.main(shlex.split(command))


def test_ingests_json_files_into_new_deployment(spark, tmp_path):
    page = json.dumps({"reqTradeSummery": [price_record()]})
    responses = {
        "trade_feed/20260601T150000/0.json": page,
        "trade_feed/20260602T150000/0.json": page,
        "trade_feed/20260603T150000/0.json": page,
        "sector_feed/20260602T150000/0.json": "[]",
        "sector_feed/20260603T150000/0.json": "",
        "company_feed/20260602T180000/BANK.json": '{"reqSymbolInfo": {"isin": "ZZ1"}}',
    }
    write_text_files(tmp_path / "landing", responses)
    feed_options = f"--feeds {tmp_path}/landing --json-files --since 2026-06-02"
    warehouse = Deployment(spark, str(tmp_path)).warehouse
    run(f"ingest --root {tmp_path} {feed_options} --force-refresh")
    run(f"sync --root {tmp_path}")
    assert collect_sorted_rows(warehouse.stocks.read(), "symbol", "isin") == [
        ("BANK", "ZZ1")
    ]
    assert [
        ts.day for (ts,) in collect_sorted_rows(warehouse.prices.read(), "extracted_at")
    ] == [2]

    run(f"ingest-tolerantly --root {tmp_path} {feed_options}")
    run(f"sync --root {tmp_path}")
    assert [
        ts.day for (ts,) in collect_sorted_rows(warehouse.prices.read(), "extracted_at")
    ] == [2, 3]


def test_stream_rerun_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        run(f"stream latest-quotes --root {tmp_path} --inputs {odd_tables}")
    quotes_df = Deployment(spark, str(tmp_path)).table("live/quotes").read()
    assert_matches_sql(quotes_df, streams_sql.STREAM_LATEST_QUOTES, odd_tables)


def test_query_writes_result_to_output_path(spark, odd_tables, tmp_path):
    run(f"query daily_closes {odd_tables} --output {tmp_path}/closes")
    assert_matches_sql(
        pq.read_table(tmp_path / "closes"), marts_sql.DAILY_CLOSES, odd_tables
    )


def test_every_query_is_listed_with_a_description(capsys):
    run("list-queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(len(line.split()) > 5 for line in lines)


def test_job_requires_root_option(capsys):
    with pytest.raises(SystemExit):
        run("sync")
    assert "--root" in capsys.readouterr().err


def test_rejects_mutually_exclusive_options(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"prepare --root {tmp_path} --leak-free --list-skipped")
    assert "not both" in capsys.readouterr().err
