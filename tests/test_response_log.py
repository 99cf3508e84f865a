"""Tests for landing responses as JSON Lines and reading them back. All responses are synthetic."""

import json
from datetime import date, datetime

import pytest

from closebell import schemas
from closebell.sources.response_log import ResponseLog
from tests.odd_market import price_record
from tests.support import (
    assert_same_rows,
    make_dataframe,
    write_text_files,
    collect_sorted_rows,
)

PAGE = json.dumps({"reqTradeSummery": [price_record()]})


def at(day: int) -> datetime:
    return datetime(2026, 3, day, 2, 30, 0, 123456)


@pytest.fixture
def landed(spark, tmp_path) -> ResponseLog:
    return ResponseLog(spark, str(tmp_path / "landing"))


def test_received_responses_round_trip_unchanged(spark, landed):
    bodies = [None, "", ' {"a":\r\n"ä\\u00e4 \0"} ', "[{"]
    responses = [
        (2**62 + n, " Ä/b ", at(8), 200 + n, body) for n, body in enumerate(bodies)
    ]
    landed.land(
        "company_feed",
        make_dataframe(spark, [*responses, (1, "A", at(8))], schemas.LOOKUPS),
    )
    assert_same_rows(landed.read("company_feed"), responses)


def test_truncated_line_fails_only_reads_that_include_its_partition(spark, tmp_path):
    line = '{"page_id": 1, "run_at": "2026-03-02T15:00:00", "http_status": 200, "body": "[]"}'
    lines_by_day = {"2026-03-01": line[:30], "2026-03-02": line}
    write_text_files(
        tmp_path,
        {f"sector_feed/day={day}/0.json": text for day, text in lines_by_day.items()},
    )
    recent_df = ResponseLog(spark, str(tmp_path), since=date(2026, 3, 2)).read(
        "sector_feed"
    )
    assert collect_sorted_rows(recent_df) == [(1, datetime(2026, 3, 2, 15), 200, "[]")]
    with pytest.raises(Exception, match="day=2026-03-01|MALFORMED_RECORD"):
        ResponseLog(spark, str(tmp_path)).read("sector_feed").collect()


def test_missing_run_metadata_raises(landed):
    with pytest.raises(FileNotFoundError):
        landed.asked_pages()
