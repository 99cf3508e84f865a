"""Reporting on load runs. A run consists of all pages from both feeds that share a ``run_at``."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from closebell.feeds.pages import REJECTED_RECORD, VALID_RECORD
from closebell.functions.sql import is_in_literals, summarize, time_literal, with_sql


def build_run_report(
    trade_entries: DataFrame,
    sector_entries: DataFrame,
    expected_pages: DataFrame | None = None,
) -> DataFrame:
    """Return each run's page and record counts and its all-or-nothing outcome.

    A single invalid page or record marks a run as 'failed'. Of a date's remaining runs, the
    latest is 'loaded' and the earlier ones are 'replaced'.

    If ``expected_pages`` gives ``asked_pages`` per ``run_at``, the report adds ``missing_pages``.
    A run then also fails if pages are missing, or if it has no expected count to verify against.
    """
    columns = ["feed", "run_at", "page_status", "record_no", "faults"]
    entries = trade_entries.select(*columns).unionByName(
        sector_entries.select(*columns)
    )
    runs = summarize(
        entries,
        ["run_at"],
        pages="count_if(coalesce(record_no, 0) = 0)",
        bad_pages="count_if(page_status != 'ok')",
        valid_prices=f"count_if(feed = 'trade' AND {VALID_RECORD})",
        bad_prices=f"count_if(feed = 'trade' AND {REJECTED_RECORD})",
        valid_sectors=f"count_if(feed = 'sector' AND {VALID_RECORD})",
        bad_sectors=f"count_if(feed = 'sector' AND {REJECTED_RECORD})",
    )
    is_failed = "bad_pages + bad_prices + bad_sectors > 0"
    if expected_pages is not None:
        runs = with_sql(
            runs.join(expected_pages, "run_at", "full").fillna(0, runs.columns),
            pages="greatest(asked_pages, pages)",
            missing_pages="asked_pages - least(asked_pages, pages)",
        ).drop("asked_pages")
        is_failed += " OR missing_pages IS DISTINCT FROM 0"
    last_success_sql = (
        f"max(IF({is_failed}, NULL, run_at)) OVER (PARTITION BY date(run_at))"
    )
    outcome_sql = f"""CASE WHEN {is_failed} THEN 'failed'
        WHEN run_at = {last_success_sql} THEN 'loaded' ELSE 'replaced' END"""
    return with_sql(runs, outcome=outcome_sql)


def get_latest_run_by_day(df: DataFrame) -> dict[date, datetime]:
    """Return the latest ``run_at`` for each date. Only one row per date is collected."""
    runs = summarize(with_sql(df, day="date(run_at)"), ["day"], run_at="max(run_at)")
    return dict(runs.collect())


def filter_by_runs(
    df: DataFrame, runs: Iterable[datetime], column: str = "run_at"
) -> DataFrame:
    """Return the rows that belong to the given runs."""
    return df.filter(is_in_literals(column, map(time_literal, runs)))
