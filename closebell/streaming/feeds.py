"""Streaming jobs over the raw feed responses in the landing zone."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebell.feeds import pages
from closebell.feeds.companies import (
    validate_lookups,
    get_latest_lookups,
    get_valid_lookups,
)
from closebell.feeds.quarantine import Quarantine
from closebell.feeds.runs import get_latest_run_by_day, filter_by_runs
from closebell.functions.sql import summarize, with_sql
from closebell.session import run_concurrently
from closebell.sources.tables import Table
from closebell.sources.workspace import materialize
from closebell.streaming.runner import StreamConfig, is_batch_committed


def ingest_prices(
    trade_pages: DataFrame, prices: Table, quarantine: Quarantine, config: StreamConfig
) -> StreamingQuery:
    """Ingest each date's latest parseable run into ``prices``, partitioned by ``extracted_at`` date.

    The latest run is tracked in the table metadata, since a run without valid records leaves no
    row to identify it. A redelivered page replaces its existing rows.
    """

    def to_price_rows(entries: DataFrame) -> DataFrame:
        records = pages.get_valid_records(entries, pages.TRADE_FEED)
        return with_sql(records, extracted_at="run_at").drop("name", "run_at")

    def write_prices(entries: DataFrame) -> None:
        recorded_runs = prices.notes().get("latest_runs", {})
        latest_runs: dict[date, datetime] = {
            day: run_at
            for day, run_at in get_latest_run_by_day(
                entries.filter("page_status = 'ok'")
            ).items()
            if run_at
            >= datetime.fromisoformat(recorded_runs.get(str(day), str(run_at)))
        }
        if latest_runs:
            rows = to_price_rows(filter_by_runs(entries, latest_runs.values()))
            same_run = filter_by_runs(
                prices.read_days(latest_runs.keys()),
                latest_runs.values(),
                "extracted_at",
            )
            retained = same_run.join(
                rows.select("page_id").distinct(), "page_id", "left_anti"
            )
            recorded_runs.update(
                {str(day): str(run_at) for day, run_at in latest_runs.items()}
            )
            prices.replace_days(
                latest_runs.keys(),
                retained.unionByName(rows),
                latest_runs=recorded_runs,
            )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        entries = materialize(
            pages.parse_and_validate_entries(batch_df, pages.TRADE_FEED)
        )
        run_concurrently(
            prices.spark,
            lambda: quarantine.admit(entries, pages.TRADE_FEED),
            lambda: write_prices(entries),
        )

    prices.create(
        to_price_rows(
            pages.parse_and_validate_entries(trade_pages, pages.TRADE_FEED)
        ).schema
    )
    return config.start(trade_pages, process_batch)


def track_companies(
    responses: DataFrame, companies: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert each symbol's latest valid lookup into ``companies``, regardless of arrival order.

    The state is one row per symbol, so it does not grow over time.
    """
    latest_lookups = get_latest_lookups(get_valid_lookups(responses))
    return config.mirror(
        latest_lookups.withColumnRenamed("fetched_at", "last_updated"),
        companies,
        ["symbol"],
    )


def monitor_feeds(
    trade_pages: DataFrame,
    sector_pages: DataFrame,
    lookups: DataFrame,
    state_table: Table,
    health: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain hourly response, redelivery and failure counts per feed in ``health``.

    ``state_table`` has one row per distinct response with its delivery count. Both tables are
    partitioned by ``hour_start`` date.
    """
    responses = _classify_responses(trade_pages, sector_pages, lookups)
    key_columns = [name for name in responses.columns if name != "copies"]
    state_table.create(responses.schema)
    health.create(_aggregate_hourly_health(state_table.read()).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch_df)
        days = state_table.days_of(incoming)
        if not is_batch_committed(state_table, batch_id):
            combined = state_table.read_days(days).unionByName(incoming)
            state_table.replace_days(
                days,
                summarize(combined, key_columns, copies="sum(copies)"),
                batch=batch_id,
            )
        health.replace_days(days, _aggregate_hourly_health(state_table.read_days(days)))

    return config.start(responses, process_batch)


def _classify_responses(
    trade_pages: DataFrame, sector_pages: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per response across all feeds, with error flags and without the body."""

    def select_status(
        df: DataFrame, feed: str, id_column: str, time_column: str, status_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{feed}' AS feed",
            f"timestampadd(HOUR, hour({time_column}), CAST(date({time_column}) AS timestamp_ntz)) AS hour_start",
            f"{id_column} AS response_id",
            f"{status_expr} = 'http_error' AS is_http_error",
            f"{status_expr} NOT IN ('ok', 'http_error') AS is_bad_body",
            "1L AS copies",
        )

    validated = validate_lookups(lookups)
    classified = select_status(
        validated, "company", "request_id", "fetched_at", "coalesce(faults, 'ok')"
    )
    for responses, feed in (
        (trade_pages, pages.TRADE_FEED),
        (sector_pages, pages.SECTOR_FEED),
    ):
        parsed = pages.parse_pages(responses, feed)
        classified = classified.union(
            select_status(parsed, feed.name, "page_id", "run_at", "page_status")
        )
    return classified


def _aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    return summarize(
        responses,
        ["feed", "hour_start"],
        responses="count(*)",
        redeliveries="sum(copies - 1)",
        http_errors="count_if(is_http_error)",
        bad_bodies="count_if(is_bad_body)",
    )
