"""Check that streams match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from closebell.plans import forecast
from closebell.plans.live import LIVE_JOBS, LiveJobs
from closebell.queries import streams_sql
from closebell.queries.market import MarketContext
from closebell.schemas import INPUT_TABLES
from closebell.sources.inputs import InputFolder
from closebell.sources.tables import Table
from closebell.sources.workspace import materialize
from closebell.streaming.quotes import maintain_latest_quotes
from closebell.streaming.runner import StreamConfig, is_batch_committed
from tests import odd_market
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    get_selected_params,
    run_concurrently,
)

NUM_FILES = 3
SQL_STATEMENTS = {
    "daily-signals": streams_sql.STREAM_DAILY_SIGNALS,
    "price-ingest": streams_sql.STREAM_PRICE_INGEST,
    "company-metadata": streams_sql.STREAM_COMPANY_METADATA,
    "feed-health": streams_sql.STREAM_FEED_HEALTH,
    "buffer-sync": streams_sql.STREAM_BUFFER_SYNC,
    "sector-alpha": streams_sql.STREAM_SECTOR_ALPHA,
    "latest-quotes": streams_sql.STREAM_LATEST_QUOTES,
    "intraday-bars": streams_sql.STREAM_INTRADAY_BARS,
}


def land(inputs: InputFolder, *file_indices: int) -> None:
    """Randomly split each table into NUM_FILES parts and write the selected ones as input files."""
    for name, rows in odd_market.tables().items():
        Random(5).shuffle(rows)
        table_dir = Path(inputs.path(name))
        table_dir.mkdir(exist_ok=True)
        for file_index in file_indices:
            part = make_arrow_table(rows[file_index::NUM_FILES], INPUT_TABLES[name])
            pq.write_table(part, table_dir / ".landing")
            (table_dir / ".landing").rename(table_dir / f"{file_index}.parquet")


@pytest.fixture(scope="module")
def runs(request, spark, odd_tables, outages, tmp_path_factory):
    input_dirs = {
        name: tmp_path_factory.mktemp(name)
        for name in get_selected_params(request, "name")
    }

    def run_job(name: str):
        market = MarketContext(spark, odd_tables)
        inputs = InputFolder(spark, str(input_dirs[name]), 1)
        market.create_warehouse()
        jobs = LiveJobs(inputs, market.site)
        land(inputs, 0)
        assert not LIVE_JOBS[name](jobs).isEmpty()
        land(inputs, *range(1, NUM_FILES))
        return outages.survive(lambda: LIVE_JOBS[name](jobs), market.site.root)

    return run_concurrently(run_job, input_dirs)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_restarted_stream_with_out_of_order_rows_matches_batch_result(
    runs, odd_tables, name
):
    assert_matches_sql(runs[name].result(), SQL_STATEMENTS[name], odd_tables)


def test_stream_with_trigger_interval_processes_new_files_while_running(
    spark, odd_tables, tmp_path
):
    inputs = InputFolder(spark, str(tmp_path))
    quotes_table = Table(spark, str(tmp_path / "board"))
    config = StreamConfig(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    land(inputs, 0)
    query = maintain_latest_quotes(
        inputs.stream("fact_stock_prices"), quotes_table, config
    )
    try:
        query.processAllAvailable()
        land(inputs, *range(1, NUM_FILES))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        quotes_table.read(), streams_sql.STREAM_LATEST_QUOTES, odd_tables
    )


def test_buffer_sync_uses_streamed_rows_instead_of_rereading_source(
    spark, odd_tables, tmp_path
):
    market = MarketContext(spark, odd_tables)
    inputs = InputFolder(spark, str(tmp_path))
    market.create_warehouse()
    land(inputs, *range(NUM_FILES))
    LiveJobs(inputs, market.site).buffer_sync()
    for input_file in Path(inputs.path("buffer_stock_prices")).iterdir():
        pq.write_table(pq.read_table(input_file)[:0], input_file)
    summary_df = LiveJobs(inputs, market.site).buffer_sync()
    assert_matches_sql(summary_df, streams_sql.STREAM_BUFFER_SYNC, odd_tables)


def test_rejects_table_ahead_of_its_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(1), batch=3)
    assert is_batch_committed(table, 3) and not is_batch_committed(table, 4)
    with pytest.raises(RuntimeError, match="batch 3"):
        is_batch_committed(table, 0)
