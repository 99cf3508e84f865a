"""A deployment's streaming jobs, with their sources and sink tables.

Without an ``interval``, a job processes the available data and returns its table's rows; the next
run resumes from the checkpoint. With a trigger interval, such as ``"1 minute"``, it keeps
running. Static inputs, such as the stock dimension or a model, are read once at startup.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from closebell.ml.datasets import CUTOFF
from closebell.plans.deployment import Deployment
from closebell.schemas import FEED_TABLES
from closebell.sources.inputs import InputFolder
from closebell.sources.tables import Table
from closebell.streaming import feeds, quotes, scoring, warehouse
from closebell.streaming.runner import StreamConfig, await_all
from closebell.streaming.sector_alpha import join_sector_stream
from closebell.warehouse.audit import compute_sync_coverage


@dataclass(frozen=True)
class LiveJobs:
    """Jobs that stream the tables of an input folder into a deployment."""

    inputs: InputFolder
    site: Deployment
    interval: str | None = None
    cutoff: date = CUTOFF

    def price_ingest(self) -> DataFrame:
        """Ingest price pages as they arrive and quarantine the invalid ones."""
        prices = self._table("prices", "extracted_at")
        config = self._run("price_ingest")
        pages_df = self.inputs.stream("trade_feed")
        await_all(feeds.ingest_prices(pages_df, prices, self.site.quarantine, config))
        return prices.read()

    def company_metadata(self) -> DataFrame:
        """Maintain the latest valid company metadata for each symbol."""
        companies = self._table("companies")
        config = self._run("company_metadata")
        await_all(
            feeds.track_companies(self.inputs.stream("company_feed"), companies, config)
        )
        return companies.read()

    def feed_health(self) -> DataFrame:
        """Maintain hourly response, redelivery and failure counts for all three feeds."""
        responses = self._table("responses", "hour_start")
        health = self._table("health", "hour_start")
        sources = map(self.inputs.stream, FEED_TABLES)
        await_all(
            feeds.monitor_feeds(*sources, responses, health, self._run("feed_health"))
        )
        return health.read()

    def buffer_sync(self) -> DataFrame:
        """Merge both buffer streams into the warehouse by id; return coverage by table and day."""
        tables = {
            table.kind.buffer_name: table
            for table in self.site.warehouse.create().facts
        }
        synced = {
            name: self._table(f"synced/{name}", "extracted_at") for name in tables
        }
        queries = [
            warehouse.sync_facts(
                self.inputs.stream(name),
                table,
                synced[name],
                self._run(f"buffer_sync/{name}"),
            )
            for name, table in tables.items()
        ]
        await_all(*queries)
        prices_df, indices_df = (
            compute_sync_coverage(tables[name], synced[name].read()) for name in tables
        )
        return prices_df.unionByName(indices_df)

    def latest_quotes(self) -> DataFrame:
        """Maintain a table of the latest valid snapshot for each stock."""
        quotes_table = self._table("quotes")
        config = self._run("latest_quotes")
        await_all(
            quotes.maintain_latest_quotes(
                self.inputs.stream("fact_stock_prices"), quotes_table, config
            )
        )
        return quotes_table.read()

    def intraday_bars(self) -> DataFrame:
        """Maintain 15-minute OHLC bars for each stock."""
        bars = self._table("bars", "window_start")
        config = self._run("intraday_bars")
        await_all(
            quotes.maintain_ohlc_bars(
                self.inputs.stream("fact_stock_prices"), bars, config
            )
        )
        return bars.read().drop(*quotes.BAR_ORDERING_COLUMNS)

    def daily_signals(self) -> DataFrame:
        """Merge buffered prices into the warehouse and keep the daily mart in sync."""
        store = self.site.warehouse.create()
        signals = self.site.marts.daily_signals
        indices_df = self.inputs.read("buffer_sector_indices")
        snapshots_df = self.inputs.stream("buffer_stock_prices")
        config = self._run("daily_signals")
        await_all(
            warehouse.maintain_daily_signals(
                snapshots_df, store, indices_df, signals, config
            )
        )
        self.site.marts.register(signals)
        return signals.read()

    def sector_alpha(self) -> DataFrame:
        """Join each buffered price to its sector's index snapshots from the same load."""
        snapshots, sink = (
            self._table(name, "extracted_at") for name in ("snapshots", "sector_alpha")
        )
        sources = map(
            self.inputs.stream, ("buffer_stock_prices", "buffer_sector_indices")
        )
        stocks_df = self.site.warehouse.stocks.read()
        await_all(
            join_sector_stream(
                *sources, stocks_df, snapshots, sink, self._run("sector_alpha")
            )
        )
        return sink.read()

    def day_zero_scoring(self) -> DataFrame:
        """Score mart rows streamed from ``investment_signals`` with the saved model."""
        output_path = self.site.path("live/predictions")
        config = self._run("day_zero_scoring")
        signals_df = self.inputs.stream("investment_signals")
        await_all(
            scoring.score_stream(
                signals_df, self.site.registry, output_path, config, self.cutoff
            )
        )
        return scoring.read_scores(self.site.spark, output_path)

    def _table(self, name: str, day_column: str | None = None) -> Table:
        return self.site.table(f"live/{name}", day_column)

    def _run(self, name: str) -> StreamConfig:
        return StreamConfig(self.site.path(f"checkpoints/{name}"), self.interval)


LIVE_JOBS = {
    "price-ingest": LiveJobs.price_ingest,
    "company-metadata": LiveJobs.company_metadata,
    "feed-health": LiveJobs.feed_health,
    "buffer-sync": LiveJobs.buffer_sync,
    "latest-quotes": LiveJobs.latest_quotes,
    "intraday-bars": LiveJobs.intraday_bars,
    "daily-signals": LiveJobs.daily_signals,
    "sector-alpha": LiveJobs.sector_alpha,
    "day-zero-scoring": LiveJobs.day_zero_scoring,
}
