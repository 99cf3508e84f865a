"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from closebell.ml.datasets import label_snapshots
from closebell.ml.registry import RETURN_MODEL
from closebell.plans.forecast import fit_without_saving_sets
from closebell.plans.live import LiveJobs
from closebell.queries.market import MarketContext
from closebell.sources.inputs import InputFolder


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price pages as a stream, quarantining invalid data; return the final price table."""
    return _create_live_jobs(MarketContext(spark, data_dir)).price_ingest()


def stream_company_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the company lookups; return the latest valid metadata for each symbol."""
    return _create_live_jobs(MarketContext(spark, data_dir)).company_metadata()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all three feeds; return hourly response, redelivery and failure counts."""
    return _create_live_jobs(MarketContext(spark, data_dir)).feed_health()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price snapshots; return the latest quote for each symbol."""
    return _create_live_jobs(MarketContext(spark, data_dir)).latest_quotes()


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price snapshots; return each stock's 15-minute OHLC bars."""
    return _create_live_jobs(MarketContext(spark, data_dir)).intraday_bars()


def stream_buffer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both buffer streams into the warehouse by id; return a summary per table and day."""
    return _create_warehouse_jobs(MarketContext(spark, data_dir)).buffer_sync()


def stream_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the buffered prices, handling late-arriving rows; return the final daily mart."""
    return _create_warehouse_jobs(MarketContext(spark, data_dir)).daily_signals()


def stream_sector_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the buffered price and index streams within each load; return sector alpha per price."""
    return _create_warehouse_jobs(MarketContext(spark, data_dir)).sector_alpha()


def stream_day_zero_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, train and save a model, and score the mart as a stream; return the scores."""
    market = MarketContext(spark, data_dir)
    landing = InputFolder(spark, market.site.path("landing"))
    market.mart.write.parquet(landing.path("investment_signals"))
    _, forecaster = fit_without_saving_sets(
        label_snapshots(landing.read("investment_signals"))
    )
    market.site.registry.save(RETURN_MODEL, forecaster)
    return LiveJobs(landing, market.site).day_zero_scoring()


def _create_live_jobs(market: MarketContext) -> LiveJobs:
    return LiveJobs(market, market.site)


def _create_warehouse_jobs(market: MarketContext) -> LiveJobs:
    market.create_warehouse()
    return _create_live_jobs(market)
