"""Scheduled workflows that run jobs in sequence. If one fails, downstream jobs do not start."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from closebell.marts.daily import DAILY_KEYS
from closebell.marts.signals import MART_KEYS
from closebell.ml.datasets import CUTOFF
from closebell.operators.ranking import last_rows
from closebell.plans import forecast
from closebell.plans.deployment import Deployment
from closebell.plans.ingest import load_feeds
from closebell.plans.sync import sync
from closebell.plans.transform import Marts, transform
from closebell.warehouse.store import MarketStore


def sync_then_transform(
    buffer: MarketStore, warehouse: MarketStore, marts: Marts, synced_at: datetime
) -> None:
    """Sync the buffer to the warehouse, then rebuild the feature table and the signal mart."""
    sync(buffer, warehouse, synced_at)
    transform(warehouse, marts)


def run_pipeline(
    trade_pages_df: DataFrame,
    sector_pages_df: DataFrame,
    lookups_df: DataFrame,
    deployment: Deployment,
    synced_at: datetime,
    cutoff: date = CUTOFF,
    requested_df: DataFrame | None = None,
) -> DataFrame:
    """Load, sync, transform, prepare, train and score; return the resulting forecast report."""
    load_feeds(
        trade_pages_df,
        sector_pages_df,
        lookups_df,
        deployment.buffer,
        deployment.warehouse,
        asked=requested_df,
    )
    sync_then_transform(
        deployment.buffer, deployment.warehouse, deployment.marts, synced_at
    )
    mart = deployment.marts.signals
    forecast.prepare(
        mart.read(), deployment.training_sets, deployment.registry, cutoff=cutoff
    )
    forecast.train(deployment.training_sets, deployment.registry)
    forecast.score(
        mart.read_after(cutoff), deployment.registry, deployment.predictions, cutoff
    )
    return build_forecast_report(mart.read_after(cutoff), deployment.predictions.read())


def build_forecast_report(mart_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Return the signal and prediction of the latest scored snapshot for each stock and day."""
    scored_df = predictions_df.filter("stock_symbol IS NOT NULL")
    latest_df = last_rows(scored_df, DAILY_KEYS, MART_KEYS).selectExpr(
        "fact_id", "sector_id AS scored_sector_id", "prediction"
    )
    matched_df = mart_df.join(latest_df, "fact_id").filter(
        "sector_id <=> scored_sector_id"
    )
    return matched_df.select(
        *DAILY_KEYS,
        "last_price",
        "algorithmic_signal",
        "market_cap_segment",
        "prediction"
    )
