"""Sector-level aggregates and reconciliation of sector indices against their stocks."""

from pyspark.sql import DataFrame

from closebell.functions.sql import safe_divide, summarize, with_sql
from closebell.marts.daily import (
    DAILY_KEYS,
    INDEX_ORDER,
    PRICE_ORDER,
    get_closing_prices,
    get_closes_with_snapshot_counts,
)
from closebell.marts.features import select_index_columns, join_stocks
from closebell.marts.staging import stage_indices, stage_prices
from closebell.operators.ranking import aggregate_with_last_row
from closebell.schemas import UNKNOWN

SECTOR_DAY_KEYS = ["sector", "trade_date"]
TAIL_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def compute_sector_breadth(daily: DataFrame) -> DataFrame:
    """Compute advancers, decliners, signal counts and the advance-decline line per sector and day."""
    counts = summarize(
        _fill_missing_sector(daily),
        SECTOR_DAY_KEYS,
        stocks="count(*)",
        advancers="count_if(daily_change_pct > 0)",
        decliners="count_if(daily_change_pct < 0)",
        strong_buys="count_if(algorithmic_signal = 'STRONG_BUY')",
        strong_sells="count_if(algorithmic_signal = 'STRONG_SELL')",
        bullish_share="count_if(algorithmic_signal IN ('STRONG_BUY', 'BULLISH_HOLD')) / count(*)",
    )
    running_total = (
        "sum(advancers - decliners) OVER (PARTITION BY sector ORDER BY trade_date)"
    )
    return with_sql(counts, advance_decline_line=running_total)


def reconcile_indices(
    prices: DataFrame, stocks: DataFrame, indices: DataFrame
) -> DataFrame:
    """Compare snapshot counts and turnover between each sector's stocks and its index, per day."""
    turnovers = stage_prices(prices).select(*DAILY_KEYS, *PRICE_ORDER, "trade_turnover")
    stock_stats = summarize(
        _fill_missing_sector(
            join_stocks(get_closes_with_snapshot_counts(turnovers), stocks)
        ),
        SECTOR_DAY_KEYS,
        stocks="count(*)",
        price_snapshots="sum(snapshots)",
        stock_turnover="sum(trade_turnover)",
    )
    index_df = select_index_columns(
        stage_indices(indices), "trade_date", "extracted_at"
    )
    index_stats = aggregate_with_last_row(
        index_df, SECTOR_DAY_KEYS, INDEX_ORDER, index_snapshots="count(*)"
    )
    return stock_stats.join(index_stats, SECTOR_DAY_KEYS, "left").selectExpr(
        *stock_stats.columns,
        "coalesce(index_snapshots, 0) AS index_snapshots",
        "total_sector_turnover AS index_turnover",
        f"{safe_divide('stock_turnover', 'total_sector_turnover')} AS turnover_coverage",
    )


def compute_return_quantiles(
    prices: DataFrame, stocks: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute daily return quantiles per sector and month, within a rank error of 1 / accuracy."""
    returns = get_closing_prices(prices).filter("daily_change_pct IS NOT NULL")
    sector_returns = with_sql(
        _fill_missing_sector(join_stocks(returns, stocks)),
        month_start="trunc(trade_date, 'month')",
    )
    probabilities = ", ".join(map(str, TAIL_QUANTILES.values()))
    quantiles = summarize(
        sector_returns,
        ["sector", "month_start"],
        value_count="count(*)",
        tails=f"percentile_approx(daily_change_pct, array({probabilities}), {accuracy})",
    )
    quantile_columns = {name: f"tails[{i}]" for i, name in enumerate(TAIL_QUANTILES)}
    return with_sql(quantiles, **quantile_columns).drop("tails")


def _fill_missing_sector(df: DataFrame) -> DataFrame:
    return with_sql(df, sector=f"coalesce(sector, '{UNKNOWN}')")
