"""Streaming aggregations of price snapshots."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.functions.sql import is_finite, summarize
from closebell.marts.daily import PRICE_ORDER
from closebell.operators.ranking import aggregate_with_last_row
from closebell.sources.tables import Table
from closebell.streaming.runner import StreamConfig, is_batch_committed

IS_VALID_QUOTE = f"symbol IS NOT NULL AND price > 0 AND {is_finite('price')}"

# Each bar stores the sort keys of its first and last snapshots, so late data merges correctly.
BAR_ORDERING_COLUMNS = ("opened_by", "closed_by")


def maintain_latest_quotes(
    prices: DataFrame, quotes: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert each stock's latest valid snapshot and its snapshot count into ``quotes``.

    The state is one row per symbol, and rows are partially aggregated before the shuffle.
    """
    latest = aggregate_with_last_row(
        prices.filter(IS_VALID_QUOTE), ["symbol"], PRICE_ORDER, snapshots="count(*)"
    )
    return config.mirror(latest, quotes, ["symbol"])


def maintain_ohlc_bars(
    prices: DataFrame, bars: Table, config: StreamConfig, minutes: int = 15
) -> StreamingQuery:
    """Maintain each stock's OHLC bars in ``bars``, partitioned by ``window_start`` date.

    Each snapshot starts as its own bar, and bars in the same window can be merged in any order.
    """
    window = F.window("extracted_at", f"{minutes} minutes")
    windowed = prices.filter(IS_VALID_QUOTE).withColumn("window", window)
    snapshot_bars = windowed.selectExpr(
        "symbol",
        "window.start AS window_start",
        *(f"price AS bar_{field}" for field in ("open", "high", "low", "close")),
        "volume AS day_volume",
        "1L AS snapshots",
        *(f"struct(extracted_at, fact_id) AS {name}" for name in BAR_ORDERING_COLUMNS),
    )
    bars.create(snapshot_bars.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(bars, batch_id):
            bars.fold_in(_merge_bars(batch_df), _merge_bars, batch=batch_id)

    return config.start(snapshot_bars, process_batch)


def _merge_bars(*bars: DataFrame) -> DataFrame:
    return summarize(
        reduce(DataFrame.unionByName, bars),
        ["symbol", "window_start"],
        bar_open="min_by(bar_open, opened_by)",
        bar_high="max(bar_high)",
        bar_low="min(bar_low)",
        bar_close="max_by(bar_close, closed_by)",
        day_volume="max_by(day_volume, closed_by)",
        snapshots="sum(snapshots)",
        opened_by="min(opened_by)",
        closed_by="max(closed_by)",
    )
