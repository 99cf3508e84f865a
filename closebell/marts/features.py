"""Feature table: prices enriched with stock attributes, sector indices and rolling metrics."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.sql import (
    join_aggregate_skew_aware,
    safe_divide,
    summarize,
    with_sql,
)
from closebell.operators.matching import colocated_left_join
from closebell.operators.series import (
    CHUNK_COLUMN,
    SeriesSpec,
    estimate_sort_partitions,
)
from closebell.sources.workspace import materialize

MOVING_AVERAGE_ROWS = (5, 20, 50)
ACTIVITY_ROWS = 20
LOOKBACK_ROWS = max(*MOVING_AVERAGE_ROWS, ACTIVITY_ROWS) - 1
ROLLING_INPUTS = ("last_price", "daily_change_pct", "trade_volume")

# Series specs for staged prices before and after the index join, which may duplicate price rows.
PRICE_SERIES = SeriesSpec("stock_symbol", ("trade_date", "fact_id"), serial="fact_id")
JOINED_SERIES = SeriesSpec(
    "stock_symbol", ("trade_date", "fact_id", "sector_id"), serial="fact_id"
)

SMALL_INDEX_ROWS_SETTING = "spark.closebell.features.smallIndexRows"
SMALL_INDEX_ROWS = 200_000
STOCKS_PER_SALT_BUCKET = 16

METRIC_COLUMNS = """
    fact_id sector_id stock_symbol last_price open_price day_high day_low prev_close trade_volume
    trade_turnover trade_count daily_change_pct trade_date sector market_cap_total beta_value
    sector_daily_return_pct total_sector_turnover prev_close_val sma_5 sma_20 sma_50
    intraday_volatility rolling_volatility_20d price_range_proximity avg_vol_20d
    avg_value_per_trade alpha_vs_sector opening_gap_pct true_range sector_turnover_share
    volume_surge_ratio turnover_to_mcap_ratio
""".split()

TRUE_RANGE = """double(greatest(
    day_high - day_low, abs(day_high - prev_close_val), abs(day_low - prev_close_val)))"""

# Volume above this multiple of its average is a surge. Near the threshold, where double precision
# is insufficient, exact arithmetic determines which side the ratio is clamped to.
SURGE_THRESHOLD = 1.2
VOLUME_SUM = f"(volume_high * {2**32}D + volume_low)"
APPROX_SURGE_RATIO = safe_divide("double(trade_volume) * volume_count", VOLUME_SUM)
VOLUME_SURGE_RATIO = f"""CASE WHEN nvl(abs({APPROX_SURGE_RATIO} - {SURGE_THRESHOLD}D) > 1e-12, true)
        THEN {APPROX_SURGE_RATIO}
    WHEN sign(trade_volume * 1BD * volume_count - {SURGE_THRESHOLD} * (volume_high * {2**32}BD + volume_low))
        = sign({VOLUME_SUM}) THEN greatest({APPROX_SURGE_RATIO}, {math.nextafter(SURGE_THRESHOLD, 2)}D)
    ELSE least({APPROX_SURGE_RATIO}, {SURGE_THRESHOLD}D) END"""

SECTOR_FEATURES = {
    "alpha_vs_sector": "double(daily_change_pct) - sector_daily_return_pct",
    "sector_turnover_share": safe_divide("trade_turnover", "total_sector_turnover"),
}


def build_stock_features(
    prices: DataFrame, stocks: DataFrame, indices: DataFrame
) -> DataFrame:
    """Build one feature row per staged price and index snapshot of the same sector and day.

    Window frames count these joined rows, so a frequently polled stock has a very long series.
    """
    return compute_metrics(
        join_with_window_columns(prices, stocks, indices, rolling_columns)
    )


def compute_metrics(windowed_df: DataFrame) -> DataFrame:
    """Compute the feature table from joined prices that already have ``rolling_columns``."""
    return with_ratios(windowed_df).selectExpr(*METRIC_COLUMNS)


def join_with_window_columns(
    prices: DataFrame,
    stocks: DataFrame,
    indices: DataFrame,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    after: int = 0,
) -> DataFrame:
    """Join staged prices to stocks and indices, and add per-stock window columns.

    A small index table uses a regular join, which Spark can broadcast. Joining a large one would
    add another shuffle of all prices. Instead, a few stocks from the same sector share a salt
    bucket, the required index rows are replicated to each bucket, and a single shuffle serves both
    the join and the windows. In both cases the window partition count scales with the price data
    to keep sorts from spilling.
    """
    num_partitions = estimate_sort_partitions(prices)
    series = replace(JOINED_SERIES, partitions=num_partitions)
    small_index_threshold = int(
        prices.sparkSession.conf.get(SMALL_INDEX_ROWS_SETTING, str(SMALL_INDEX_ROWS))
    )
    if indices.count() <= small_index_threshold:
        joined_df = join_indices(join_stocks(prices, stocks), indices)
        return series.with_window(
            joined_df, build_columns, LOOKBACK_ROWS, after, unjoined=prices
        )

    enriched_df = prices.join(
        _with_sector_bucket(_select_stock_columns(stocks)), "stock_symbol", "left"
    )
    price_series = replace(PRICE_SERIES, partitions=num_partitions)
    chunked_df = price_series.pieces(enriched_df, LOOKBACK_ROWS, after, prices)
    if chunked_df is None:
        chunked_df = with_sql(enriched_df, **{CHUNK_COLUMN: "0", "_home": "0"})
    salted_df = with_sql(
        chunked_df, _lane=f"hash(nvl(_peers, hash(stock_symbol)), {CHUNK_COLUMN})"
    ).drop("_peers")
    date_ranges = summarize(
        salted_df, ["_lane", "sector"], _from="min(trade_date)", _to="max(trade_date)"
    )
    replicated_indices = select_index_columns(indices, "trade_date").join(
        date_ranges, "sector"
    )
    joined_df = colocated_left_join(
        salted_df,
        replicated_indices.filter("trade_date BETWEEN _from AND _to").drop(
            "_from", "_to"
        ),
        ["_lane", "trade_date", "sector"],
        lambda df: series.distribute(df, "_lane"),
    )
    windowed_df = joined_df.withColumns(
        build_columns(series.window(CHUNK_COLUMN, "_lane"))
    )
    return windowed_df.filter(f"{CHUNK_COLUMN} = _home").drop(
        CHUNK_COLUMN, "_home", "_lane"
    )


def join_stocks(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Left join sector, market cap and beta, which are null for symbols missing from ``stocks``."""
    return df.join(_select_stock_columns(stocks), "stock_symbol", "left")


def join_indices(df: DataFrame, indices: DataFrame) -> DataFrame:
    """Left join staged index rows on sector and trade date. Unmatched rows get nulls."""
    return df.join(
        select_index_columns(indices, "trade_date"), ["sector", "trade_date"], "left"
    )


def select_index_columns(indices: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the staged index columns used by features, aliased to their feature table names."""
    return indices.selectExpr(
        "sector_name AS sector",
        "sector_id",
        "sector_daily_return_pct",
        "sector_turnover AS total_sector_turnover",
        *extra_columns,
    )


def rolling_columns(history: WindowSpec) -> dict[str, Column]:
    """Return all window columns. They share one ordering, so Spark computes them in a single pass.

    Prices (in cents) and volumes are summed as integers, with volumes split into high and low
    32-bit halves to avoid overflow. Each sum is divided only once, so rounding error cannot make a
    flat series look like a trend. Spark would recompute a sliding frame for every row; subtracting
    two cumulative sums gives the same result with two additions per row.
    """

    def rolling_sum(window_size: int, expr: str) -> Column:
        cumulative_sum, lagged_sum = (
            F.sum(F.expr(expr)).over(
                history.rowsBetween(Window.unboundedPreceding, end)
            )
            for end in (0, -window_size)
        )
        return cumulative_sum - F.coalesce(lagged_sum, F.lit(0))

    row_number = F.row_number().over(history)
    moving_averages = {
        f"sma_{window_size}": rolling_sum(
            window_size, "bigint(rint(double(last_price) * 100))"
        )
        / (F.least(row_number, F.lit(window_size)) * 100)
        for window_size in MOVING_AVERAGE_ROWS
    }
    activity_window = history.rowsBetween(1 - ACTIVITY_ROWS, 0)
    return {
        "prev_close_val": F.lag("last_price").over(history),
        **moving_averages,
        "rolling_volatility_20d": F.stddev_samp("daily_change_pct").over(
            activity_window
        ),
        "volume_high": rolling_sum(ACTIVITY_ROWS, "shiftright(trade_volume, 32)"),
        "volume_low": rolling_sum(ACTIVITY_ROWS, f"trade_volume & {2**32 - 1}"),
        "volume_count": rolling_sum(ACTIVITY_ROWS, "int(trade_volume IS NOT NULL)"),
    }


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the row-level features: ranges, gaps, liquidity and alpha."""
    day_range = "day_high - day_low"
    range_position = safe_divide("last_price - day_low", day_range)
    return with_sql(
        df,
        intraday_volatility=safe_divide(day_range, "day_low"),
        price_range_proximity=f"IF(day_high = day_low, 0D, {range_position})",
        true_range=TRUE_RANGE,
        opening_gap_pct=safe_divide("open_price - prev_close_val", "prev_close_val"),
        avg_vol_20d=safe_divide(VOLUME_SUM, "volume_count"),
        volume_surge_ratio=VOLUME_SURGE_RATIO,
        avg_value_per_trade=safe_divide("trade_turnover", "trade_count"),
        turnover_to_mcap_ratio=safe_divide("trade_turnover", "market_cap_total"),
        **SECTOR_FEATURES,
    )


def _select_stock_columns(stocks: DataFrame) -> DataFrame:
    return stocks.selectExpr(
        "symbol AS stock_symbol", "sector", "market_cap_total", "beta_value"
    )


def _with_sector_bucket(stocks: DataFrame) -> DataFrame:
    """Add ``_peers``, a salt bucket id shared by a few stocks in a sector, or null without a sector.

    Duplicate symbols get the same bucket id, so a stock's series is not split across buckets.
    """
    bucket_counts = summarize(
        stocks, ["sector"], _lanes=f"ceil(count(*) / {STOCKS_PER_SALT_BUCKET})"
    )
    bucket_expr = (
        "IF(sector IS NULL, NULL, hash(sector, pmod(xxhash64(stock_symbol), _lanes)))"
    )
    joined_df = join_aggregate_skew_aware(stocks, bucket_counts, "sector", "left")
    bucketed_df = with_sql(
        joined_df, _peers=f"min({bucket_expr}) OVER (PARTITION BY stock_symbol)"
    )
    return materialize(bucketed_df.drop("_lanes"))
