"""Daily top-N stock rankings by signal and forecast."""

from pyspark.sql import DataFrame

from closebell.functions.sql import summarize
from closebell.operators.ranking import top_n_per_group
from closebell.sources.workspace import materialize


def select_top_buys(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top strong buys by sector-relative alpha, per date and market cap segment.

    Alpha is rounded to six decimals so that floating-point error does not break ties.
    """
    buys = daily.filter("algorithmic_signal = 'STRONG_BUY'")
    keys = ["trade_date", "market_cap_segment"]
    order = ["round(alpha_vs_sector, 6) DESC", "stock_symbol"]
    return top_n_per_group(buys, keys, order, top_n, "pick_rank").select(
        *keys,
        "pick_rank",
        "stock_symbol",
        "last_price",
        "alpha_vs_sector",
        "volume_surge_ratio"
    )


def select_top_forecasts(forecasts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top stocks by prediction for each date, with the number of candidates."""
    output_columns = ["stock_symbol", "algorithmic_signal", "prediction"]
    df = materialize(forecasts.select("trade_date", *output_columns))
    picks = top_n_per_group(
        df, ["trade_date"], ["prediction DESC", "stock_symbol"], top_n, "pick_rank"
    )
    with_counts = picks.join(
        summarize(df, ["trade_date"], candidates="count(*)"), "trade_date"
    )
    return with_counts.select("trade_date", "pick_rank", "candidates", *output_columns)
