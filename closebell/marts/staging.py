"""Staging layer: rename warehouse fact columns for analytics and remove invalid values."""

from pyspark.sql import DataFrame

from closebell.functions.sql import finite_or_null, with_sql

# The smallest price that overflows decimal(12, 2) when rounded. NaN and infinity also exceed it.
PRICE_LIMIT = "9999999999.995D"
IS_VALID_PRICE = f"price > 0 AND price < {PRICE_LIMIT}"
PRICE_KEYS = {"stock_symbol": "symbol", "trade_date": "date(extracted_at)"}


def stage_prices(prices: DataFrame) -> DataFrame:
    """Stage snapshots with a positive price, rounding prices to cents, half away from zero.

    Non-finite and out-of-range values become null. ``extracted_at`` is retained so snapshots can
    still be ordered within a day.
    """
    return select_staged_columns(filter_valid_prices(prices))


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Filter to rows with a valid price and add ``stock_symbol`` and ``trade_date``."""
    return with_sql(prices.filter(IS_VALID_PRICE), **PRICE_KEYS)


def select_staged_columns(valid_prices: DataFrame) -> DataFrame:
    """Project ``filter_valid_prices`` output to the staging schema.

    Rounding is expensive, so reduce the row count first.
    """
    return valid_prices.selectExpr(*_price_columns(), "extracted_at")


def stage_indices(indices: DataFrame) -> DataFrame:
    """Stage all index snapshots, replacing non-finite values with null."""
    return indices.selectExpr(*_index_columns(), "extracted_at")


def register_price_view(
    prices: DataFrame, name: str = "staged_stock_prices"
) -> DataFrame:
    """Register the staged prices as a temporary view for SQL users, and return it."""
    return _register_view(stage_prices(prices), name)


def register_index_view(
    indices: DataFrame, name: str = "staged_sector_indices"
) -> DataFrame:
    """Register the staged indices as a temporary view for SQL users, and return it."""
    return _register_view(stage_indices(indices), name)


def price_view_sql(source_query: str) -> str:
    """Return SQL for the staging view over the price snapshots from ``source_query``."""
    key_exprs = ", ".join(f"{expr} AS {name}" for name, expr in PRICE_KEYS.items())
    valid_prices_sql = (
        f"SELECT *, {key_exprs} FROM ({source_query}) WHERE {IS_VALID_PRICE}"
    )
    return f"SELECT {', '.join(_price_columns())} FROM ({valid_prices_sql})"


def index_view_sql(source_query: str) -> str:
    """Return SQL for the staging view over the index snapshots from ``source_query``."""
    return f"SELECT {', '.join(_index_columns())} FROM ({source_query})"


def _price_columns() -> list[str]:
    return [
        "fact_id",
        "stock_symbol",
        f"{_cast_money('price')} AS last_price",
        f"{_cast_money('open_price')} AS open_price",
        f"{_cast_money('high')} AS day_high",
        f"{_cast_money('low')} AS day_low",
        f"{_cast_money('prev_close')} AS prev_close",
        "volume AS trade_volume",
        f"{finite_or_null('turnover')} AS trade_turnover",
        "trade_count",
        "try_cast(change_percentage AS decimal(12, 4)) AS daily_change_pct",
        "trade_date",
    ]


def _index_columns() -> list[str]:
    return [
        "sector_id",
        "index_name AS sector_name",
        "index_code",
        f"{finite_or_null('index_value')} AS index_value",
        f"{finite_or_null('sector_turnover')} AS sector_turnover",
        "sector_volume",
        f"{finite_or_null('change_percentage')} AS sector_daily_return_pct",
        "date(extracted_at) AS trade_date",
    ]


def _cast_money(column: str) -> str:
    return f"try_cast({column} AS decimal(12, 2))"


def _register_view(staged_df: DataFrame, name: str) -> DataFrame:
    view = staged_df.drop("extracted_at")
    view.createOrReplaceTempView(name)
    return view
