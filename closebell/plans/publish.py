"""Publish the staging views, the feature table and the signal mart for SQL clients."""

from functools import reduce

from pyspark.sql import DataFrame

from closebell.functions.sql import summarize
from closebell.marts import staging
from closebell.marts.features import (
    compute_metrics,
    rolling_columns,
    join_with_window_columns,
)
from closebell.marts.signals import trade_signals
from closebell.sources.sql_schema import SqlSchema
from closebell.warehouse.store import MarketStore

ANALYTICS = "analytics"
PRICE_VIEW = "stg_stock_prices"
INDEX_VIEW = "stg_sector_indices"
FEATURE_TABLE = "int_stock_metrics"
SIGNAL_TABLE = "fct_investment_signals"

# Maps each published relation to its entity key column.
ENTITIES = {
    PRICE_VIEW: "stock_symbol",
    INDEX_VIEW: "sector_name",
    FEATURE_TABLE: "stock_symbol",
    SIGNAL_TABLE: "stock_symbol",
}


def publish_analytics(warehouse: MarketStore, schema: SqlSchema) -> None:
    """Rebuild the four relations from the current warehouse and repoint their catalog entries.

    Both tables are written before any entry changes, so an interrupted run leaves every relation
    readable. The tables are partitioned by ``trade_date``; the mart inherits that partitioning
    from the features without a shuffle. The views are pinned to the warehouse's current files, so
    they stay consistent with the tables until the next publish.
    """
    price_sql = staging.price_view_sql(warehouse.prices.statement())
    index_sql = staging.index_view_sql(warehouse.indices.statement())
    prices_df, indices_df = map(warehouse.spark.sql, (price_sql, index_sql))
    windowed_df = join_with_window_columns(
        prices_df, warehouse.stocks.read(), indices_df, rolling_columns
    )
    # Add the ratio columns after the shuffle by date to keep the shuffled rows narrow.
    metrics_df = compute_metrics(windowed_df.hint("rebalance", "trade_date"))
    features = schema.store(FEATURE_TABLE, metrics_df, "trade_date")
    signals = schema.store(SIGNAL_TABLE, trade_signals(features.rows), "trade_date")
    schema.create()
    schema.publish_table(FEATURE_TABLE, features)
    schema.publish_table(SIGNAL_TABLE, signals)
    schema.publish_view(PRICE_VIEW, price_sql)
    schema.publish_view(INDEX_VIEW, index_sql)


def count_published_rows(schema: SqlSchema) -> DataFrame:
    """Count rows and distinct stocks or indices per published relation and date."""

    def count_by_date(relation: str, entity_col: str) -> DataFrame:
        aggregations = {
            "row_count": "count(*)",
            "entities": f"count(DISTINCT {entity_col})",
        }
        return summarize(
            schema.read(relation), ["trade_date"], **aggregations
        ).selectExpr(
            f"'{relation}' AS relation_name",
            f"'{schema.kind(relation)}' AS relation_kind",
            "*",
        )

    return reduce(DataFrame.union, map(count_by_date, ENTITIES, ENTITIES.values()))
