"""Stream-stream join of prices and sector indices."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebell.functions.sql import with_sql
from closebell.marts.features import SECTOR_FEATURES, select_index_columns, join_stocks
from closebell.marts.staging import stage_indices, stage_prices
from closebell.sources.tables import Table
from closebell.sources.workspace import materialize
from closebell.streaming.runner import StreamConfig, is_batch_committed

JOIN_TOLERANCE = timedelta(minutes=5)

ROW_KEY = ["is_price", "id"]
PRICE_COLUMNS = ("stock_symbol", "daily_change_pct", "trade_turnover")
INDEX_COLUMNS = ("sector_daily_return_pct", "total_sector_turnover")


def join_sector_stream(
    prices: DataFrame,
    indices: DataFrame,
    stocks: DataFrame,
    state_table: Table,
    output_table: Table,
    config: StreamConfig,
    tolerance: timedelta = JOIN_TOLERANCE,
) -> StreamingQuery:
    """Join each price to every snapshot of its sector's index within ``tolerance``.

    ``state_table`` retains the snapshots of both streams, so arbitrarily late rows still match.
    A match is appended to ``output_table`` by the batch that delivers the second of its two rows.
    Both tables are partitioned by ``extracted_at`` date.
    """
    price_side = stage_prices(prices).selectExpr(
        "true AS is_price", "fact_id AS id", "extracted_at", *PRICE_COLUMNS
    )
    index_side = select_index_columns(
        stage_indices(indices), "extracted_at", "false AS is_price"
    )
    snapshots = price_side.unionByName(
        index_side.withColumnRenamed("sector_id", "id"), allowMissingColumns=True
    )
    state_table.create(snapshots.schema)
    output_table.create(
        _join_within_tolerance(state_table.read(), state_table.read(), tolerance).schema
    )
    day_offsets = range(-tolerance.days - 1, tolerance.days + 2)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(state_table, batch_id):
            return
        days = {
            day + timedelta(days=offset)
            for day in state_table.days_of(batch_df)
            for offset in day_offsets
        }
        existing = state_table.read_days(days)
        enriched = join_stocks(
            batch_df.filter("is_price").drop("sector"), stocks
        ).select(*batch_df.columns)
        incoming = enriched.filter("sector IS NOT NULL").union(
            batch_df.filter("NOT is_price")
        )
        new = materialize(
            incoming.dropDuplicates(ROW_KEY).join(existing, ROW_KEY, "left_anti")
        )
        if not is_batch_committed(output_table, batch_id):
            matches = _join_within_tolerance(
                new, existing.unionByName(new), tolerance
            ).union(_join_within_tolerance(existing, new, tolerance))
            output_table.append(matches, batch=batch_id)
        state_table.append(new, batch=batch_id)

    return config.start(snapshots, process_batch)


def _join_within_tolerance(
    prices: DataFrame, indices: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Equi-join on sector and tolerance-sized time buckets, so only nearby rows are compared."""
    tolerance_micros = tolerance // timedelta(microseconds=1)
    micros = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', extracted_at)"
    )
    bucket = f"{micros} DIV {max(tolerance_micros, 1)}"
    left = prices.filter("is_price").selectExpr(
        "id AS fact_id", "sector", "extracted_at", *PRICE_COLUMNS, f"{bucket} AS slot"
    )
    right = indices.filter("NOT is_price").selectExpr(
        "id AS sector_id",
        "sector",
        *INDEX_COLUMNS,
        f"{micros} AS index_micros",
        f"explode(sequence({bucket} - 1, {bucket} + 1)) AS slot",
    )
    matches = left.join(right, ["sector", "slot"]).filter(
        f"abs({micros} - index_micros) <= {tolerance_micros}"
    )
    return with_sql(matches, **SECTOR_FEATURES).select(
        "fact_id",
        "sector_id",
        "stock_symbol",
        "sector",
        "extracted_at",
        *SECTOR_FEATURES,
    )
