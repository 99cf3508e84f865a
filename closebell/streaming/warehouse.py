"""Streaming jobs that consume fact rows from the buffer."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebell.functions.sql import summarize, with_sql
from closebell.marts import daily
from closebell.marts.features import LOOKBACK_ROWS, ROLLING_INPUTS
from closebell.operators.lookback import (
    read_rows_before,
    read_rows_from,
    filter_by_keys,
)
from closebell.session import run_concurrently
from closebell.sources.tables import Table
from closebell.sources.workspace import materialize
from closebell.streaming.runner import StreamConfig
from closebell.warehouse.facts import Batch, FactTable
from closebell.warehouse.store import MarketStore

DAILY_KEY_COLUMNS = list(daily.DAILY_KEYS)


def sync_facts(
    facts: DataFrame, table: FactTable, sync_log: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert streamed fact rows into a table by id, however late they arrive.

    ``sync_log`` records the id and timestamp of each row received.
    """
    log_columns = [table.kind.id, "extracted_at"]
    sync_log.create(facts.select(*log_columns).schema)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch = _deduplicate_batch(batch_df, table)
        run_concurrently(
            table.spark,
            lambda: table.merge(batch),
            lambda: sync_log.upsert(batch.rows.select(*log_columns), [batch.id]),
        )

    return config.start(facts, process_batch)


def maintain_daily_signals(
    snapshots: DataFrame,
    warehouse: MarketStore,
    buffered_indices: DataFrame,
    signals: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert streamed snapshots into the warehouse prices and update the daily mart ``signals``.

    A batch affects the (stock, day) key of each incoming row and of each stored row it replaces.
    Only those days and the ``LOOKBACK_ROWS`` after each are recomputed, and only their partitions
    are rewritten. Signals are committed before prices, so the replaced rows are still available
    if the batch is replayed.

    Buffered indices take precedence over the warehouse's, and days on which they have changed are
    recomputed at startup. Rebuild ``signals`` if another job has since modified the warehouse.
    """
    history = warehouse.prices
    stocks = warehouse.stocks.read()
    index_batch = Batch.of(buffered_indices, warehouse.indices.kind)

    def recompute(
        changed_keys: DataFrame,
        following_rows: int,
        batch: Batch | None = None,
        **metadata,
    ) -> None:
        if changed_days := signals.days_of(changed_keys):
            window_rows = _find_recompute_rows(
                signals,
                changed_keys,
                min(changed_days),
                max(changed_days),
                following_rows,
            )
            stale_keys = window_rows.filter("is_stale").select(*DAILY_KEY_COLUMNS)
            days = signals.days_of(stale_keys)
            stored = history.read_days(days)
            closes = daily.get_closing_prices(
                batch.laid_over(stored) if batch else stored
            )
            series = with_sql(
                closes.join(stale_keys, DAILY_KEY_COLUMNS, "semi"), is_stale="true"
            ).unionByName(window_rows.filter("NOT is_stale"), allowMissingColumns=True)
            indices = index_batch.laid_over(warehouse.indices.read_days(days))
            index_closes = daily.get_closing_indices(indices)
            computed = daily.compute_daily_signals(
                series, stocks, index_closes, "is_stale"
            )
            unchanged = signals.read_days(days).join(
                stale_keys, DAILY_KEY_COLUMNS, "anti"
            )
            rows = unchanged.unionByName(computed.filter("is_stale").drop("is_stale"))
            signals.replace_days(days, rows, **metadata)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch = _deduplicate_batch(batch_df, history)
        changed = batch.rows.unionByName(history.twins_of(batch)).filter(
            "symbol IS NOT NULL"
        )
        changed_keys = (
            changed.selectExpr("symbol", history.day)
            .toDF(*DAILY_KEY_COLUMNS)
            .distinct()
        )
        recompute(materialize(changed_keys), LOOKBACK_ROWS, batch)
        history.merge(batch)

    checksums = _checksums_by_day(
        buffered_indices.unionByName(warehouse.indices.twins_of(index_batch))
    )
    stored_checksums = signals.notes().get("index_checksums", {})
    if not signals.exists():
        indices = index_batch.laid_over(warehouse.indices.read())
        mart = daily.build_daily_mart_by_date(history.read(), stocks, indices)
        signals.overwrite_by_day(mart, in_order=True, index_checksums=checksums)
    elif revised_days := {
        date.fromisoformat(day)
        for day, _ in checksums.items() ^ stored_checksums.items()
    }:
        recompute(
            signals.read_days(revised_days).select(*DAILY_KEY_COLUMNS),
            following_rows=0,
            index_checksums=checksums,
        )
    return config.start(snapshots, process_batch)


def _checksums_by_day(df: DataFrame) -> dict[str, int]:
    hashed = df.selectExpr(
        "string(date(extracted_at)) AS day", "xxhash64(*) AS hash"
    ).distinct()
    return dict(summarize(hashed, ["day"], checksum="bit_xor(hash)").collect())


def _deduplicate_batch(df: DataFrame, table: FactTable) -> Batch:
    return Batch.of(materialize(df.dropDuplicates([table.kind.id])), table.kind)


def _find_recompute_rows(
    signals: Table,
    changed_keys: DataFrame,
    first_day: date,
    last_day: date,
    following_rows: int,
) -> DataFrame:
    """Return the affected stocks' rows within one window frame of the changes, with ``is_stale``.

    A changed row is stale, as are the next ``following_rows`` rows. The window inputs for the other
    days are already in the mart, so their snapshots are not read.
    """

    def read_inputs(since: date | None, before: date | None) -> DataFrame:
        return signals.read(since, before).select(*DAILY_KEY_COLUMNS, *ROLLING_INPUTS)

    symbols = changed_keys.select("stock_symbol").distinct()
    end = last_day + timedelta(days=1)
    earlier, later = run_concurrently(
        signals.spark,
        lambda: read_rows_before(
            read_inputs, daily.DAILY_SERIES, symbols, first_day, LOOKBACK_ROWS
        ),
        lambda: read_rows_from(
            read_inputs, daily.DAILY_SERIES, symbols, end, LOOKBACK_ROWS
        ),
    )
    stored = earlier.union(
        filter_by_keys(read_inputs(first_day, end), "stock_symbol", symbols)
    ).union(later)
    flagged = stored.join(
        with_sql(changed_keys, is_touched="true"), DAILY_KEY_COLUMNS, "full"
    )
    window_spec = (
        f"PARTITION BY stock_symbol ORDER BY trade_date ROWS {following_rows} PRECEDING"
    )
    is_stale = f"count(is_touched) OVER ({window_spec}) > 0"
    return materialize(with_sql(flagged, is_stale=is_stale).drop("is_touched"))
