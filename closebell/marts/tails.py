"""Per-symbol price lookback rows, stored separately so that a refresh need not scan old prices."""

from datetime import date

from pyspark.sql import DataFrame

from closebell.marts.features import LOOKBACK_ROWS, PRICE_SERIES, ROLLING_INPUTS
from closebell.marts.staging import select_staged_columns, filter_valid_prices
from closebell.operators.ranking import last_rows
from closebell.sources.tables import Table
from closebell.warehouse.facts import FactTable


class PriceLookback(Table):
    """Each symbol's last ``LOOKBACK_ROWS`` staged prices before a date, regardless of age."""

    def before(self, day: date, prices: FactTable) -> DataFrame:
        """Refresh and return the lookback rows before ``day``.

        The refresh is incremental. The table is rebuilt if ``day`` precedes the stored watermark
        or prices before the watermark have changed.
        """
        metadata = self.notes()
        watermark = date.fromisoformat(metadata["before"]) if metadata else None
        if watermark and (
            watermark > day or metadata["revision"] != prices.revision_before(watermark)
        ):
            watermark = None
        if watermark != day:
            staged = select_staged_columns(
                _select_lookback_rows(filter_valid_prices(prices.read(watermark, day)))
            )
            new_rows = staged.select(
                PRICE_SERIES.key, *PRICE_SERIES.order, *ROLLING_INPUTS
            )
            lookback = (
                _select_lookback_rows(new_rows.unionByName(self.read()))
                if watermark
                else new_rows
            )
            self.overwrite(
                lookback, before=str(day), revision=prices.revision_before(day)
            )
        return self.read()


def _select_lookback_rows(df: DataFrame) -> DataFrame:
    return last_rows(df, [PRICE_SERIES.key], PRICE_SERIES.order, LOOKBACK_ROWS)
