"""Query context that provides input tables and initial state from a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame

from closebell.marts.daily import build_daily_mart
from closebell.marts.signals import build_signal_mart
from closebell.plans.deployment import Deployment
from closebell.schemas import BUFFER_TABLES, WAREHOUSE_TABLES
from closebell.sources.inputs import InputFolder
from closebell.sources.workspace import new_scratch_path
from closebell.warehouse.store import MarketStore


class MarketContext(InputFolder):
    """Reads a data directory's tables and lazily creates a fresh deployment backed by them."""

    @property
    def prices(self) -> DataFrame:
        """The warehouse's price snapshots."""
        return self.read("fact_stock_prices")

    @property
    def stocks(self) -> DataFrame:
        """The warehouse's stock dimension."""
        return self.read("dim_stocks")

    @property
    def indices(self) -> DataFrame:
        """The warehouse's index snapshots."""
        return self.read("fact_sector_indices")

    @property
    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Prices, stocks and indices, in the argument order the mart builders expect."""
        return self.prices, self.stocks, self.indices

    @property
    def mart(self) -> DataFrame:
        """The signal mart, computed on demand and not persisted."""
        return build_signal_mart(*self.tables)

    @property
    def daily(self) -> DataFrame:
        """The daily signal mart, computed on demand and not persisted."""
        return build_daily_mart(*self.tables)

    @cached_property
    def site(self) -> Deployment:
        """The scratch deployment that stores this query's tables and models."""
        return Deployment(self.spark, new_scratch_path(self.spark, "query"))

    def create_warehouse(self) -> MarketStore:
        """Create the deployment's warehouse, seeded from the input tables without copying data."""
        return self.site.warehouse.create(*map(self.path, WAREHOUSE_TABLES))

    def create_buffer(self) -> MarketStore:
        """Create the deployment's buffer, seeded from the input tables without copying data."""
        return self.site.buffer.create(*map(self.path, BUFFER_TABLES))
