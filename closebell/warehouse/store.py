"""The three-table layout shared by the warehouse and its upstream buffer."""

from pyspark.sql import SparkSession

from closebell import schemas
from closebell.sources.tables import Table
from closebell.warehouse.facts import INDEX_FACTS, PRICE_FACTS, FactTable


class MarketStore:
    """The stock dimension and the price and index fact tables under one root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.stocks = Table(spark, f"{location}/stocks")
        self.prices = FactTable(spark, f"{location}/stock_prices", PRICE_FACTS)
        self.indices = FactTable(spark, f"{location}/sector_indices", INDEX_FACTS)

    @property
    def facts(self) -> tuple[FactTable, FactTable]:
        """Both fact tables."""
        return self.prices, self.indices

    @property
    def tables(self) -> dict[str, Table]:
        """All three tables, keyed by warehouse table name."""
        return {
            "dim_stocks": self.stocks,
            **{table.kind.table_name: table for table in self.facts},
        }

    def create(
        self,
        stocks_path: str | None = None,
        prices_path: str | None = None,
        indices_path: str | None = None,
    ) -> "MarketStore":
        """Create any missing tables, either empty or backed by the given Parquet files."""
        self.stocks.create(schemas.STOCKS, adopt=stocks_path)
        self.prices.create(schemas.PRICES, adopt=prices_path)
        self.indices.create(schemas.INDICES, adopt=indices_path)
        return self
