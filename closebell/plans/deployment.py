"""Storage layout of a deployment."""

from pyspark.sql import SparkSession

from closebell.feeds.quarantine import Quarantine
from closebell.ml.registry import ModelRegistry
from closebell.plans.forecast import TrainingSets
from closebell.plans.transform import Marts
from closebell.sources.tables import Table
from closebell.warehouse.store import MarketStore

STORAGE_LOCATIONS = (
    "buffer",
    "warehouse",
    "quarantine",
    "marts",
    "training_sets",
    "registry",
    "predictions",
)


class Deployment:
    """Maps each of the ``STORAGE_LOCATIONS`` to a directory under ``root``, unless overridden."""

    def __init__(self, spark: SparkSession, root: str, **path_overrides: str | None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._elsewhere = path_overrides
        self.buffer = MarketStore(spark, self.path("buffer"))
        self.warehouse = MarketStore(spark, self.path("warehouse"))
        self.quarantine = Quarantine(spark, self.path("quarantine"))
        self.marts = Marts(spark, self.path("marts"))
        self.training_sets = TrainingSets(spark, self.path("training_sets"))
        self.registry = ModelRegistry(spark, self.path("registry"))
        self.predictions = self.table("predictions")
        self.failed_lookups = self.table("failed_lookups")

    def path(self, name: str) -> str:
        """Return the directory of a storage location or any other named output."""
        return self._elsewhere.get(name) or f"{self.root}/{name}"

    def table(self, name: str, day_column: str | None = None) -> Table:
        """Return the table stored at ``path(name)``."""
        return Table(self.spark, self.path(name), day_column)
