"""Batch and streaming readers for input tables, always with explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from closebell.schemas import DERIVED_TABLES, INPUT_TABLES

SCHEMAS = {**INPUT_TABLES, **DERIVED_TABLES}


class InputFolder:
    """Reader for tables stored at ``NAME.parquet``, each a single file or a directory."""

    def __init__(
        self, spark: SparkSession, location: str, files_per_batch: int = 1_000
    ):
        self.spark = spark
        self.location = location
        self.files_per_batch = files_per_batch

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return posixpath.join(self.location, f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Stream a table's files as they arrive, spreading any backlog over micro-batches.

        Spark can only stream a single file if its path is a glob pattern, hence the braces.
        """
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.schema(SCHEMAS[table]).parquet(self.path(f"{{{table}}}"))
