"""Publish tables and views to a Spark catalog schema without downtime."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closebell.sources import files

MANAGE_PARTITIONS_SETTING = "spark.sql.hive.manageFilesourcePartitions"


class TableRelease(NamedTuple):
    """Staged data ready to publish as a table. The last column is the partition column."""

    folder: str
    rows: DataFrame


class SqlSchema:
    """A catalog schema of views and partitioned Parquet tables stored under ``location``.

    Replacing a table or view would drop it first, so this updates the catalog entry atomically
    instead. Old files are retained for queries that are still running.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"Not a plain schema name: {name!r}")
        self.spark = spark
        self.name = name
        self.location = files.qualify_path(spark, location)

    def create(self) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {_text(self.location)}"
        )

    def read(self, relation: str) -> DataFrame:
        """Read a table or view from this schema."""
        return self.spark.table(f"{self.name}.{relation}")

    def kind(self, relation: str) -> str:
        """Return the relation's catalog type, either 'view' or 'table'."""
        entry = self.spark.catalog.getTable(f"{self.name}.{relation}")
        return "view" if entry.tableType == "VIEW" else "table"

    def store(self, table: str, df: DataFrame, partition_by: str) -> TableRelease:
        """Stage a table's next release in a new directory that is not yet visible to readers."""
        release_dir = f"{self.location}/{table}/{uuid.uuid4().hex}"
        reordered_df = df.selectExpr(f"* EXCEPT ({partition_by})", partition_by)
        reordered_df.write.partitionBy(partition_by).parquet(
            release_dir, compression=files.CODEC
        )
        return TableRelease(
            release_dir,
            self.spark.read.schema(reordered_df.schema).parquet(release_dir),
        )

    def publish_table(self, table: str, release: TableRelease) -> None:
        """Point a table at a release. An existing table must have been created by this method."""
        name = f"{self.name}.{table}"
        location_sql = _text(release.folder)
        df = release.rows
        if self.spark.catalog.tableExists(name):
            is_external = self.spark.catalog.getTable(name).tableType == "EXTERNAL"
            if not is_external or self.read(table).dtypes != df.dtypes:
                raise ValueError(
                    f"{name} exists in another form; drop or rename it first"
                )
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location_sql}")
            return
        columns_ddl = ", ".join(map(" ".join, df.dtypes))
        storage_ddl = (
            f"USING parquet PARTITIONED BY ({df.columns[-1]}) LOCATION {location_sql}"
        )
        # Catalog-managed partitions would keep their old paths when the table location changes.
        previous_setting = self.spark.conf.get(MANAGE_PARTITIONS_SETTING)
        self.spark.conf.set(MANAGE_PARTITIONS_SETTING, "false")
        try:
            self.spark.sql(f"CREATE TABLE {name} ({columns_ddl}) {storage_ddl}")
        finally:
            self.spark.conf.set(MANAGE_PARTITIONS_SETTING, previous_setting)

    def publish_view(self, view: str, query: str) -> None:
        """Create or update a view. The query must not reference temporary views."""
        name = f"{self.name}.{view}"
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {name} AS {query}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
