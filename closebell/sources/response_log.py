"""Store exchange responses as JSON Lines, with a manifest of each run's requested page count."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebell.functions.sql import create_empty_df, summarize, with_sql
from closebell.schemas import FEED_TABLES, INPUT_TABLES, build_schema
from closebell.session import map_concurrently
from closebell.sources import files

RUNS = "runs"
SCHEMAS = {
    **INPUT_TABLES,
    RUNS: build_schema(run_at="timestamp_ntz", asked_pages="long"),
}
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "maxStringLen": 2**31 - 1,
    "mode": "FAILFAST",
}


class ResponseLog:
    """A landing directory with one JSON line per response, partitioned by feed and day::

        runs/day=2026-05-26/*.json           {"run_at": ..., "asked_pages": 214}
        trade_feed/day=2026-05-26/*.json     {"page_id": 7, "run_at": ..., "http_status": 200, ...}
        sector_feed/day=2026-05-26/*.json
        company_feed/day=2026-05-29/*.json

    Each line has the columns of the feed's Parquet table, with the raw body as a string. Unlike a
    file per response, this keeps the file count low, makes files splittable, and reveals when a
    run's last page, or all of its pages, never arrived. A malformed line fails the job.
    Partitions for days before ``since`` are not scanned.
    """

    def __init__(self, spark: SparkSession, location: str, since: date | None = None):
        self.spark = spark
        self.location = location
        self.since = since or date.min

    def land_runs(
        self, trades_df: DataFrame, sectors_df: DataFrame, lookups_df: DataFrame
    ) -> None:
        """Record runs from all of their requests, including unanswered ones. Safe to retry.

        Run manifests are written first, so pages lost to an interrupted write can be detected.
        """
        trade_ids_df, sector_ids_df = (
            pages_df.select("run_at", "page_id").distinct()
            for pages_df in (trades_df, sectors_df)
        )
        self._add(
            RUNS,
            summarize(
                trade_ids_df.union(sector_ids_df), ["run_at"], asked_pages="count(*)"
            ),
        )
        map_concurrently(
            self.spark, self.land, FEED_TABLES, (trades_df, sectors_df, lookups_df)
        )

    def land(self, feed: str, responses_df: DataFrame) -> None:
        """Append responses to a feed, including late arrivals. Timed-out requests are skipped."""
        self._add(feed, responses_df.filter("http_status IS NOT NULL"))

    def read(self, table: str) -> DataFrame:
        """Read a feed's landed responses with the same columns as its Parquet table."""
        table_dir = posixpath.join(self.location, table)
        partition_paths = [
            f"{table_dir}/{entry}"
            for entry in files.list_dir(self.spark, table_dir)
            if entry.startswith("day=") and entry >= f"day={self.since}"
        ]
        reader = self.spark.read.schema(SCHEMAS[table]).options(**JSON_OPTIONS)
        return (
            reader.json(partition_paths)
            if partition_paths
            else create_empty_df(self.spark, SCHEMAS[table])
        )

    def asked_pages(self) -> DataFrame:
        """Return the requested page count per ``run_at``, across both paginated feeds."""
        if not files.exists(self.spark, posixpath.join(self.location, RUNS)):
            raise FileNotFoundError(f"No runs are noted at {self.location}")
        return summarize(self.read(RUNS), ["run_at"], asked_pages="max(asked_pages)")

    def _add(self, table: str, df: DataFrame) -> None:
        ts_column = "fetched_at" if table == "company_feed" else "run_at"
        dated_df = with_sql(df.select(*SCHEMAS[table].names), day=f"date({ts_column})")
        writer = (
            dated_df.hint("rebalance", "day")
            .write.partitionBy("day")
            .options(**JSON_OPTIONS)
        )
        writer.mode("append").json(posixpath.join(self.location, table))
