"""Quarantine table that stores unreadable pages and rejected records for inspection."""

from pyspark.sql import DataFrame, SparkSession

from closebell.feeds.pages import PagedFeed
from closebell.sources.tables import Table


class Quarantine(Table):
    """One row per rejected record, and one with a null ``record_no`` per unreadable page."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, day_column="run_at")

    def admit(self, entries: DataFrame, feed: PagedFeed) -> None:
        """Upsert a feed's invalid entries. Reprocessing a page does not create duplicates."""
        invalid_df = entries.filter("faults IS NOT NULL").selectExpr(
            "feed",
            "page_id",
            "record_no",
            "run_at",
            f"{feed.columns[0]} AS entity",
            "faults",
            "content",
        )
        self.upsert(invalid_df, ["feed", "page_id"])
