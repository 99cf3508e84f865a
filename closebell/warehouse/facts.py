"""Fact tables: snapshots with a serial id, partitioned by ``extracted_at`` date."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell import schemas
from closebell.functions.sql import summarize, time_literal, with_sql
from closebell.sources.tables import Table


@dataclass(frozen=True)
class FactKind:
    """The table names, schema and column names specific to price or index facts."""

    table_name: str
    buffer_name: str
    schema: StructType
    id: str
    entity: str
    value: str


PRICE_FACTS = FactKind(
    table_name="fact_stock_prices",
    buffer_name="buffer_stock_prices",
    schema=schemas.PRICES,
    id="fact_id",
    entity="symbol",
    value="price",
)
INDEX_FACTS = FactKind(
    table_name="fact_sector_indices",
    buffer_name="buffer_sector_indices",
    schema=schemas.INDICES,
    id="sector_id",
    entity="index_name",
    value="index_value",
)
FACT_KINDS = (PRICE_FACTS, INDEX_FACTS)


@dataclass(frozen=True)
class Batch:
    """Incoming fact rows and their statistics. The timestamps are None for an empty batch."""

    rows: DataFrame
    id: str
    count: int
    days: list[date]
    lowest_id: int
    first_at: datetime | None
    last_at: datetime | None

    @classmethod
    def of(cls, df: DataFrame, kind: FactKind) -> "Batch":
        """Build a batch and compute its statistics. Row ids must be unique."""
        stats = df.selectExpr(
            "count(*)",
            "collect_set(date(extracted_at))",
            f"coalesce(min({kind.id}), {2**63 - 1})",
            "min(extracted_at)",
            "max(extracted_at)",
        )
        return cls(df, kind.id, *stats.first())

    @property
    def may_share_id(self) -> str:
        """A SQL predicate for rows whose id could be in this batch.

        Ids are serial, so it prunes most files of a table with a long history.
        """
        return f"{self.id} >= {self.lowest_id}"

    def twins_in(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows whose id matches a row in this batch."""
        return stored.filter(self.may_share_id).join(
            self.rows.select(self.id), self.id, "left_semi"
        )

    def laid_over(self, stored: DataFrame) -> DataFrame:
        """Return ``stored`` with this batch's rows upserted by id."""
        return stored.join(self.rows.select(self.id), self.id, "left_anti").unionByName(
            self.rows
        )


@dataclass(frozen=True)
class PullResult:
    """The result of an incremental load. ``new_watermark`` is None if no rows were copied."""

    rows: int
    old_watermark: datetime | None
    new_watermark: datetime | None


class Extent(NamedTuple):
    """Statistics for one date partition, and the table ``version`` that last wrote to it."""

    rows: int
    highest_id: int
    last_at: str
    version: int

    def plus(self, other: "Extent") -> "Extent":
        """Return the combined statistics of both sets of rows."""
        return Extent(self.rows + other.rows, *map(max, self[1:], other[1:]))


class FactTable(Table):
    """A stored fact table. Each change rewrites only the affected partitions and is safe to retry.

    Every write records each day's ``Extent`` in the table metadata, so the watermark, maximum id,
    row count and partitions that may contain an id are known without scanning data files.
    """

    # Spark cannot skip Parquet files by TIMESTAMP_NTZ, so pruning needs a directory per day.
    starts_in_bulk = False

    def __init__(self, spark: SparkSession, location: str, kind: FactKind):
        super().__init__(spark, location, day_column="extracted_at")
        self.kind = kind
        self._adopted: dict[str, Extent] | None = None

    def extents(self) -> dict[str, Extent]:
        """Return per-day statistics. External files are scanned once to compute them."""
        if (stored_stats := self.notes().get("extents")) is not None:
            return {day: Extent(*values) for day, values in stored_stats.items()}
        if self._adopted is None:
            self._adopted = self._measure(self.read(), version=0)
        return self._adopted

    def note_extents(self) -> None:
        """Save the statistics of external files now instead of on the first write."""
        if "extents" not in self.notes():
            self._publish(self._state(), self.kind.schema, {"extents": self.extents()})

    def row_count(self) -> int:
        """Return the total row count."""
        return sum(stats.rows for stats in self.extents().values())

    def watermark(self) -> datetime | None:
        """Return the latest timestamp, or None for an empty table."""
        timestamps = (
            datetime.fromisoformat(stats.last_at) for stats in self.extents().values()
        )
        return max(timestamps, default=None)

    def revision_before(self, day: date) -> list[int]:
        """Return a revision token that changes whenever a partition before ``day`` is written."""
        earlier = [
            stats for partition, stats in self.extents().items() if partition < str(day)
        ]
        return [len(earlier), max((stats.version for stats in earlier), default=0)]

    def twins_of(self, batch: Batch) -> DataFrame:
        """Return the stored rows whose id matches a row in the batch."""
        return batch.twins_in(self.read_days(self._days_reaching(batch.lowest_id)))

    def highest_id(self) -> int:
        """Return the maximum id ever stored, including purged and replaced rows."""
        max_ids = [stats.highest_id for stats in self.extents().values()]
        return max([*max_ids, self.notes().get("highest_id", 0)])

    def load_days(
        self, days: Collection[date], records: DataFrame, id_offset: int = 0
    ) -> None:
        """Overwrite ``days`` with validated feed records, assigning previously unused ids."""
        if days:
            max_id = max(self.highest_id(), id_offset)
            facts = to_fact_rows(records, self.kind, max_id)
            self.replace_days(days, facts, in_order=True, highest_id=max_id)

    def merge(self, batch: Batch, also_remove: str = "false") -> None:
        """Upsert the batch by id, replacing matching rows in any partition.

        Stored rows that match ``also_remove`` are also deleted from the rewritten partitions.
        """
        if batch.count:
            days = set(batch.days)
            if candidate_days := self._days_reaching(batch.lowest_id) - days:
                days |= self.days_of(batch.twins_in(self.read_days(candidate_days)))
            stored = self.read_days(days).filter(f"NOT ({also_remove})")
            self.replace_days(days, batch.laid_over(stored))

    def pull(self, source: DataFrame) -> PullResult:
        """Incrementally load source rows at or after this table's watermark, replacing the overlap.

        Stored rows are deleted if their id or timestamp appears in the batch. No stored timestamp
        is after the watermark and no batch timestamp is before it, so only the batch's earliest
        timestamp can overlap.
        """
        old_watermark = self.watermark()
        batch = Batch.of(filter_since_watermark(source, old_watermark), self.kind)
        self.merge(batch, also_remove=f"extracted_at = {time_literal(batch.first_at)}")
        return PullResult(batch.count, old_watermark, batch.last_at)

    def purge_through(self, watermark: datetime | None) -> None:
        """Delete rows at or before the watermark. Do nothing if it is None."""
        if watermark:
            recent = self.read(since=watermark.date())
            remaining = recent.filter(f"extracted_at > {time_literal(watermark)}")
            self.overwrite(remaining, highest_id=self.highest_id())

    def _days_reaching(self, min_id: int) -> set[date]:
        day_stats = self.extents().items()
        return {
            date.fromisoformat(day)
            for day, stats in day_stats
            if stats.highest_id >= min_id
        }

    def _measure(self, df: DataFrame, version: int) -> dict[str, Extent]:
        by_day = summarize(
            with_sql(df, day=self.day),
            ["day"],
            rows="count(*)",
            highest_id=f"max({self.kind.id})",
            last_at="string(max(extracted_at))",
        )
        return {str(day): Extent(*values, version) for day, *values in by_day.collect()}

    def _bulk_days(self, state: dict) -> list[str]:
        days_unknown = state["bulk"] and state["bulk_days"] is None
        return sorted(self.extents()) if days_unknown else super()._bulk_days(state)

    def _describe(
        self, path: str, is_replaced: Callable[[date], bool] | None = None
    ) -> dict:
        written = self.spark.read.schema(self.kind.schema).parquet(path)
        day_stats = self._measure(
            written, self._versions.current().get("version", 0) + 1
        )
        for day, existing in self.extents().items() if is_replaced else ():
            if not is_replaced(date.fromisoformat(day)):
                day_stats[day] = (
                    existing.plus(day_stats[day]) if day in day_stats else existing
                )
        return {"extents": day_stats}


def to_fact_rows(records: DataFrame, kind: FactKind, id_offset: int) -> DataFrame:
    """Convert validated feed records to fact rows, using the run time as ``extracted_at``.

    New ids increase in feed order. Like a database sequence they can have gaps, which lets each
    task number its partition of the sorted records independently. The sort is a total order, so a
    retried task assigns the same ids.
    """
    numbered = records.orderBy("run_at", "page_id", "record_no").withColumns(
        {
            kind.id: F.monotonically_increasing_id() + id_offset + 1,
            "extracted_at": F.col("run_at"),
        }
    )
    return numbered.selectExpr(*kind.schema.names)


def filter_since_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the fact rows at or after the watermark, or all rows if it is None."""
    return df.filter(f"extracted_at >= {time_literal(watermark)}") if watermark else df
