"""Versioned Parquet tables with atomic commits."""

import posixpath
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.functions.sql import (
    day_literal,
    in_date_range,
    create_empty_df,
    is_in_literals,
)
from closebell.session import run_concurrently
from closebell.sources import files
from closebell.sources.versions import VersionStore
from closebell.sources.workspace import materialize

DAY_PARTITION_COLUMN = "stored_day"
SUBSET_PARTITION_COLUMN = "stored_subset"


class Table:
    """A table made up of bulk files from its last full write and day partitions written since.

    Replacing days writes only those partitions and removes them from the bulk's day list. Reads
    prune day partitions, but scan all bulk files if any requested day is stored there.
    Files are never modified or deleted, so a DataFrame from ``read`` remains a valid snapshot
    after later writes and can be used as input to the next version.

    Every write accepts keyword ``notes``, metadata committed atomically with the data. Jobs record
    their progress there so that it stays consistent with the data after a failure.
    """

    starts_in_bulk = True

    def __init__(
        self, spark: SparkSession, location: str, day_column: str | None = None
    ):
        self.spark = spark
        self.location = location
        self._day_column = day_column
        self._versions = VersionStore(spark, location)

    @property
    def day_column(self) -> str | None:
        """The date or timestamp column to partition by. Defaults to the one in the manifest."""
        return self._day_column or self._versions.current().get("day_column")

    @property
    def day(self) -> str:
        """The SQL expression for a row's partition date."""
        if self.day_column is None:
            raise ValueError(f"The table at {self.location} has no day column")
        return f"CAST({self.day_column} AS date)"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._versions.current())

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata, with the latest value for each key."""
        return self._versions.current().get("notes", {})

    def create(self, schema: StructType, adopt: str | None = None) -> None:
        """Create the table if missing, optionally registering the ``adopt`` files in place."""
        if not self.exists():
            external_path = files.qualify_path(self.spark, adopt) if adopt else None
            self._publish({}, schema, {}, bulk=external_path, bulk_days=None, days={})

    def read(self, since: date | None = None, before: date | None = None) -> DataFrame:
        """Read the table, optionally from ``since`` (inclusive) to ``before`` (exclusive)."""

        def is_in_range(day: date) -> bool:
            return (not since or day >= since) and (not before or day < before)

        condition = (
            in_date_range(self.day, since, before) if since or before else "true"
        )
        return self._scan(is_in_range, condition)

    def read_after(self, day: date) -> DataFrame:
        """Read the rows dated after ``day``."""
        return self.read(since=day + timedelta(days=1))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days."""
        return self._scan(
            lambda day: day in days, is_in_literals(self.day, map(day_literal, days))
        )

    def statement(self) -> str:
        """Return SQL for the current snapshot. It references only files, so it runs in any session."""
        manifest = self._state()
        dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(manifest["schema"])
        }
        select_list = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes.items()
        )
        null_columns = ", ".join(f"NULL AS {name}" for name in dtypes)
        bulk_path, condition, partition_paths = self._files(
            manifest, lambda day: True, "true"
        )
        sources = (
            [f"{self._file_source(bulk_path)} WHERE {condition}"] if bulk_path else []
        )
        if partition_paths:
            relative_paths = ",".join(
                path.removeprefix(f"{self.location}/") for path in partition_paths
            )
            sources.append(self._file_source(f"{self.location}/{{{relative_paths}}}"))
        sources = sources or [f"(SELECT {null_columns}) WHERE false"]
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM {source}" for source in sources
        )

    def row_count(self) -> int:
        """Return the number of rows."""
        return self.read().count()

    def days_of(self, rows: DataFrame) -> set[date]:
        """Collect the distinct days in ``rows``. Dates are low-cardinality, so this is safe."""
        return {row[0] for row in rows.selectExpr(self.day).distinct().collect()}

    def last_day(self) -> date | None:
        """Return the latest day with data, or None if there is none or finding it needs a scan."""
        manifest = self._state()
        days = [*manifest["days"], *(manifest["bulk_days"] or ())]
        return date.fromisoformat(max(days)) if days else None

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table, preserving the input's ordering and partitioning."""
        manifest = self._versions.current()
        part = self._versions.new_part()
        rows.write.parquet(self._versions.path(part), compression=files.CODEC)
        notes |= self._describe(self._versions.path(part))
        self._publish(manifest, rows.schema, notes, bulk=part, bulk_days=None, days={})

    def overwrite_by_day(
        self,
        rows: DataFrame,
        sort_by: str | None = None,
        finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        *,
        in_order: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the table, partitioning by day so that later reads can prune partitions.

        With ``sort_by``, rows are written newest day first and sorted by that column within a day.
        ``finish`` is a final transform applied after the shuffle, so data it adds is not shuffled.
        Set ``in_order`` to skip rebalancing when the input is already ordered by day.
        """
        manifest = self._versions.current()
        part = self._versions.new_part()
        partitioned_df = self._dated(rows, in_order or bool(sort_by))
        if sort_by:
            partitioned_df = partitioned_df.repartitionByRange(
                F.desc(DAY_PARTITION_COLUMN), sort_by
            )
        rows = finish(partitioned_df.drop(DAY_PARTITION_COLUMN))
        dated_df = self._dated(rows, in_order=True)
        if sort_by:
            dated_df = dated_df.sortWithinPartitions(DAY_PARTITION_COLUMN, sort_by)
        written_days = sorted(self._write_by_day(dated_df, part), reverse=True)
        notes |= self._describe(self._versions.path(part))
        days = {str(day): [part] for day in written_days}
        self._publish(manifest, rows.schema, notes, bulk=None, bulk_days=[], days=days)

    def overwrite_with_subsets(
        self, rows: DataFrame, column: str, subsets: Mapping[str, "Table"], **notes: Any
    ) -> None:
        """Overwrite this table, and each subset table with the rows whose ``column`` is its key.

        A single write populates them all, since each subset references a partition of this table.
        """
        manifest = self._versions.current()
        part = self._versions.new_part()
        output_dir = self._versions.path(part)
        writer = rows.withColumn(
            SUBSET_PARTITION_COLUMN, F.col(column)
        ).write.partitionBy(SUBSET_PARTITION_COLUMN)
        writer.parquet(output_dir, compression=files.CODEC)
        dependents = [
            posixpath.relpath(table.location, self.location)
            for table in subsets.values()
        ]
        self._publish(
            manifest,
            rows.schema,
            notes,
            bulk=part,
            bulk_days=None,
            days={},
            users=dependents,
        )
        for value, table in subsets.items():
            subset_dir = f"{output_dir}/{SUBSET_PARTITION_COLUMN}={value}"
            bulk = (
                posixpath.relpath(subset_dir, table.location)
                if files.exists(self.spark, subset_dir)
                else None
            )
            subset_manifest = table._versions.current()
            table._publish(
                subset_manifest, rows.schema, notes, bulk=bulk, bulk_days=None, days={}
            )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows to their day partitions."""
        self._replace(lambda day: False, rows, notes)

    def replace_days(
        self,
        days: Collection[date],
        rows: DataFrame,
        *,
        in_order: bool = False,
        **notes: Any,
    ) -> None:
        """Atomically delete the existing rows for ``days`` and append ``rows``.

        Unless ``in_order`` marks the input as ordered by day, it is rebalanced, which splits a
        large day across many tasks and writes a small day as a single file.
        """
        self._replace(lambda day: day in days, rows, notes, in_order)

    def replace_since(self, since: date, rows: DataFrame, **notes: Any) -> None:
        """Atomically delete the existing rows dated on or after ``since`` and append ``rows``."""
        self._replace(lambda day: day >= since, rows, notes)

    def fold_in(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Write ``merge_fn(existing_df, rows)``, or just ``rows`` if the table has no data yet.

        A table with a day column reads and rewrites only the days present in ``rows``.
        """
        if self._is_blank():
            self.overwrite(self._conformed(rows), **notes)
        elif self.day_column is None:
            self.overwrite(merge_fn(self.read(), materialize(rows)), **notes)
        else:
            rows = materialize(rows)
            days = self.days_of(rows)
            if days or notes:
                self.replace_days(days, merge_fn(self.read_days(days), rows), **notes)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **notes: Any) -> None:
        """Upsert rows by ``keys``. An update must not move a key to a different day."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df.select(*keys), list(keys), "left_anti")
            )

        self.fold_in(rows, merge_by_key, **notes)

    def scattered_days(self) -> set[date]:
        """Return the days that need compaction: those in bulk files or in multiple directories."""
        manifest = self._state()
        fragmented_days = [
            day for day, parts in manifest["days"].items() if len(parts) > 1
        ]
        return set(
            map(date.fromisoformat, [*fragmented_days, *self._bulk_days(manifest)])
        )

    def compact(self) -> None:
        """Rewrite each day stored in bulk files or multiple directories as a single partition."""
        if days := self.scattered_days():
            self.replace_days(days, self.read_days(days))

    def unused_folders(self) -> list[str]:
        """List directories used only by old versions or uncommitted writes, for a retention job."""
        manifest = self._state()
        referenced_parts = {manifest["bulk"]}.union(*manifest["days"].values())
        for dependent in manifest.get("users", ()):
            shared_path = (
                VersionStore(self.spark, self._versions.path(dependent))
                .current()
                .get("bulk")
                or ""
            )
            referenced_parts.update(shared_path.split("/"))
        return [
            self._versions.path(part)
            for part in self._versions.parts()
            if part not in referenced_parts
        ]

    def _state(self) -> dict[str, Any]:
        manifest = self._versions.current()
        if not manifest:
            raise FileNotFoundError(f"No table has been created at {self.location}")
        return manifest

    def _is_blank(self) -> bool:
        manifest = self._versions.current()
        return not manifest or not (manifest["bulk"] or manifest["days"])

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Validate and reorder columns to match the schema, which only an overwrite may change."""
        self.create(rows.schema)
        schema = StructType.fromJson(self._state()["schema"])
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            expected = schema.simpleString()
            actual = rows.schema.simpleString()
            raise ValueError(
                f"The table at {self.location} holds {expected}, not {actual}"
            )
        return rows.selectExpr(*schema.names)

    def _bulk_days(self, manifest: dict) -> list[str]:
        """List the bulk's days, computed on the first partial write while it still holds all rows."""
        if manifest["bulk"] and manifest["bulk_days"] is None:
            return sorted(day.isoformat() for day in self.days_of(self.read()))
        return manifest["bulk_days"] or []

    def _replace(
        self,
        is_replaced: Callable[[date], bool],
        rows: DataFrame,
        notes: dict,
        in_order: bool = False,
    ) -> None:
        rows = self._conformed(rows)
        if self.starts_in_bulk and self._is_blank():
            self.overwrite(rows, **notes)
            return

        def is_retained(day: str) -> bool:
            return not is_replaced(date.fromisoformat(day))

        manifest = self._state()
        part = self._versions.new_part()
        written_days, bulk_days = run_concurrently(
            self.spark,
            lambda: self._write_by_day(self._dated(rows, in_order), part),
            lambda: list(filter(is_retained, self._bulk_days(manifest))),
        )
        days = {
            day: parts for day, parts in manifest["days"].items() if is_retained(day)
        }
        days |= {str(day): [*days.get(str(day), []), part] for day in written_days}
        bulk = manifest["bulk"] if bulk_days else None
        notes = notes | self._describe(self._versions.path(part), is_replaced)
        self._publish(
            manifest, rows.schema, notes, bulk=bulk, bulk_days=bulk_days, days=days
        )

    def _describe(
        self, output_dir: str, is_replaced: Callable[[date], bool] | None = None
    ) -> dict:
        """Return extra commit metadata for a write. ``is_replaced`` is None for a full overwrite."""
        return {}

    def _dated(self, rows: DataFrame, in_order: bool) -> DataFrame:
        dated_df = rows.withColumn(DAY_PARTITION_COLUMN, F.expr(self.day))
        return (
            dated_df if in_order else dated_df.hint("rebalance", DAY_PARTITION_COLUMN)
        )

    def _write_by_day(self, dated_df: DataFrame, part: str) -> list[date]:
        output_dir = self._versions.path(part)
        dated_df.write.partitionBy(DAY_PARTITION_COLUMN).parquet(
            output_dir, compression=files.CODEC
        )
        entries = (
            name.partition("=") for name in files.list_dir(self.spark, output_dir)
        )
        return [
            date.fromisoformat(day)
            for column, _, day in entries
            if column == DAY_PARTITION_COLUMN
        ]

    def _publish(
        self, manifest: dict, schema: StructType, notes: dict, **layout: Any
    ) -> None:
        merged_notes = {**manifest.get("notes", {}), **notes}
        table_definition = {"schema": schema.jsonValue(), "day_column": self.day_column}
        self._versions.publish(
            manifest, notes=merged_notes, **table_definition, **layout
        )

    def _scan(self, day_filter: Callable[[date], bool], condition: str) -> DataFrame:
        """Read the matching days. SQL ``condition`` filters bulk files whose days are unknown."""
        manifest, scans = self._state(), []
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(schema)
        bulk_path, condition, partition_paths = self._files(
            manifest, day_filter, condition
        )
        if bulk_path:
            scans.append(
                reader.parquet(bulk_path)
                .drop(SUBSET_PARTITION_COLUMN)
                .filter(condition)
            )
        if partition_paths:
            scans.append(reader.parquet(*partition_paths))
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else create_empty_df(self.spark, schema)
        )

    def _files(
        self, manifest: dict, day_filter: Callable[[date], bool], condition: str
    ) -> tuple[str | None, str, list[str]]:
        """Return the bulk path (None if not needed), its row filter, and the day partition paths."""
        if manifest["bulk_days"] is not None:
            matching_days = [
                day
                for day in manifest["bulk_days"]
                if day_filter(date.fromisoformat(day))
            ]
            condition = is_in_literals(self.day, map(day_literal, matching_days))
        needs_bulk = manifest["bulk"] and condition != "false"
        partition_paths = [
            f"{self._versions.path(part)}/{DAY_PARTITION_COLUMN}={day}"
            for day, parts in manifest["days"].items()
            for part in parts
            if day_filter(date.fromisoformat(day))
        ]
        return (
            self._versions.path(manifest["bulk"]) if needs_bulk else None,
            condition,
            partition_paths,
        )

    def _file_source(self, path: str) -> str:
        return f"parquet.`{files.qualify_path(self.spark, path).replace('`', '``')}`"
