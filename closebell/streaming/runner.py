"""Helpers for running streaming queries that write micro-batches to tables.

On restart, Spark replays the last uncommitted batch. Every job here is either idempotent, or
commits the batch id atomically with its rows and skips the batch on replay.

No job uses a watermark, because late rows must never be dropped. State that would therefore
grow without bound in Spark's state store is kept in date-partitioned tables instead, where a
batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from closebell.sources.tables import Table
from closebell.sources.workspace import temporary_steps


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval such as ``"1 minute"``, the query processes all available data and stops.
    A checkpoint is tied to the tables its query writes: keep or delete them together.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer with the checkpoint and trigger configured, but no sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch and its id, then delete its temporary files."""

        def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps():
                process_batch(batch_df, batch_id)

        return (
            self.writer(stream)
            .outputMode(mode)
            .foreachBatch(process_and_clean_up)
            .start()
        )

    def mirror(
        self, aggregate: DataFrame, table: Table, keys: Sequence[str]
    ) -> StreamingQuery:
        """Keep a table in sync with a streaming aggregate by upserting the changed groups."""
        table.create(aggregate.schema)
        return self.start(
            aggregate, lambda batch_df, _: table.upsert(batch_df, keys), "update"
        )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether a write with the metadata ``batch=batch_id`` was committed to the table.

    Spark replays only the last batch. A table that is ahead of the stream belongs to another
    checkpoint, so this raises an error rather than skipping or duplicating rows.
    """
    last_batch_id = table.notes().get("batch", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.location} is at batch {last_batch_id}, its stream at {batch_id}"
        )
    return last_batch_id == batch_id


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
