"""Skew-resistant row-based window functions over series of any length.

A standard window sends each key to one task, which creates a straggler when a stock that is
polled all day holds a third of the table. This module splits long series into consecutive
chunks. Each chunk also receives copies of the few adjacent rows that its window frames need, and
drops them once the window is computed. The result is identical to that of the standard window.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.operators.sampling import hash_sample
from closebell.sources.workspace import materialize

MIN_CHUNK_ROWS_SETTING = "spark.closebell.series.minPieceRows"
MIN_CHUNK_ROWS = 20_000
TASK_ROWS_SETTING = "spark.closebell.series.taskRows"
TASK_ROWS = 250_000
CHUNKS_PER_PARTITION = 16
MAX_CHUNKS = 20_000
SAMPLES_PER_MIN_CHUNK = 200
MAX_SAMPLES_PER_CHUNK = 1_000
CHUNK_COLUMN = "_piece"


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Return the partition count needed to sort in memory, or None if the session's is enough.

    Adaptive execution coalesces a window's small partitions but never splits large ones, so with
    a fixed partition count every sort of a growing table would eventually spill to disk.
    """
    conf = df.sparkSession.conf
    required = math.ceil(df.count() / int(conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))
    return (
        required if required > int(conf.get("spark.sql.shuffle.partitions")) else None
    )


@dataclass(frozen=True)
class SeriesSpec:
    """Series partitioned by ``key`` (nulls form one series) and totally ordered by ``order``.

    ``serial`` names a high-cardinality column. Rows are sampled by its hash, and chunk boundaries
    are chosen from the sample, so finding them reads only a few columns and shuffles very little
    data. ``partitions`` overrides the session's shuffle partition count.
    """

    key: str
    order: tuple[str, ...]
    serial: str
    partitions: int | None = None

    def with_window(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
        unjoined: DataFrame | None = None,
    ) -> DataFrame:
        """Add window columns that use at most ``before`` preceding and ``after`` following rows.

        If ``df`` is the result of left joins, chunk boundaries can be computed from the pre-join
        rows, ``unjoined``, which must be totally ordered by the leading ``order`` columns they have.
        """
        source_df = df if unjoined is None else unjoined
        prefix_spec = replace(
            self, order=tuple(name for name in self.order if name in source_df.columns)
        )
        chunked_df = prefix_spec.split(df, before, after, source_df)
        if chunked_df is None:
            unchunked_df = self.distribute(df, self.key) if self.partitions else df
            return unchunked_df.withColumns(build_columns(self.window()))
        windowed_df = chunked_df.withColumns(build_columns(self.window(CHUNK_COLUMN)))
        return windowed_df.filter(f"{CHUNK_COLUMN} = _home").drop(CHUNK_COLUMN, "_home")

    def window(self, *partition_cols: str) -> WindowSpec:
        """Return the ordered window partitioned by the key and any extra ``partition_cols``."""
        return Window.partitionBy(self.key, *partition_cols).orderBy(*self.order)

    def distribute(self, df: DataFrame, *cols: str) -> DataFrame:
        """Repartition by ``cols``, using ``partitions`` as the partition count if it is set."""
        return (
            df.repartition(self.partitions, *cols)
            if self.partitions
            else df.repartition(*cols)
        )

    def split(
        self,
        df: DataFrame,
        before: int = 0,
        after: int = 0,
        source_df: DataFrame | None = None,
    ) -> DataFrame | None:
        """Return the result of ``pieces``, repartitioned by key and ``CHUNK_COLUMN``."""
        chunked_df = self.pieces(df, before, after, source_df)
        # Without this, a window would reuse an earlier join's partitioning by the key alone.
        return (
            None
            if chunked_df is None
            else self.distribute(chunked_df, self.key, CHUNK_COLUMN)
        )

    def pieces(
        self,
        df: DataFrame,
        before: int = 0,
        after: int = 0,
        source_df: DataFrame | None = None,
    ) -> DataFrame | None:
        """Add ``CHUNK_COLUMN`` to each row, or return None if no series is long enough to split.

        A row appears in its own chunk, ``_home``, and in any adjacent chunk whose frames need it.
        """
        boundaries_df = self._choose_cuts(
            df if source_df is None else source_df, before, after
        )
        if boundaries_df is None:
            return None
        position = F.col("_at")
        chunk = F.col("_home")
        boundaries = boundaries_df.scalar()
        assigned_df = df.withColumns({"_at": self._position(), "_home": F.lit(0)})
        # Binary search for the number of chunk boundaries at or before each row.
        for bit in reversed(
            range(boundaries_df.selectExpr("size(cuts)").first()[0].bit_length())
        ):
            is_reached = F.get(boundaries, chunk + (2**bit - 1))["at"] <= position
            assigned_df = assigned_df.withColumn(
                "_home", F.when(is_reached, chunk + 2**bit).otherwise(chunk)
            )
        first = F.when(
            position <= F.get(boundaries, chunk - 1)["reach_ahead"], chunk - 1
        ).otherwise(chunk)
        last = F.when(
            position >= F.get(boundaries, chunk)["reach_back"], chunk + 1
        ).otherwise(chunk)
        return assigned_df.withColumns(
            {"_first": first if after else chunk, "_last": last}
        ).selectExpr(
            *df.columns, "_home", f"explode(sequence(_first, _last)) AS {CHUNK_COLUMN}"
        )

    def _position(self) -> Column:
        return F.struct(self.key, *self.order)

    def _choose_cuts(self, df: DataFrame, before: int, after: int) -> DataFrame | None:
        """Return one materialized row with ``cuts``, the sorted array of chunk start positions.

        A chunk is a fraction of a shuffle partition, and only series that fill two chunks are
        split. This limits the number of boundaries to about ``MAX_CHUNKS`` for any input.
        """
        conf = df.sparkSession.conf
        min_rows = int(conf.get(MIN_CHUNK_ROWS_SETTING, str(MIN_CHUNK_ROWS)))
        num_partitions = self.partitions or int(
            conf.get("spark.sql.shuffle.partitions")
        )
        num_chunks = min(CHUNKS_PER_PARTITION * num_partitions, MAX_CHUNKS)
        fraction = min(1.0, SAMPLES_PER_MIN_CHUNK / min_rows)
        columns = dict.fromkeys([self.key, *self.order, self.serial])
        sample_df = hash_sample(df, [self.serial], fraction).select(*columns).persist()
        try:
            counts_df = sample_df.groupBy(self.key).count()
            total, max_count = counts_df.selectExpr(
                "nvl(sum(count), 0)", "nvl(max(count), 0)"
            ).first()
            samples_per_chunk = max(
                round(min_rows * fraction), total // num_chunks, before, after
            )
            if max_count < 2 * samples_per_chunk:
                return None
            step = max(min(samples_per_chunk, MAX_SAMPLES_PER_CHUNK), before, after)
            subsample_df = hash_sample(
                sample_df, [self.serial], fraction * step / samples_per_chunk
            )
            return self._cuts_at_every(step, subsample_df, before, after)
        finally:
            sample_df.unpersist()

    def _cuts_at_every(
        self, step: int, sample_df: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Select a chunk boundary and its overlap range every ``step`` sampled rows.

        Samples are actual rows, so an offset of ``before`` samples covers at least as many rows.
        """
        window = self.window()
        candidates_df = sample_df.select(
            self._position().alias("at"),
            F.lag(self._position(), before).over(window).alias("reach_back"),
            F.lead(self._position(), after).over(window).alias("reach_ahead"),
            (F.row_number().over(window) - 1).alias("earlier"),
        )
        is_boundary = (
            f"earlier > 0 AND earlier % {step} = 0 AND reach_ahead IS NOT NULL"
        )
        boundaries_expr = (
            "sort_array(collect_list(struct(at, reach_back, reach_ahead))) AS cuts"
        )
        return materialize(
            candidates_df.filter(is_boundary).selectExpr(boundaries_expr)
        )
