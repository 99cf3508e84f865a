"""Run-length encoding of a series into spans of unchanged values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.sql import summarize, with_sql
from closebell.operators.series import CHUNK_COLUMN, SeriesSpec


def collapse_runs(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row per run.

    ``time_col`` must totally order each key's rows. ``span_start`` is the run's start time,
    ``span_end`` is the next run's start time or null, and ``span_rows`` is the run's row count.
    Long series are collapsed chunk by chunk. Only a chunk's first and last spans can cross a
    chunk boundary, so only those are grouped together for the final merge.
    """
    chunked_df = SeriesSpec(key, (time_col,), serial=time_col).split(df)
    partition_cols = [key] if chunked_df is None else [key, CHUNK_COLUMN]
    row_spans_df = (df if chunked_df is None else chunked_df).select(
        *partition_cols,
        F.struct(*value_cols).alias("_values"),
        F.col(time_col).alias("span_start"),
        F.lit(None).cast(df.schema[time_col].dataType).alias("span_end"),
        F.lit(1).alias("span_rows"),
    )
    spans_df = _merge_adjacent_spans(row_spans_df, partition_cols)
    if chunked_df is not None:
        prev_start = F.lag("span_start").over(
            Window.partitionBy(*partition_cols).orderBy("span_start")
        )
        is_interior = prev_start.isNotNull() & F.col("span_end").isNotNull()
        tagged_df = spans_df.withColumn(
            "_inner", F.when(is_interior, F.col("span_start"))
        )
        spans_df = _merge_adjacent_spans(tagged_df, [key, "_inner"])
    return spans_df.select(key, "span_start", "span_end", "_values.*", "span_rows")


def _merge_adjacent_spans(
    spans_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """End each open span where the next starts, and merge the two if their values are equal."""
    over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY span_start)"
    flagged_df = with_sql(
        spans_df,
        _continues=f"lag(span_end) {over_clause} IS NULL AND lag(_values) {over_clause} <=> _values",
        _end=f"coalesce(span_end, lead(span_start) {over_clause})",
    )
    numbered_df = with_sql(flagged_df, _span=f"count_if(NOT _continues) {over_clause}")
    return summarize(
        numbered_df,
        [*partition_cols, "_span"],
        _values="min_by(_values, span_start)",
        span_start="min(span_start)",
        span_end="max_by(_end, span_start)",
        span_rows="sum(span_rows)",
    ).drop("_span")
