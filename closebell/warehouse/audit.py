"""Data quality and audit reports for the stored tables."""

from pyspark.sql import DataFrame

from closebell.functions.sql import finite_or_null, summarize, time_literal, with_sql
from closebell.schemas import REQUIRED_COLUMNS, TEXT_WIDTHS
from closebell.warehouse.facts import Batch, FactKind, FactTable


def count_constraint_violations(
    table_name: str, df: DataFrame, stocks: DataFrame | None = None
) -> DataFrame:
    """Count the rows violating each constraint that a database would enforce but Parquet does not.

    The first column is the primary key. If ``stocks`` is given, ``symbol`` is also checked as a
    foreign key to that dimension.
    """
    key, columns = df.columns[0], set(df.columns)
    missing = " OR ".join(
        f"{name} IS NULL" for name in REQUIRED_COLUMNS if name in columns
    )
    too_long = " OR ".join(
        f"length({c}) > {max_length}"
        for c, max_length in TEXT_WIDTHS.items()
        if c in columns
    )
    counts = summarize(
        df,
        [key],
        checked="count(*)",
        unique_key=f"IF({key} IS NULL OR count(*) > 1, count(*), 0)",
        not_null=f"count_if({missing})",
        max_length=f"count_if({too_long})",
    ).drop(key)
    if stocks is not None:
        symbol_counts = summarize(
            df.filter("symbol IS NOT NULL"), ["symbol"], known_symbol="count(*)"
        )
        orphans = symbol_counts.join(stocks, "symbol", "left_anti").drop("symbol")
        counts = counts.unionByName(orphans, allowMissingColumns=True)
    checks = counts.columns[1:]
    totals = summarize(
        counts, [], **{c: f"coalesce(sum({c}), 0)" for c in counts.columns}
    )
    return totals.unpivot("checked", checks, "check_name", "violations").selectExpr(
        f"'{table_name}' AS table_name",
        "check_name",
        "checked AS rows_checked",
        "violations",
    )


def build_load_report(facts: DataFrame, kind: FactKind) -> DataFrame:
    """Report a fact table's daily row counts, load times and surplus snapshot counts."""
    dated = facts.selectExpr(
        "date(extracted_at) AS load_date", f"{kind.entity} AS entity", "extracted_at"
    )
    entity_stats = summarize(
        summarize(dated, ["load_date", "entity"], snapshots="count(*)"),
        ["load_date"],
        row_count="sum(snapshots)",
        unnamed_rows="sum(IF(entity IS NULL, snapshots, 0))",
        entities="count(entity)",
        surplus_rows="sum(IF(entity IS NULL, 0, snapshots - 1))",
        most_snapshots="max(IF(entity IS NULL, 0, snapshots))",
    )
    timestamp_stats = summarize(
        dated.select("load_date", "extracted_at").distinct(),
        ["load_date"],
        distinct_stamps="count(*)",
        first_at="min(extracted_at)",
        last_at="max(extracted_at)",
    )
    return entity_stats.join(timestamp_stats, "load_date").selectExpr(
        _table_name_column(kind.table_name), "*"
    )


def normalize_buffer_rows(buffered: DataFrame, kind: FactKind) -> DataFrame:
    """Project a buffer table's rows onto a schema common to both fact kinds."""
    return buffered.selectExpr(
        _table_name_column(kind.buffer_name),
        f"{kind.id} AS row_id",
        f"{kind.entity} AS entity",
        "extracted_at",
    )


def find_late_rows(buffered: DataFrame, table: FactTable) -> DataFrame:
    """Return late-arriving buffer rows that a watermark sync would purge without copying."""
    watermark = time_literal(table.watermark())
    older = Batch.of(buffered.filter(f"extracted_at < {watermark}"), table.kind)
    late = older.rows.join(
        table.twins_of(older).select(older.id), older.id, "left_anti"
    )
    days_late = f"datediff(date({watermark}), date(extracted_at))"
    return with_sql(normalize_buffer_rows(late, table.kind), days_late=days_late)


def with_merge_actions(merged: DataFrame, before: DataFrame, batch: Batch) -> DataFrame:
    """Add a ``merge_action`` column: how merging the batch into ``before`` affected each row."""
    old = batch.twins_in(before).selectExpr(batch.id, "struct(*) AS old")
    compared = batch.rows.selectExpr(batch.id, "struct(*) AS new").join(
        old, batch.id, "left"
    )
    actions = compared.selectExpr(
        batch.id,
        """CASE WHEN old IS NULL THEN 'inserted' WHEN old <=> new THEN 'unchanged'
            ELSE 'updated' END AS merge_action""",
    )
    recent = merged.filter(batch.may_share_id).join(actions, batch.id, "left")
    rows = recent.unionByName(
        merged.filter(f"NOT {batch.may_share_id}"), allowMissingColumns=True
    )
    return rows.fillna({"merge_action": "kept"})


def compute_sync_coverage(table: FactTable, synced: DataFrame) -> DataFrame:
    """Report a fact table's row count, count of rows also in ``synced``, and checksum per day."""
    stored = with_sql(table.read(), load_date=table.day, is_twin="false")
    matched = with_sql(Batch.of(synced, table.kind).twins_in(stored), is_twin="true")
    return summarize(
        stored.unionByName(matched),
        ["load_date"],
        row_count="count_if(NOT is_twin)",
        synced_rows="count_if(is_twin)",
        value_sum=f"sum({finite_or_null(table.kind.value)}) FILTER (WHERE NOT is_twin)",
        last_at="max(extracted_at)",
    ).selectExpr(_table_name_column(table.kind.table_name), "*")


def _table_name_column(table_name: str) -> str:
    return f"'{table_name}' AS table_name"
