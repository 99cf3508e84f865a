"""Snapshot deduplication. Duplicates are double-counted in row-based windows and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.sql import summarize
from closebell.sources.workspace import materialize
from closebell.warehouse.facts import FactKind, FactTable


def find_duplicate_snapshots(facts: DataFrame, kind: FactKind) -> DataFrame:
    """Return rows that duplicate one with a higher id, with the highest such id as ``kept_id``.

    Rows are compared on all non-id columns. Null equals only null, NaN equals NaN and 0 equals -0.
    Duplicate groups are counted with partial aggregation and joined back to avoid skew, since a
    window would send an entire group, however large, to a single task.
    """
    value_columns = [name for name in kind.schema.names if name != kind.id]
    groups = summarize(
        facts, value_columns, kept_id=f"max({kind.id})", copies="count(*)"
    )
    duplicate_groups = materialize(groups.filter("copies > 1"))
    join_condition = F.expr(
        " AND ".join(f"fact.{name} <=> repeated.{name}" for name in value_columns)
    )
    matched = facts.alias("fact").join(
        duplicate_groups.alias("repeated"), join_condition
    )
    return matched.filter(f"{kind.id} != kept_id").selectExpr(
        f"'{kind.table_name}' AS table_name",
        f"{kind.id} AS row_id",
        "kept_id",
        f"fact.{kind.entity} AS entity",
        "fact.extracted_at",
    )


def remove_repeats(table: FactTable) -> DataFrame:
    """Deduplicate a table and compact it by day in one commit; return the removed duplicates.

    A day that has no duplicates and already has a single directory of its own is not rewritten.
    """
    duplicates = materialize(find_duplicate_snapshots(table.read(), table.kind))
    if days := table.scattered_days() | table.days_of(duplicates):
        ids = duplicates.selectExpr(f"row_id AS {table.kind.id}")
        table.replace_days(
            days, table.read_days(days).join(ids, table.kind.id, "left_anti")
        )
    return duplicates
