"""Shared DataFrame helpers and SQL expression builders."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_sql(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as ``name="SQL expression"``."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def summarize(rows: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates, given as ``name="SQL expression"``."""
    columns = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*columns)


def join_aggregate_skew_aware(
    rows: DataFrame, aggregated_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing Spark to split skewed partitions.

    AQE cannot split a join that reuses an aggregate's partitioning, hence the rebalance hint.
    """
    return rows.join(aggregated_df.hint("rebalance"), join_key, how)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, casting to its types and matching the case of its names."""
    casts = (
        f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema
    )
    return rows.selectExpr(*casts).toDF(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def is_finite(value: str) -> str:
    """Return SQL that is false for both infinities and NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded division; null for a null operand or a zero denominator."""
    return f"try_divide(double({numerator}), double({denominator}))"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return SQL for the comma-separated names whose condition is true; null if none match."""
    name_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(',', {name_exprs}), '')"


def day_literal(day: date | str) -> str:
    """Format a date as a SQL DATE literal."""
    return f"DATE'{day}'"


def in_date_range(day: str, start_date: date | None, end_date: date | None) -> str:
    """Return SQL for ``start_date <= day < end_date``. A bound of None is not applied."""
    bounds = {">=": start_date, "<": end_date}
    predicates = [
        f"{day} {op} {day_literal(bound)}" for op, bound in bounds.items() if bound
    ]
    return " AND ".join(predicates) or "true"


def time_literal(moment: datetime | None) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return f"TIMESTAMP_NTZ'{moment}'" if moment else "CAST(NULL AS TIMESTAMP_NTZ)"


def is_in_literals(value: str, literals: Iterable[str]) -> str:
    """Return a SQL IN predicate over the literals, or ``false`` if there are none."""
    in_list = ", ".join(literals)
    return f"{value} IN ({in_list})" if in_list else "false"
