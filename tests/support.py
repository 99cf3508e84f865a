"""Test helpers for building small tables, running jobs and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.queries.catalog import all_queries
from closebell.schemas import INPUT_TABLES

Result = DataFrame | pa.Table


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from mappings, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from mappings, or from tuples of the schema's leading columns."""
    records = (
        dict(zip(schema.names, row)) if isinstance(row, tuple) else row for row in rows
    )
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet; tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.pop(name, []), schema), data_dir / f"{name}.parquet"
        )
    assert not tables, f"No such input tables: {list(tables)}"
    return str(data_dir)


def write_text_files(base_dir: Path, contents_by_path: Mapping[str, str]) -> None:
    """Write text files at paths relative to ``base_dir``."""
    for path, content in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_text(content, encoding="utf-8")


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = INPUT_TABLES
) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's distinct values across the requesting module's selected tests."""
    tests = [item for item in request.session.items if item.module is request.module]
    values = [
        item.callspec.params.get(param_name)
        for item in tests
        if hasattr(item, "callspec")
    ]
    return [value for value in dict.fromkeys(values) if value]


def run_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call ``func`` for each name in a thread pool, since small jobs leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named queries and return a completed future holding an Arrow table for each."""
    queries = all_queries()
    return run_concurrently(
        lambda name: queries[name](spark, data_dir).toArrow(), names
    )


def collect_sorted_rows(result: Result, *columns: str) -> list[tuple]:
    """Collect a result's rows as plain tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Result, expected: Result | Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, Result)
        else sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            pairs = zip(actual.schema.names, actual_row, expected_row, strict=True)
            mismatches = {
                name: (a, b) for name, a, b in pairs if not _values_match(a, b)
            }
            assert (
                not mismatches
            ), f"{mismatches} in {actual_row}; {len(actual_rows)} rows for {len(expected_rows)}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: Result, sql: str, data_dir: str, tables: Iterable[str] = INPUT_TABLES
) -> None:
    columns, rows = run_sql(sql, data_dir, tables)
    assert actual.schema.names == columns
    assert_same_rows(actual, rows)


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


class FailureInjector:
    """Fails a job just before and just after it first publishes each of its tables."""

    def __init__(self, publish: Callable):
        self._publish = publish
        self._moments: dict[str, Sequence[str]] = {}
        self._attempts: Counter[str] = Counter()

    def publish(self, versions, *given, **kwargs) -> None:
        schedules = [
            points
            for root, points in self._moments.copy().items()
            if root in versions.location
        ]
        failure_points = (
            schedules[0][self._attempts[versions.location] :][:1] if schedules else ()
        )
        self._attempts[versions.location] += len(failure_points)
        if "before" not in failure_points:
            self._publish(versions, *given, **kwargs)
        if failure_points:
            raise InjectedFailure(f"planned stop at {versions.location}")

    def survive(
        self, job: Callable, root: str, moments: Sequence[str] = ("before", "after")
    ):
        """Inject failures for tables under ``root`` and restart the job until it succeeds."""
        self._moments[root] = moments
        for restarts in range(50):
            try:
                result = job()
            except (InjectedFailure, StreamingQueryException) as error:
                if "planned stop" not in str(error):
                    raise
            else:
                assert restarts, "The job was never stopped"
                return result
        raise AssertionError("The job never got through")


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
