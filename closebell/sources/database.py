"""Read and write relational database tables over JDBC."""

import os
import re
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebell.functions.sql import day_literal, create_empty_df, with_sql
from closebell.sources.workspace import is_local_mode

# Spark redacts settings with 'secret' in their name from its logs.
URL_SETTING = "spark.closebell.database.secretUrl"
URL_VARIABLE = "CLOSEBELL_DATABASE_URL"
CONNECTIONS_SETTING = "spark.closebell.database.connections"
CONNECTIONS = 8
BATCH_ROWS = 10_000
MAX_LOAD_ATTEMPTS = 3

JDBC_DRIVERS = {
    "postgresql": "org.postgresql.Driver",
    "derby": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
}

# Transfer timestamp_ntz values between Spark and Derby as strings to avoid conversion through
# the JVM time zone. These casts also preserve times that fall in a daylight saving gap.
TIMESTAMP_FROM_TEXT = "TIMESTAMP(CAST({0} AS VARCHAR(32)))"
TIMESTAMP_AS_TEXT = """CAST(CAST({0} AS DATE) AS CHAR(10)) || ' ' || CAST(CAST({0} AS TIME) AS CHAR(8))
    || SUBSTR(CAST({0} AS VARCHAR(32)), 20) AS {0}"""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Credentials are excluded from ``url`` and the repr."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS

    @classmethod
    def from_url(cls, url: str, connections: int = CONNECTIONS) -> "Database":
        """Parse ``scheme://user:password@host:port/name?option=value`` or a JDBC URL."""
        address, *attributes = url[5:].split(";") if url.startswith("jdbc:") else [url]
        parts = urlsplit(address)
        if "@" in parts.path + parts.fragment + parts.query.partition("=")[0]:
            raise ValueError(
                "Special characters in a database password must be percent-encoded"
            )
        scheme = parts.scheme.partition("+")[0]
        scheme = "postgresql" if scheme == "postgres" else scheme
        properties = {
            "driver": JDBC_DRIVERS.get(scheme),
            "user": parts.username and unquote(parts.username),
            "password": parts.password and unquote(parts.password),
            **dict(parse_qsl(parts.query)),
            **dict(attribute.split("=", 1) for attribute in attributes if attribute),
        }
        host = f"//{parts.netloc.rpartition('@')[2]}" if parts.netloc else ""
        non_empty_properties = {
            name: value for name, value in properties.items() if value
        }
        return cls(
            f"jdbc:{scheme}:{host}{parts.path}", non_empty_properties, connections
        )

    @classmethod
    def configured(cls, spark: SparkSession, or_embedded: bool = False) -> "Database":
        """Return the database whose URL is set in the Spark config or the environment."""
        url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_VARIABLE)
        if url:
            return cls.from_url(
                url, int(spark.conf.get(CONNECTIONS_SETTING, str(CONNECTIONS)))
            )
        if or_embedded and is_local_mode(spark):
            return cls.embedded(spark)
        raise ValueError(
            f"Set {URL_SETTING} or {URL_VARIABLE} to a database that executors reach"
        )

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "closebell") -> "Database":
        """Return an in-memory database for testing, using the Derby engine bundled with Spark.

        It runs in-process and opens no port, so it only works in local mode. Using more than two
        concurrent writers only adds contention.
        """
        null_log_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", null_log_method
        )
        return cls.from_url(f"jdbc:derby:memory:{name};create=true", connections=2)

    @property
    def is_derby(self) -> bool:
        """Whether the database uses the Derby SQL dialect."""
        return self.url.startswith("jdbc:derby:")

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        split_from: int | date | None = None,
        **since: datetime | None,
    ) -> DataFrame:
        """Read a table. Filters on the result are pushed down to the database.

        ``split_by`` is a numeric or date partition column, with one range read per connection.
        Ranges have equal width and start at ``split_from`` or the column's minimum.
        For an incremental read, pass an inclusive lower bound keyed by a timestamp column name.
        """
        table_df = self._load(spark, _validate_table_name(table))
        source = table
        ts_columns = self._stamps(table_df)
        predicates = [
            f"{_quote_column(table_df, name)} >= '{start}'"
            for name, start in since.items()
            if start
        ]
        if ts_columns or predicates:
            select_list = _column_list_sql(
                table_df, table_df.columns, ts_columns, TIMESTAMP_AS_TEXT
            )
            source = f"(SELECT {select_list} FROM {table} WHERE {' AND '.join(predicates) or '1 = 1'}) AS t"
        partition_options = (
            self._ranges(spark, table, split_by, split_from) if split_by else {}
        )
        df = self._load(spark, source, **partition_options)
        return with_sql(
            df, **{name: f"CAST({name} AS timestamp_ntz)" for name in ts_columns}
        )

    def read_after(
        self, spark: SparkSession, table: str, column: str, day: date
    ) -> DataFrame:
        """Read rows whose date ``column`` is after ``day``, filtering in the database."""
        df = self.read(
            spark, table, split_by=column, split_from=day + timedelta(days=1)
        )
        return df.filter(f"{column} > {day_literal(day)}")

    def bounds(self, spark: SparkSession, table: str, column: str) -> tuple:
        """Query the database for a column's min and max. Both are None if it has no values."""
        quoted_column = _quote_column(
            self._load(spark, _validate_table_name(table)), column
        )
        return self._row(
            spark, f"min({quoted_column}) AS a, max({quoted_column}) AS b FROM {table}"
        )

    def create(self, spark: SparkSession, table: str, schema: StructType) -> None:
        """Create a table if it does not exist."""
        empty_df = create_empty_df(spark, schema)
        empty_df.write.jdbc(
            self.url, _validate_table_name(table), "ignore", self.properties
        )

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Atomically replace a table with a materialized DataFrame."""
        if self._stamps(df):
            staging_table = f"{_validate_table_name(table)}_next"
            empty_df = create_empty_df(df.sparkSession, df.schema)
            empty_df.write.jdbc(self.url, staging_table, "overwrite", self.properties)
            self.append(df, staging_table)
        else:
            staging_table = self._stage(df, table)
        self.create(df.sparkSession, table, df.schema)
        rename_template = (
            "RENAME TABLE {} TO {}" if self.is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        rename_sql = rename_template.format(staging_table, table.split(".")[-1])
        self._execute(df.sparkSession, f"DROP TABLE {table}", rename_sql)

    def append(
        self, df: DataFrame, table: str, **days_to_replace: Collection[date]
    ) -> None:
        """Atomically append a materialized DataFrame, replacing rows matched by ``column=days``."""
        spark = df.sparkSession
        ts_columns = self._stamps(df)
        staging_table = self._stage(
            with_sql(df, **{name: f"string({name})" for name in ts_columns}), table
        )
        self.create(spark, table, df.schema)
        target_df = self._load(spark, table)
        staging_df = self._load(spark, staging_table)
        delete_statements = [
            f"DELETE FROM {table} WHERE CAST({_quote_column(target_df, column)} AS DATE) = '{day}'"
            for column, days in days_to_replace.items()
            for day in days
        ]
        target_columns = _column_list_sql(target_df, df.columns)
        select_list = _column_list_sql(
            staging_df, df.columns, ts_columns, TIMESTAMP_FROM_TEXT
        )
        insert_sql = f"INSERT INTO {table} ({target_columns}) SELECT {select_list} FROM {staging_table}"
        self._execute(
            spark, *delete_statements, insert_sql, f"DROP TABLE {staging_table}"
        )

    def delete_through(
        self, spark: SparkSession, table: str, column: str, cutoff: datetime
    ) -> None:
        """Delete the rows whose timestamp ``column`` is at or before ``cutoff``."""
        quoted_column = _quote_column(
            self._load(spark, _validate_table_name(table)), column
        )
        self._execute(
            spark,
            f"DELETE FROM {table} WHERE {quoted_column} <= '{cutoff.isoformat(' ')}'",
        )

    def drop(self, spark: SparkSession, *tables: str) -> None:
        """Drop tables in a single transaction."""
        self._execute(
            spark, *(f"DROP TABLE {_validate_table_name(table)}" for table in tables)
        )

    def _stage(self, df: DataFrame, table: str) -> str:
        """Write rows to a staging table for a transactional load and return its name.

        If an executor is lost just after it commits, its task is retried and inserts duplicates.
        A row count check detects this and retries the load.
        """
        spark = df.sparkSession
        staging_table = f"{_validate_table_name(table)}_incoming"
        expected_count = df.count()
        writer = df.write.options(numPartitions=self.connections, batchsize=BATCH_ROWS)
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "overwrite", self.properties)
            if (
                self._row(spark, f"count(*) AS a FROM {staging_table}")[0]
                == expected_count
            ):
                return staging_table
        raise RuntimeError(
            f"{staging_table} did not receive exactly {expected_count} rows"
        )

    def _stamps(self, df: DataFrame) -> list[str]:
        """Return the timestamp columns that must be transferred as strings (Derby only)."""
        return [
            name
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz" and self.is_derby
        ]

    def _ranges(
        self, spark: SparkSession, table: str, column: str, start: int | date | None
    ) -> dict:
        min_value, max_value = self.bounds(spark, table, column)
        if min_value is None:
            return {}
        bounds = {
            "lowerBound": min(max(min_value, start or min_value), max_value),
            "upperBound": max_value,
        }
        return {"partitionColumn": column, "numPartitions": self.connections, **bounds}

    def _load(self, spark: SparkSession, source: str, **options) -> DataFrame:
        reader = spark.read.options(
            preferTimestampNTZ=True, fetchsize=BATCH_ROWS, **options
        )
        return reader.jdbc(self.url, source, properties=self.properties)

    def _row(self, spark: SparkSession, aggregate_sql: str) -> tuple:
        return self._load(spark, f"(SELECT {aggregate_sql}) AS totals").collect()[0]

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in a single transaction."""
        java_properties = getattr(spark._jvm, "java.util.Properties")()
        java_properties.putAll(self.properties)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        connection = driver_manager.getConnection(self.url, java_properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"(\w+\.)?\w+", table):
        raise ValueError(f"Not a plain table name: {table!r}")
    return table


def _column_list_sql(
    table_df: DataFrame,
    columns: Collection[str],
    cast_columns: Collection[str] = (),
    template: str = "{}",
) -> str:
    """Build a quoted SQL column list, applying ``template`` to ``cast_columns``."""
    return ", ".join(
        (template if name in cast_columns else "{}").format(
            _quote_column(table_df, name)
        )
        for name in columns
    )


def _quote_column(table_df: DataFrame, column: str) -> str:
    """Quote a column name using the case stored in the database."""
    names = {name.lower(): name for name in table_df.columns}
    return f'"{names[column.lower()]}"'
