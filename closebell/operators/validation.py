"""Single-pass validation of JSON records against field specs, using Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebell.functions import json_values
from closebell.functions.sql import finite_or_null, concat_matching_names, with_sql

REJECT = "reject"


@dataclass(frozen=True)
class FieldSpec:
    """Parsing and validation rules for one column of a record.

    ``feed_key``, if present in the record, takes precedence over the column name.
    ``if_absent`` and ``if_null`` are SQL literals or ``REJECT``, and ``check`` is a SQL
    predicate on the typed column.
    """

    column: str
    data_type: str
    feed_key: str | None = None
    if_absent: str = REJECT
    if_null: str = REJECT
    check: str = "true"

    @property
    def keys(self) -> list[str]:
        """The record keys to look up, in order of precedence."""
        return [self.feed_key, self.column] if self.feed_key else [self.column]


def optional_field(
    column: str, data_type: str, feed_key: str | None = None
) -> FieldSpec:
    """Return a field spec that defaults to null when the value is missing or null."""
    return FieldSpec(column, data_type, feed_key, if_absent="NULL", if_null="NULL")


def validate(records_df: DataFrame, fields: Sequence[FieldSpec]) -> DataFrame:
    """Parse the variant ``record`` into one typed column per field, and add ``bad_fields``.

    ``bad_fields`` lists the invalid fields, is 'record' if the record is not an object, and is
    null for a valid record. Text must be a JSON string and is trimmed. Numbers must be finite and
    may be encoded as strings or booleans; integers must be whole and fit their type.
    """
    keys = [key for field in fields for key in field.keys]
    numeric_fields = [field for field in fields if field.data_type != "string"]
    df = with_sql(
        records_df,
        _members=f"try_cast(record AS {json_values.variant_struct_type(*keys)})",
    )
    df = with_sql(
        df, **{_json_column_name(field): _first_present(field) for field in fields}
    )
    df = with_sql(df, **{field.column: _as_text(field) for field in fields})
    df = with_sql(df, **{field.column: _as_double(field) for field in numeric_fields})
    df = with_sql(
        df, **{field.column: _as_declared_type(field) for field in numeric_fields}
    )
    invalid_names_expr = concat_matching_names(
        {field.column: _is_invalid(field) for field in fields}
    )
    bad_fields_expr = f"IF(_members IS NULL, 'record', {invalid_names_expr})"
    value_exprs = [f"{_with_defaults(field)} AS {field.column}" for field in fields]
    validated_df = json_values.with_pushdown_barrier(df, "bad_fields", bad_fields_expr)
    return validated_df.selectExpr(*records_df.columns, *value_exprs, "bad_fields")


def _json_column_name(field: FieldSpec) -> str:
    return f"_{field.column}_json"


def _first_present(field: FieldSpec) -> str:
    return f"coalesce({', '.join(f'_members.{key}' for key in field.keys)})"


def _as_text(field: FieldSpec) -> str:
    return json_values.trim_whitespace(json_values.text(_json_column_name(field)))


def _as_double(field: FieldSpec) -> str:
    return json_values.coerce_to_double(_json_column_name(field), its_text=field.column)


def _as_declared_type(field: FieldSpec) -> str:
    if field.data_type == "double":
        return finite_or_null(field.column)
    if field.data_type == "bigint":
        return json_values.coerce_to_bigint(
            _json_column_name(field), its_double=field.column
        )
    is_integral = f"{field.column} % 1 = 0 AND NOT {json_values.has_fraction(_json_column_name(field))}"
    return f"IF({is_integral}, try_cast({field.column} AS {field.data_type}), NULL)"


def _defaults(field: FieldSpec) -> dict[str, str]:
    """Map each SQL condition under which the field may be missing or null to its default."""
    json_col = _json_column_name(field)
    rules = {
        f"{json_col} IS NULL": field.if_absent,
        f"is_variant_null({json_col})": field.if_null,
    }
    return {
        condition: default for condition, default in rules.items() if default != REJECT
    }


def _is_invalid(field: FieldSpec) -> str:
    has_default = " OR ".join(_defaults(field)) or "false"
    return f"NOT IF({field.column} IS NULL, {has_default}, {field.check})"


def _with_defaults(field: FieldSpec) -> str:
    expr = field.column
    for condition, default in _defaults(field).items():
        if default != "NULL":
            expr = f"IF({condition}, {default}, {expr})"
    return expr
