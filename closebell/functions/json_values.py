"""JSON parsing helpers that preserve each value's original JSON type.

A typed ``from_json`` returns null for a missing key, an explicit null and a type mismatch alike,
but validation needs to distinguish them. Bodies are therefore parsed into VARIANT values, where a
missing key is SQL null and everything else keeps its JSON type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.json_limits import PARSER_OPTIONS, truncate_body_to_limits

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
FRACTION_PATTERN = "[.][0-9]*[1-9][^eE]*$"


def with_parsed_json(df: DataFrame, column: str, expression: str) -> DataFrame:
    """Add a column from a ``body_at`` expression; null unless ``body`` is one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. The body is
    therefore parsed as ``[body, hash(body)]``: the hash is the second element only if the body
    was one complete value. For duplicate keys the last value is used, which Spark supports
    only through a session setting.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = F.concat(
        F.lit("["), truncate_body_to_limits(), F.expr("',' || xxhash64(body) || ']'")
    )
    wrapped_df = df.withColumn(
        "_sealed", F.from_json(wrapped_json, "array<variant>", PARSER_OPTIONS)
    )
    hash_matches = "try_cast(get(_sealed, 1) AS bigint) = xxhash64(body)"
    parsed_df = wrapped_df.withColumn(
        "_parsed", F.expr(f"IF({hash_matches}, get(_sealed, 0), NULL)")
    )
    return with_pushdown_barrier(parsed_df, column, expression).drop(
        "_sealed", "_parsed"
    )


def body_at(path: str = "", data_type: str = "variant") -> str:
    """Return SQL for the body or a path in it (``.key``); null if missing or not castable."""
    return f"try_variant_get(_parsed, '${path}', '{data_type}')"


def with_pushdown_barrier(df: DataFrame, column: str, expression: str) -> DataFrame:
    """Add an expensive column in a way that stops downstream filters from re-evaluating it.

    Predicate pushdown inlines a projection's expressions into the filter, but cannot move a
    filter below a generator whose output it references.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {column}")


def variant_struct_type(*keys: str) -> str:
    """Return a struct type with one variant field per key. Only JSON objects can be cast to it."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def kind(value: str) -> str:
    """Return SQL for the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return f"""CASE WHEN try_cast({value} AS array<variant>) IS NOT NULL THEN 'array'
        WHEN try_cast({value} AS map<string, variant>) IS NOT NULL THEN 'object'
        ELSE decode(schema_of_variant({value}),
            'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number') END"""


def is_present(value: str) -> str:
    """Return SQL that checks that the value is neither missing nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def text(value: str) -> str:
    """Return SQL that extracts a JSON string; null for any other type."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def trim_whitespace(string_sql: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"btrim({string_sql}, '{''.join(map(chr, WHITE_SPACE))}')"


def number_as_double(value: str) -> str:
    """Return SQL that casts a JSON number to double; null for any other type."""
    is_string_or_boolean = f"schema_of_variant({value}) IN ('STRING', 'BOOLEAN')"
    return f"IF({is_string_or_boolean}, NULL, try_cast({value} AS double))"


def coerce_to_double(value: str, its_text: str) -> str:
    """Return SQL that coerces a number, boolean or numeric string to double; null otherwise.

    ``its_text`` is the trimmed ``text`` of the value. It is checked against a regex because
    Spark's cast would also accept formats such as '1d' and '0x1p3'.
    """
    return f"""CASE WHEN {its_text} IS NULL THEN try_cast({value} AS double)
        WHEN {its_text} RLIKE '{NUMBER_PATTERN}' THEN double({its_text}) END"""


def has_fraction(value: str) -> str:
    """Return SQL that checks the value's text for a nonzero fractional part with no exponent."""
    return f"string({value}) RLIKE '{FRACTION_PATTERN}'"


def coerce_to_bigint(value: str, its_double: str) -> str:
    """Return SQL that coerces the value to bigint; null unless it is an integer within range.

    Doubles lose precision beyond 2**53, so large values and fractions are parsed from the text.
    """
    decimal_sql = f"try_cast({trim_whitespace(f'string({value})')} AS decimal(38, 18))"
    return f"""CASE
        WHEN {its_double} % 1 IS DISTINCT FROM 0 OR abs({its_double}) > 1e19 THEN NULL
        WHEN {has_fraction(value)} THEN NULL
        WHEN abs({its_double}) < 1e15 THEN bigint({its_double})
        WHEN {decimal_sql} % 1 = 0 THEN try_cast({decimal_sql} AS bigint) END"""
