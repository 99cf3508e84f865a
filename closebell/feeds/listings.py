"""Parsing and validation of stock listing master data."""

from pyspark.sql import DataFrame

from closebell.functions.json_values import body_at, with_parsed_json
from closebell.functions.sql import with_sql
from closebell.operators.validation import FieldSpec, optional_field, validate
from closebell.schemas import UNKNOWN

# JSON keys match the exchange's field names exactly.
LISTING_FIELDS = (
    FieldSpec("symbol", "string", check="length(symbol) BETWEEN 3 AND 20"),
    FieldSpec("name", "string", check="name != ''"),
    FieldSpec("sector", "string", if_absent=f"'{UNKNOWN}'", if_null="NULL"),
    optional_field("isin", "string"),
    optional_field("beta_value", "double"),
    optional_field("market_cap_total", "double", "marketCap"),
    optional_field("issued_quantity", "bigint", "quantityIssued"),
)


def validate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate and validate listings. Invalid records get ``bad_fields`` and null values."""
    records = with_parsed_json(
        listings.dropDuplicates(["record_id"]), "record", body_at()
    )
    validated_df = with_sql(validate(records, LISTING_FIELDS), symbol="upper(symbol)")
    columns = [field.column for field in LISTING_FIELDS]
    value_exprs = [
        f"IF(bad_fields IS NULL, {name}, NULL) AS {name}" for name in columns
    ]
    return validated_df.selectExpr(
        "record_id", "received_at", *value_exprs, "bad_fields"
    )


def get_valid_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that pass validation."""
    return validate_listings(listings).filter("bad_fields IS NULL").drop("bad_fields")
