"""Company lookup feed: one response per request, holding a stock's slowly changing metadata."""

from pyspark.sql import DataFrame

from closebell.functions import json_values
from closebell.functions.sql import (
    finite_or_null,
    concat_matching_names,
    summarize,
    with_sql,
)
from closebell.operators.ranking import aggregate_with_last_row
from closebell.operators.spans import collapse_runs
from closebell.schemas import TEXT_WIDTHS
from closebell.sources.workspace import materialize

# Maps each metadata column to its (section, key) in the response, using the exchange's names.
METADATA_SOURCES = {
    "isin": ("reqSymbolInfo", "isin"),
    "beta_value": ("reqSymbolBetaInfo", "triASIBetaValue"),
    "market_cap_total": ("reqSymbolInfo", "marketCap"),
    "issued_quantity": ("reqSymbolInfo", "quantityIssued"),
}
METADATA = tuple(METADATA_SOURCES)
SECTIONS = tuple(dict.fromkeys(section for section, _ in METADATA_SOURCES.values()))
LOOKUP_ORDER = ("fetched_at", "request_id")


def validate_lookups(responses: DataFrame) -> DataFrame:
    """Parse each response into metadata columns and ``faults``, which is null if it is valid.

    Any field may be missing or null. Unlike in the paged feeds, values are not trimmed or
    coerced: a single field of the wrong JSON type invalidates the whole response.
    """
    envelope_sql = json_values.body_at("", json_values.variant_struct_type(*SECTIONS))
    df = json_values.with_parsed_json(responses, "envelope", envelope_sql)
    df = with_sql(df, **{section: _section_sql(section) for section in SECTIONS})
    paths = {name: ".".join(source) for name, source in METADATA_SOURCES.items()}
    df = with_sql(
        df,
        isin=json_values.text(paths["isin"]),
        beta_value=json_values.number_as_double(paths["beta_value"]),
        market_cap_total=json_values.number_as_double(paths["market_cap_total"]),
        issued_quantity=json_values.number_as_double(paths["issued_quantity"]),
    )
    df = with_sql(
        df,
        isin=f"IF(length(isin) <= {TEXT_WIDTHS['isin']}, isin, NULL)",
        beta_value=finite_or_null("beta_value"),
        market_cap_total=finite_or_null("market_cap_total"),
        issued_quantity=json_values.coerce_to_bigint(
            paths["issued_quantity"], "issued_quantity"
        ),
    )
    fault_conditions = {
        name: f"{name} IS NULL AND envelope.{name} IS NOT NULL" for name in SECTIONS
    }
    for name in METADATA:
        fault_conditions[name] = (
            f"{name} IS NULL AND {json_values.is_present(paths[name])}"
        )
    faults_sql = f"""CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN envelope IS NULL THEN 'malformed' ELSE {concat_matching_names(fault_conditions)} END"""
    validated_df = json_values.with_pushdown_barrier(df, "faults", faults_sql)
    return validated_df.selectExpr(
        "symbol", "request_id", *METADATA, "fetched_at", "faults"
    )


def get_valid_lookups(responses: DataFrame) -> DataFrame:
    """Return the valid lookups. Duplicates are kept, as they don't affect selecting the latest."""
    return validate_lookups(responses).filter("faults IS NULL").drop("faults")


def get_latest_lookups(lookups: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest lookup for each symbol, optionally also grouping by ``group_columns``."""
    return aggregate_with_last_row(lookups, ["symbol", *group_columns], LOOKUP_ORDER)


def summarize_lookup_failures(validated_df: DataFrame) -> DataFrame:
    """Return the counts, last failure and last success of each symbol with a failed lookup."""
    deduplicated_df = validated_df.select(
        "request_id", "symbol", "fetched_at", "faults"
    ).distinct()
    failure_filter = "FILTER (WHERE faults IS NOT NULL)"
    return summarize(
        deduplicated_df,
        ["symbol"],
        lookups="count(*)",
        failures="count(faults)",
        last_faults=f"max_by(faults, struct(fetched_at, request_id)) {failure_filter}",
        last_failed_at=f"max(fetched_at) {failure_filter}",
        last_usable_at="max(fetched_at) FILTER (WHERE faults IS NULL)",
    ).filter("failures > 0")


def build_metadata_versions(lookups: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stock's ISIN, beta and share count.

    Market cap is not tracked: it changes with the price, so every lookup would add a version.
    """
    tracked_columns = ["isin", "beta_value", "issued_quantity"]
    snapshots = get_latest_lookups(lookups.drop("market_cap_total"), "fetched_at").drop(
        "request_id"
    )
    versions = collapse_runs(
        materialize(snapshots), "symbol", "fetched_at", tracked_columns
    )
    return versions.toDF(
        "symbol", "valid_from", "valid_to", *tracked_columns, "responses"
    )


def _section_sql(section_name: str) -> str:
    keys = [
        key for section, key in METADATA_SOURCES.values() if section == section_name
    ]
    return (
        f"try_cast(envelope.{section_name} AS {json_values.variant_struct_type(*keys)})"
    )
