"""Queries that parse, validate and ingest the exchange feeds."""

from pyspark.sql import DataFrame, SparkSession

from closebell.feeds import companies, pages
from closebell.feeds.listings import validate_listings
from closebell.feeds.pages import SECTOR_FEED, TRADE_FEED, PagedFeed
from closebell.feeds.runs import build_run_report
from closebell.plans import ingest
from closebell.plans.setup import refresh_companies
from closebell.queries.market import MarketContext
from closebell.schemas import FEED_TABLES
from closebell.sources.workspace import materialize


def feed_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price and sector page's status (ok, HTTP error or malformed) and record count."""
    market = MarketContext(spark, data_dir)
    trade_statuses = pages.get_page_statuses(market.read("trade_feed"), TRADE_FEED)
    return trade_statuses.union(
        pages.get_page_statuses(market.read("sector_feed"), SECTOR_FEED)
    )


def feed_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in feed records to detect schema drift."""
    market = MarketContext(spark, data_dir)
    trade_profile = pages.profile_record_keys(market.read("trade_feed"), TRADE_FEED)
    return trade_profile.union(
        pages.profile_record_keys(market.read("sector_feed"), SECTOR_FEED)
    )


def validate_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid price records with typed columns, capping each low at its high."""
    return pages.get_valid_records(
        _read_feed_entries(MarketContext(spark, data_dir), TRADE_FEED), TRADE_FEED
    )


def quarantine_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine price records that fail validation and return them with their invalid fields."""
    market = MarketContext(spark, data_dir)
    quarantine = market.site.quarantine
    quarantine.admit(_read_feed_entries(market, TRADE_FEED), TRADE_FEED)
    rejected = quarantine.read().filter(pages.REJECTED_RECORD)
    return rejected.selectExpr(
        "page_id", "record_no", "run_at", "entity AS symbol", "faults AS bad_fields"
    )


def validate_sector_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and return all sector records.

    Valid records get typed columns and holiday defaults; invalid ones are flagged and quarantined.
    """
    market = MarketContext(spark, data_dir)
    entries = materialize(_read_feed_entries(market, SECTOR_FEED))
    market.site.quarantine.admit(entries, SECTOR_FEED)
    return pages.get_records_with_validation(entries, SECTOR_FEED)


def validate_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock master records, either cleaned or flagged with their invalid fields."""
    return validate_listings(MarketContext(spark, data_dir).read("listing_feed"))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the page counts, record counts and load outcome of each ingestion run."""
    market = MarketContext(spark, data_dir)
    return build_run_report(
        _read_feed_entries(market, TRADE_FEED), _read_feed_entries(market, SECTOR_FEED)
    )


def ingest_market_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily load into the buffer and return the buffer's price table."""
    market = MarketContext(spark, data_dir)
    buffer = market.create_buffer()
    ingest.load_feeds(*map(market.read, FEED_TABLES), buffer)
    return buffer.prices.read().drop("fact_id")


def ingest_sector_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load index rows from runs that passed validation and return the buffer's index table."""
    market = MarketContext(spark, data_dir)
    indices = market.create_buffer().indices
    _read_validated_runs(market).store_facts(indices)
    return indices.read().drop("sector_id")


def ingest_stock_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load names and Friday lookups from valid runs and return the buffer's stock dimension."""
    market = MarketContext(spark, data_dir)
    stocks = market.create_buffer().stocks
    stocks.overwrite(
        _read_validated_runs(market).updated_stocks(
            stocks.read(), market.read("company_feed")
        )
    )
    return stocks.read()


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid prices, quarantine invalid ones and return the buffer's price table."""
    market = MarketContext(spark, data_dir)
    prices = market.create_buffer().prices
    quarantine = market.site.quarantine
    ingest.load_prices_tolerantly(market.read("trade_feed"), prices, quarantine)
    return prices.read().drop("fact_id")


def refresh_company_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each buffered stock from its latest valid lookup and return the stock dimension."""
    market = MarketContext(spark, data_dir)
    stocks = market.create_buffer().stocks
    refresh_companies(stocks, market.read("company_feed"), market.site.failed_lookups)
    return stocks.read()


def failed_company_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed lookups per symbol: failure count, latest errors and last success time."""
    responses = MarketContext(spark, data_dir).read("company_feed")
    return companies.summarize_lookup_failures(companies.validate_lookups(responses))


def company_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each company's ISIN, beta and share count."""
    responses = MarketContext(spark, data_dir).read("company_feed")
    return companies.build_metadata_versions(companies.get_valid_lookups(responses))


def _read_feed_entries(market: MarketContext, feed: PagedFeed) -> DataFrame:
    return pages.parse_and_validate_entries(market.read(f"{feed.name}_feed"), feed)


def _read_validated_runs(market: MarketContext) -> ingest.ValidatedRuns:
    return ingest.ValidatedRuns(market.read("trade_feed"), market.read("sector_feed"))
