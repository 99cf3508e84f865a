"""Handlers for the CLI subcommands."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame

from closebell.functions.sql import in_date_range
from closebell.ml.model import TreeSettings
from closebell.plans import forecast, setup, workflow
from closebell.plans import ingest as loads
from closebell.plans import sync as syncs
from closebell.plans import transform as transforms
from closebell.plans.deployment import STORAGE_LOCATIONS, Deployment
from closebell.plans.live import LIVE_JOBS, LiveJobs
from closebell.plans.publish import publish_analytics
from closebell.queries.catalog import all_queries
from closebell.schemas import BUFFER_TABLES, FEED_TABLES, WAREHOUSE_TABLES
from closebell.session import job_session
from closebell.sources.database import Database
from closebell.sources.inputs import InputFolder
from closebell.sources.landing import LandingFolder
from closebell.sources.response_log import ResponseLog
from closebell.sources.sql_schema import SqlSchema
from closebell.sources.tables import Table
from closebell.warehouse import repeats

log = logging.getLogger(__name__)

PARTIAL_TRANSFORMS = {
    "features": transforms.build_features,
    "signals": transforms.build_signals,
    "new-signals": transforms.refresh_signals,
    "daily-signals": transforms.build_daily_signals,
}


def init(options: Namespace) -> None:
    """Create any missing warehouse and buffer tables, and seed the stock dimension."""
    env = _create_deployment(options)
    for store, names in (
        (env.warehouse, WAREHOUSE_TABLES),
        (env.buffer, BUFFER_TABLES),
    ):
        existing = (
            map(InputFolder(env.spark, options.adopt).path, names)
            if options.adopt
            else ()
        )
        for table in store.create(*existing).facts:
            table.note_extents()
    if options.seed:
        listings = InputFolder(env.spark, options.seed).read("listing_feed")
        setup.initialize(env.warehouse, listings, options.at)


def ingest(options: Namespace) -> None:
    """Load feed runs that pass validation into the buffer."""
    env = _create_deployment(options)
    feeds = [_read_feed(options, name) for name in FEED_TABLES]
    load = loads.load_feeds_into_database if options.into_database else loads.load_feeds
    buffer = Database.configured(env.spark) if options.into_database else env.buffer
    refresh_args = options.force_refresh, options.refresh_weekday
    report = load(
        *feeds,
        buffer,
        env.warehouse,
        *refresh_args,
        asked=_read_requested_pages(options),
    )
    report.orderBy("run_at", ascending=False).show()


def ingest_tolerantly(options: Namespace) -> None:
    """Load valid prices into the buffer and quarantine invalid records."""
    env = _create_deployment(options)
    prices = env.buffer.create().prices
    max_id = env.warehouse.create().prices.highest_id()
    loads.load_prices_tolerantly(
        _read_feed(options, "trade_feed"), prices, env.quarantine, max_id
    )


def refresh_metadata(options: Namespace) -> None:
    """Update every stock in the buffer from its latest valid company lookup."""
    env = _create_deployment(options)
    setup.refresh_companies(
        env.buffer.stocks, _read_feed(options, "company_feed"), env.failed_lookups
    )


def backfill_sectors(options: Namespace) -> None:
    """Backfill warehouse stock sectors where the master data provides a sector with an index."""
    env = _create_deployment(options)
    listings = InputFolder(env.spark, options.listings).read("listing_feed")
    setup.backfill_sectors(env.warehouse, listings).groupBy(
        "sector_status"
    ).count().show()


def sync(options: Namespace) -> None:
    """Move buffered data into the warehouse."""
    env = _create_deployment(options)
    syncs.sync(env.buffer, env.warehouse, options.at).show(truncate=False)


def merge_late(options: Namespace) -> None:
    """Merge buffered facts into the warehouse by ID, including late-arriving rows a sync skips."""
    env = _create_deployment(options)
    for source, target in zip(env.buffer.facts, env.warehouse.facts):
        syncs.merge_by_id(source.read(), target)


def purge(options: Namespace) -> None:
    """Delete buffered facts up to the warehouse's high-water marks, without syncing them."""
    env = _create_deployment(options)
    syncs.purge_buffer(env.buffer, env.warehouse)


def sync_database(options: Namespace) -> None:
    """Sync the warehouse from a relational database buffer."""
    env = _create_deployment(options)
    database = Database.configured(env.spark)
    results = syncs.sync_from_database(
        database, env.warehouse, options.at, options.purge
    )
    for table, result in zip(env.warehouse.facts, results):
        log.info(
            "Copied %d rows of %s from %s",
            result.rows,
            table.kind.table_name,
            database.url,
        )


def transform(options: Namespace) -> None:
    """Rebuild the feature table and the signal mart from the warehouse."""
    env = _create_deployment(options)
    PARTIAL_TRANSFORMS.get(options.only, transforms.transform)(env.warehouse, env.marts)


def sync_and_transform(options: Namespace) -> None:
    """Run sync, then transform if the sync succeeds."""
    env = _create_deployment(options)
    workflow.sync_then_transform(env.buffer, env.warehouse, env.marts, options.at)


def publish(options: Namespace) -> None:
    """Copy the signal mart to a relational database table."""
    env = _create_deployment(options)
    Database.configured(env.spark).replace_table(
        env.marts.signals.read(), options.table
    )


def publish_catalog(options: Namespace) -> None:
    """Rebuild the staging views, the feature table and the signal mart in Spark's catalog."""
    env = _create_deployment(options)
    schema = SqlSchema(env.spark, options.schema, env.path(f"catalog/{options.schema}"))
    publish_analytics(env.warehouse, schema)


def prepare(options: Namespace) -> None:
    """Label, scale and split the mart data, then save the datasets and scaling parameters."""
    env = _create_deployment(options)
    if options.mart_table:
        mart = forecast.fetch_mart(
            env.spark, Database.configured(env.spark), options.mart_table
        )
    else:
        mart = (
            env.marts.daily_signals if options.leak_free else env.marts.signals
        ).read()
    default_job = (
        forecast.prepare_listing_skipped if options.list_skipped else forecast.prepare
    )
    job = forecast.prepare_leak_free if options.leak_free else default_job
    job(
        mart,
        env.training_sets,
        env.registry,
        options.model,
        options.features,
        options.cutoff,
    )


def train(options: Namespace) -> None:
    """Fit the return model on the stored training set, report its test error, and save it."""
    env = _create_deployment(options)
    settings = TreeSettings(options.trees, options.depth, options.learning_rate)
    forecast.train(env.training_sets, env.registry, settings)


def score(options: Namespace) -> None:
    """Write the saved model's forecasts for dates after the cutoff, and preview ten rows."""
    env = _create_deployment(options)
    if options.mart_table:
        database = Database.configured(env.spark)
        mart = database.read_after(
            env.spark, options.mart_table, "trade_date", options.cutoff
        )
    else:
        mart = env.marts.signals.read_after(options.cutoff)
    forecast.score(mart, env.registry, env.predictions, options.cutoff, options.model)
    forecast.preview(env.predictions).show()


def run_all(options: Namespace) -> None:
    """Ingest, sync, transform, prepare, train and score."""
    env = _create_deployment(options)
    feeds = (_read_feed(options, name) for name in FEED_TABLES)
    workflow.run_pipeline(
        *feeds, env, options.at, options.cutoff, _read_requested_pages(options)
    )
    forecast.preview(env.predictions).show()


def stream(options: Namespace) -> None:
    """Run one of the streaming jobs."""
    env = _create_deployment(options)
    jobs = LiveJobs(
        InputFolder(env.spark, options.inputs), env, options.interval, options.cutoff
    )
    LIVE_JOBS[options.job](jobs)


def query(options: Namespace) -> None:
    """Run a query on a folder of input tables, and show or write its result."""
    result = all_queries()[options.name](job_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def sql(options: Namespace) -> None:
    """Run a SQL statement against the warehouse tables, staging views and marts."""
    env = _create_deployment(options)
    transforms.register_sources(env.warehouse)
    env.marts.register()
    env.spark.sql(options.statement).show(truncate=False)


def list_queries(_options: Namespace) -> None:
    """List the available queries and their descriptions."""
    print(
        "\n".join(
            f"{name:28} {function.__doc__}" for name, function in all_queries().items()
        )
    )


def compact(options: Namespace) -> None:
    """Compact tables into daily partitions, e.g. after an import or streaming writes."""
    for location in options.tables:
        Table(job_session(), location).compact()


def remove_repeats(options: Namespace) -> None:
    """Deduplicate snapshots appended twice to the warehouse, and partition its facts by day."""
    for table in _create_deployment(options).warehouse.facts:
        removed_count = repeats.remove_repeats(table).count()
        log.info(
            "Removed %d repeated rows from %s", removed_count, table.kind.table_name
        )


def list_unused(options: Namespace) -> None:
    """List folders that the tables no longer reference, for a retention job to delete."""
    for location in options.tables:
        for folder in Table(job_session(), location).unused_folders():
            print(folder)


def _create_deployment(options: Namespace) -> Deployment:
    path_overrides = {name: getattr(options, name) for name in STORAGE_LOCATIONS}
    return Deployment(job_session(), options.root, **path_overrides)


def _read_requested_pages(options: Namespace) -> DataFrame | None:
    response_log = ResponseLog(job_session(), options.feeds, options.since)
    return response_log.asked_pages() if options.json_lines else None


def _read_feed(options: Namespace, name: str) -> DataFrame:
    if options.json_lines:
        return ResponseLog(job_session(), options.feeds, options.since).read(name)
    if options.json_files:
        return LandingFolder(job_session(), options.feeds, options.since).read(name)
    folder = InputFolder(job_session(), options.feeds)
    timestamp_column = "fetched_at" if name == "company_feed" else "run_at"
    return folder.read(name).filter(
        in_date_range(f"date({timestamp_column})", options.since, None)
    )
