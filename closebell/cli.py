"""Daily equity data on Spark: from exchange feeds to trade signals and return forecasts."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from closebell import commands
from closebell.ml.datasets import CUTOFF, FEATURES
from closebell.ml.model import TreeSettings
from closebell.ml.registry import RETURN_MODEL
from closebell.plans.deployment import STORAGE_LOCATIONS
from closebell.plans.ingest import REFRESH_WEEKDAY
from closebell.plans.live import LIVE_JOBS
from closebell.plans.publish import ANALYTICS
from closebell.queries.catalog import all_queries
from closebell.sources.workspace import temporary_steps

EXCLUSIVE_OPTIONS = (("json-files", "json-lines"), ("leak-free", "list-skipped"))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and clear its working files afterwards."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    for names in EXCLUSIVE_OPTIONS:
        if all(getattr(options, name.replace("-", "_"), False) for name in names):
            parser.error("give --{} or --{}, not both".format(*names))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    with temporary_steps():
        options.run(options)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each is named after its function, and described by it."""
    parser = ArgumentParser(prog="closebell", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable[[Namespace], None], *shared: Callable) -> Callable:
        name = run.__name__.replace("_", "-")
        command = choices.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_options in shared:
            add_options(command.add_argument)
        return command.add_argument

    option = add(commands.init, _locations, _clock)
    option(
        "--adopt",
        metavar="FOLDER",
        help="start from the warehouse and buffer tables there",
    )
    option(
        "--seed", metavar="FOLDER", help="add the stocks of its listing_feed.parquet"
    )

    option = add(commands.ingest, _locations, _feeds)
    option(
        "--force-refresh", action="store_true", help="apply the lookups of any weekday"
    )
    option("--refresh-weekday", type=int, default=REFRESH_WEEKDAY, help="0 is Monday")
    option(
        "--into-database",
        action="store_true",
        help="the buffer is the configured database",
    )

    add(commands.ingest_tolerantly, _locations, _feeds)
    add(commands.refresh_metadata, _locations, _feeds)

    option = add(commands.backfill_sectors, _locations)
    option(
        "--listings", metavar="FOLDER", required=True, help="holds listing_feed.parquet"
    )

    add(commands.sync, _locations, _clock)
    add(commands.merge_late, _locations)
    add(commands.purge, _locations)
    option = add(commands.sync_database, _locations, _clock)
    option(
        "--purge", action="store_true", help="delete the synced rows from the database"
    )

    option = add(commands.transform, _locations)
    option("--only", choices=commands.PARTIAL_TRANSFORMS, help="build just this")
    add(commands.sync_and_transform, _locations, _clock)

    option = add(commands.publish, _locations)
    option(
        "--table", default="investment_signals", help="the database table to replace"
    )

    option = add(commands.publish_catalog, _locations)
    option("--schema", default=ANALYTICS, help="the schema in Spark's catalog")

    option = add(commands.prepare, _locations, _model, _cutoff, _mart_source)
    option("--features", nargs="+", default=FEATURES, metavar="COLUMN")
    option(
        "--leak-free",
        action="store_true",
        help="use the daily mart, and scale on train only",
    )
    option(
        "--list-skipped",
        action="store_true",
        help="also store the rows that lack a feature",
    )

    option = add(commands.train, _locations)
    option("--trees", type=int, default=TreeSettings.boosting_rounds)
    option("--depth", type=int, default=TreeSettings.max_depth)
    option("--learning-rate", type=float, default=TreeSettings.learning_rate)

    add(commands.score, _locations, _model, _cutoff, _mart_source)
    add(commands.run_all, _locations, _feeds, _clock, _cutoff)

    option = add(commands.stream, _locations, _cutoff)
    option("job", choices=LIVE_JOBS)
    option(
        "--inputs", metavar="FOLDER", required=True, help="holds the tables to follow"
    )
    option("--interval", help="such as '1 minute'; without it, stop once caught up")

    option = add(commands.query)
    option("name", choices=all_queries(), metavar="NAME")
    option("data_dir", metavar="FOLDER", help="holds the input tables")
    option(
        "--output", metavar="FOLDER", help="write the result to this new Parquet folder"
    )

    option = add(commands.sql, _locations)
    option("statement", metavar="STATEMENT")

    add(commands.list_queries)
    add(commands.compact, _tables)
    add(commands.remove_repeats, _locations)
    add(commands.list_unused, _tables)
    return parser


def _locations(option: Callable) -> None:
    option(
        "--root", metavar="FOLDER", required=True, help="holds all that the jobs store"
    )
    for place in STORAGE_LOCATIONS:
        option(
            f"--{place.replace('_', '-')}",
            metavar="FOLDER",
            help=f"default: ROOT/{place}",
        )


def _tables(option: Callable) -> None:
    option("tables", nargs="+", metavar="FOLDER", help="the folder of a stored table")


def _feeds(option: Callable) -> None:
    option(
        "--feeds", metavar="FOLDER", required=True, help="holds the landed responses"
    )
    option(
        "--json-files",
        action="store_true",
        help="they are JSON files, not Parquet tables",
    )
    option(
        "--json-lines",
        action="store_true",
        help="they are lines of JSON, with run notes",
    )
    option(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="skip earlier responses",
    )


def _clock(option: Callable) -> None:
    option(
        "--at", type=datetime.fromisoformat, default=datetime.now(), help="default: now"
    )


def _model(option: Callable) -> None:
    option("--model", default=RETURN_MODEL, help="the model's name in the registry")


def _cutoff(option: Callable) -> None:
    option(
        "--cutoff", type=date.fromisoformat, default=CUTOFF, help="the first test day"
    )


def _mart_source(option: Callable) -> None:
    option(
        "--mart-table", metavar="TABLE", help="read the mart from this database table"
    )
