"""Run the parking jobs, searches and reports from a shell or a scheduler.

The exit status is 0 on success, 1 on failure, and 75 if another run still holds the storage root.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline import defaults, schemas
from kerbline.model.events import current_state, parse_reports
from kerbline.model.inventory import enrich_events
from kerbline.plans import (
    enrichment,
    history,
    hourly,
    landing,
    retention,
    serving,
    state,
)
from kerbline.plans.lake import Lake
from kerbline.quality.tables import (
    describe_table,
    probe_files,
    table_summaries,
    validate_table,
)
from kerbline.reports import REPORTS
from kerbline.search import near, street
from kerbline.search.sql_functions import register_search_functions
from kerbline.session import build_session
from kerbline.sources.feed import polled_events
from kerbline.sources.lease import RunInProgress, exclusive_run
from kerbline.sources.scratch import scratch_scope
from kerbline.sources.snapshots import read_snapshot
from kerbline.sources.tables import compact_table, migrate_tables, read_table
from kerbline.streaming.jobs import STREAM_JOBS, RejectLogger, StreamSettings

EXIT_FAILURE = 1
EXIT_TEMPFAIL = 75

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def land_polls(spark: SparkSession, args: Namespace) -> None:
    """Land the sound responses of a Parquet table of polls as raw JSON."""
    log.info(
        "%s",
        landing.land_polls(
            _read_polls(spark, args), _open_lake(spark, args).raw_events
        ),
    )


def land_inventory(spark: SparkSession, args: Namespace) -> None:
    """Replace the inventory snapshot by a fetched register."""

    def fetch() -> DataFrame:
        return (
            read_snapshot(spark, args.register)
            if args.format == "json"
            else spark.read.parquet(args.register)
        )

    if not landing.land_inventory(fetch, _open_lake(spark, args).snapshot):
        raise OSError(f"could not land {args.register}")


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Merge raw event files into the history, for a first load or a backfill."""
    lake = _open_lake(spark, args)
    with exclusive_run(spark, lake.leases):
        table = args.table or lake.history
        log.info(
            "%s",
            history.load_events(
                spark, args.raw or lake.raw_events, table, args.clock, args.days
            ),
        )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the inventory and enriched tables from the current snapshot."""
    lake = _open_lake(spark, args)
    with exclusive_run(spark, lake.leases):
        enrichment.refresh_enriched(
            spark, args.snapshot or lake.snapshot, *lake.roles.values(), args.format
        )


def hourly_run(spark: SparkSession, args: Namespace) -> None:
    """Load the newly landed events, then refresh the inventory and enriched tables."""
    hourly.hourly_run(spark, args.root, args.database)


def update_state(spark: SparkSession, args: Namespace) -> None:
    """Bring the table current_state up to date with a Parquet table of polls."""
    lake = _open_lake(spark, args)
    with exclusive_run(spark, lake.leases):
        state.seed_state(spark, lake.history, lake.current_state)
        state.upsert_state(
            parse_reports(polled_events(_read_polls(spark, args))), lake.current_state
        )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Serve the enriched table under another name, for every process that opens the root."""
    serving.publish_serving_view(spark, _open_lake(spark, args).enriched, args.name)


def reopen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover the tables and published names from the root's files, and show what the tables hold."""
    roles = Lake.reopen(spark, args.root, args.database).roles | (
        {"serving": args.name} if args.name else {}
    )
    return table_summaries(spark, roles)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Move tables to another file format, by default the history, inventory and enriched tables."""
    lake = Lake.reopen(spark, args.root, args.database)
    with exclusive_run(spark, lake.leases):
        migrate_tables(spark, args.tables or list(lake.roles.values()), args.format)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the small files that hourly loads leave in a table, by default the history."""
    lake = _open_lake(spark, args)
    with exclusive_run(spark, lake.leases):
        compact_table(spark, args.table or lake.history, args.sort_by)


def expirable(spark: SparkSession, args: Namespace) -> None:
    """List the raw batches past retention and the superseded versions. Nothing is deleted."""
    for folder in retention.expirable_folders(
        spark, _open_lake(spark, args), args.clock or datetime.now(UTC), args.days
    ):
        print(folder)


def expiry_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each raw batch past retention with the events that only such batches hold. Nothing is deleted."""
    folder = args.raw or _open_lake(spark, args).raw_events
    return retention.expiry_report(
        spark, folder, args.clock or datetime.now(UTC), args.days
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job, for good or until it has caught up, and show its result."""
    job = STREAM_JOBS[args.job]
    lake = _open_lake(spark, args)
    settings = StreamSettings(
        lake, args.job.replace("-", "_"), args.interval, args.source, args.gazetteer
    )
    spark.streams.addListener(listener := RejectLogger())
    try:
        with exclusive_run(
            spark,
            lake.leases if job.writes_history else f"{lake.leases}/{settings.name}",
        ):
            job.start(spark, settings).awaitTermination()
    finally:
        spark.streams.removeListener(listener)
    return job.read(spark, settings)


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check that enrichment gave the stored events coordinates."""
    lake = _open_lake(spark, args)
    return validate_table(spark, args.table or lake.enriched)


def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the column names and types of a table, by default the enriched one."""
    lake = _open_lake(spark, args)
    return describe_table(spark, args.table or lake.enriched)


def probe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Inspect a table's data files without the catalog."""
    return probe_files(spark, args.location)


def search_street(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find spots by a piece of their street label."""
    return street.search_street(
        _read_search_table(spark, args), args.street, args.status, args.limit
    )


def list_streets(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the first street labels that have events."""
    return street.list_streets(
        read_table(spark, _open_lake(spark, args).enriched), args.limit
    )


def search_near(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the nearest spots around an address."""
    rows = _read_search_table(spark, args)
    gazetteer = spark.read.parquet(args.gazetteer)
    return near.search_near_address(
        rows, gazetteer, args.address, args.status, args.limit, args.radius
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over the tables, with the searches as table functions."""
    spark.read.parquet(args.gazetteer).createOrReplaceTempView("gazetteer")
    register_search_functions(spark, _open_lake(spark, args).enriched, "gazetteer")
    return spark.sql(args.statement)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a report from a folder of Parquet exports."""
    return REPORTS[args.name](spark, args.data)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *options: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            name, help=summary, description=summary, parents=options
        )
        command.set_defaults(run=run)
        return command

    lake, result, aging, search, table, gazetteer = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    lake.add_argument(
        "--root", required=True, help="storage root that holds the raw files and tables"
    )
    lake.add_argument(
        "--database",
        default="parking",
        help="catalog name of the tables under the root",
    )
    result.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result.add_argument(
        "--show", type=int, default=20, help="number of result rows to show"
    )
    aging.add_argument(
        "--clock",
        type=_instant,
        help="ISO time from which the age of raw batches is counted",
    )
    aging.add_argument(
        "--days", type=int, default=defaults.RETENTION_DAYS, help="retention period"
    )
    search.add_argument("--status", default=defaults.DEFAULT_STATUS)
    search.add_argument("--limit", type=int, default=defaults.DEFAULT_LIMIT)
    search.add_argument(
        "--now",
        action="store_true",
        help="search current states instead of all history",
    )
    table.add_argument("--table", help="qualified table name, if not the root's own")
    gazetteer.add_argument(
        "--gazetteer",
        required=True,
        help="Parquet table of addresses and their coordinates",
    )

    add(land_polls, lake).add_argument("polls")
    command = add(land_inventory, lake)
    command.add_argument("register")
    command.add_argument("--format", choices=["json", "parquet"], default="json")
    add(load_history, lake, aging, table).add_argument(
        "--raw", help="folder or glob, if not the root's own"
    )
    command = add(refresh, lake)
    command.add_argument("--snapshot", help="snapshot location, if not the root's own")
    command.add_argument(
        "--format",
        help="file format of the two tables, such as orc, if not the one they have",
    )
    add(hourly_run, lake)
    add(update_state, lake).add_argument("polls")
    add(publish, lake).add_argument("name")
    add(reopen, lake, result).add_argument(
        "--name", help="a published name to read through as well"
    )
    command = add(migrate, lake)
    command.add_argument("format", help="any file format of Spark's, such as orc")
    command.add_argument("--tables", nargs="+", help="qualified table names")
    command = add(compact, lake, table)
    command.add_argument(
        "--sort-by",
        nargs="+",
        default=[],
        help="columns that queries filter on, such as latitude",
    )
    add(expirable, lake, aging)
    add(expiry_report, lake, aging, result).add_argument(
        "--raw", help="landing folder, if not the root's own"
    )
    command = add(stream, lake, result)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--interval",
        help='keep running and look for new files this often, such as "5 minutes"',
    )
    command.add_argument(
        "--source",
        help="folder in which the requests or replies arrive as Parquet files",
    )
    command.add_argument(
        "--gazetteer", help="Parquet table of addresses, for near-requests"
    )
    add(validate, lake, result, table)
    add(describe, lake, result, table)
    add(probe, result).add_argument("location")
    add(search_street, lake, result, search).add_argument(
        "street", nargs="?", default=""
    )
    add(list_streets, lake, result).add_argument(
        "--limit", type=int, default=defaults.DEFAULT_STREET_LIST_LIMIT
    )
    command = add(search_near, lake, result, search, gazetteer)
    command.add_argument("address")
    command.add_argument(
        "--radius", type=float, default=defaults.DEFAULT_RADIUS_METERS, help="in metres"
    )
    add(sql, lake, result, gazetteer).add_argument("statement")
    reports = add(report).add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in REPORTS.items():
        reports.add_parser(
            name, help=inspect.getdoc(function), parents=[result]
        ).add_argument("--data", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = args.run(SparkSession.getActiveSession() or build_session(), args)
            if result is not None:
                _output_result(result, args)
    except RunInProgress as error:
        log.error("%s", error)
        return EXIT_TEMPFAIL
    except Exception:
        log.exception("%s failed", args.run.__name__)
        return EXIT_FAILURE
    return 0


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake.open(spark, args.root, args.database)


def _read_polls(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.FEED_POLLS_SCHEMA).parquet(args.polls)


def _read_search_table(spark: SparkSession, args: Namespace) -> DataFrame:
    lake = _open_lake(spark, args)
    if args.now:
        return enrich_events(
            current_state(read_table(spark, lake.history)),
            read_table(spark, lake.inventory),
        )
    return read_table(spark, lake.enriched)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
