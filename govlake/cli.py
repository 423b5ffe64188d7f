"""Command-line interface for ``govlake``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.measures.definitions import MEASURES, MONTHLY_COST_USD
from govlake.measures.relationships import RELATIONSHIPS
from govlake.plans.catalog import TABLES
from govlake.plans.daily import RETRY_WAIT_SECONDS, IncompleteRun, run_daily
from govlake.plans.inventory import load_inventory
from govlake.plans.lakehouse import Lakehouse
from govlake.plans.policy import Policy
from govlake.queries.index import REPORTS, entry_points, needs_feeds
from govlake.queries.measures import measure_query
from govlake.session import create_session
from govlake.sources.feeds import FeedFolder
from govlake.streaming.jobs import STREAMS

log = logging.getLogger(__name__)

# CSV output escapes quotes by doubling them for spreadsheets, and preserves whitespace in names.
_OUTPUT_FORMATS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("govlake").setLevel(logging.INFO)
    try:
        options.run(options)
    except IncompleteRun as error:
        log.error("The run is incomplete: %s", error)
        return 1
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "govlake", description="Governance lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily = add_command("daily", _daily)
    daily.add_argument("--feeds", required=True)
    daily.add_argument("--lakehouse", required=True)
    daily.add_argument(
        "--date", required=True, type=date.fromisoformat, help="the run date"
    )
    daily.add_argument(
        "--before", type=_utc_time, help="leave out fetches from this time on"
    )
    daily.add_argument(
        "--only", nargs="+", choices=TABLES, default=TABLES, metavar="TABLE"
    )
    daily.add_argument(
        "--rebuild", action="store_true", help="replace derived tables in any case"
    )
    daily.add_argument("--active-days", type=int, default=Policy.active_days)
    daily.add_argument("--inactive-days", type=int, default=Policy.inactive_days)
    daily.add_argument("--horizon-weeks", type=int, default=Policy.horizon_weeks)
    daily.add_argument(
        "--keep-skipped", action="store_true", help="failed lookups close nothing"
    )
    daily.add_argument(
        "--retry-wait", type=float, default=RETRY_WAIT_SECONDS, metavar="SECONDS"
    )

    inventory = add_command("inventory", _inventory)
    inventory.add_argument("--feeds", required=True)
    inventory.add_argument("--lakehouse", required=True)
    inventory.add_argument(
        "--rows", type=int, default=50, help="held-back snapshots to print"
    )

    status = add_command("status", _status)
    status.add_argument("--lakehouse", required=True)
    detail_group = status.add_mutually_exclusive_group()
    tables_with_reports = [name for name, table in TABLES.items() if table.report]
    detail_group.add_argument(
        "--load-report", choices=tables_with_reports, metavar="TABLE"
    )
    detail_group.add_argument(
        "--unused", action="store_true", help="list folders that can be removed"
    )

    add_command("list", _list)

    report_parsers = add_command("report", _report).add_subparsers(
        required=True, metavar="REPORT"
    )
    for name, report in _get_reports().items():
        report_parser = report_parsers.add_parser(
            name, description=inspect.getdoc(report)
        )
        report_parser.set_defaults(report=report, fail=report_parser.error)
        _add_output_options(report_parser)
        for parameter in _get_report_parameters(report):
            _add_parameter(report_parser, parameter)

    measure = add_command("measure", _measure)
    _add_output_options(measure)
    measure.add_argument("measures", nargs="+", choices=MEASURES, metavar="MEASURE")
    measure.add_argument("--by", nargs="+", default=[], metavar="TABLE.COLUMN")
    measure.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("TABLE", "SQL")
    )
    optional_links = [link.name for link in RELATIONSHIPS if link.optional]
    measure.add_argument(
        "--links", nargs="+", default=[], choices=optional_links, metavar="LINK"
    )
    measure.add_argument(
        "--date", required=True, type=date.fromisoformat, help="the run date"
    )
    measure.add_argument(
        "--monthly-cost", type=float, default=MONTHLY_COST_USD, metavar="USD"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--feeds", required=True)
    stream.add_argument(
        "--folder", required=True, help="where the job keeps table and checkpoint"
    )
    stream.add_argument(
        "--every", help='keep running, with an interval like "5 minutes"'
    )
    return parser


def _get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return report functions by name, excluding ``measure_query``, which has its own command."""
    return {
        name: func
        for name, func in entry_points(REPORTS).items()
        if func is not measure_query
    }


def _get_report_parameters(report: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a report's parameters, excluding the Spark session and the folder."""
    return list(inspect.signature(report).parameters.values())[2:]


def _add_parameter(
    options: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is date:
        options.add_argument("--date", dest=parameter.name, type=date.fromisoformat)
    elif parameter.annotation == Collection[str]:
        options.add_argument(flag, nargs="+", default=parameter.default)
    else:
        options.add_argument(
            flag,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_output_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--folder", required=True, help="a lakehouse or a feed folder")
    options.add_argument("--output", help="a new folder for the whole result")
    options.add_argument("--format", choices=_OUTPUT_FORMATS, default="parquet")
    options.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _daily(options: argparse.Namespace) -> None:
    """Load new fetches, then publish the star schema and the forecast."""
    spark = create_session()
    lakehouse = Lakehouse(spark, options.lakehouse)
    run_daily(
        FeedFolder(spark, options.feeds, cutoff=options.before),
        lakehouse,
        options.date,
        policy=Policy(
            **{field.name: getattr(options, field.name) for field in fields(Policy)}
        ),
        only=options.only,
        rebuild=options.rebuild,
        retry_wait_seconds=options.retry_wait,
    )
    lakehouse.row_counts(options.only).show(len(TABLES), truncate=False)


def _inventory(options: argparse.Namespace) -> None:
    """Merge complete inventory snapshots and list those with missing pages."""
    spark = create_session()
    result = load_inventory(
        FeedFolder(spark, options.feeds), Lakehouse(spark, options.lakehouse)
    )
    result.held_back.orderBy(F.desc("ingestion_ts"), "feed").show(
        options.rows, truncate=False
    )


def _status(options: argparse.Namespace) -> None:
    """Show the status of the lakehouse tables, a table's latest load report, or unused folders."""
    lakehouse = Lakehouse(create_session(), options.lakehouse)
    if options.load_report:
        lakehouse.table(options.load_report).read_report().show(100, truncate=False)
    elif options.unused:
        for name in lakehouse.published():
            for folder in lakehouse.table(name).unused_folders():
                print(folder)
    else:
        lakehouse.status().show(len(TABLES), truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the available reports and measures."""
    for name, report in _get_reports().items():
        feed_note = " Needs the feed folder." if needs_feeds(report) else ""
        print(f"{name:26}{inspect.getdoc(report)}{feed_note}")
    print("\nMeasures:", ", ".join(MEASURES))


def _report(options: argparse.Namespace) -> None:
    """Run a report."""
    report = options.report
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_report_parameters(report)
    }
    if None in kwargs.values():
        options.fail(f"{report.__name__} needs --date")
    _output_result(report(create_session(), options.folder, **kwargs), options)


def _measure(options: argparse.Namespace) -> None:
    """Evaluate measures with optional grouping and filters."""
    conditions: dict[str, str] = {}
    for table, condition in options.where:
        conditions[table] = f"{conditions.get(table, 'true')} AND ({condition})"
    result = measure_query(
        create_session(),
        options.folder,
        options.measures,
        options.by,
        conditions,
        options.links,
        options.date,
        options.monthly_cost,
    )
    _output_result(result, options)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job continuously or until all available data is processed."""
    spark = create_session()
    job = STREAMS[options.name](spark, options.folder)
    feeds = FeedFolder(spark, options.feeds)
    if options.every:
        job.start(feeds, options.every).awaitTermination()
    else:
        job.catch_up(feeds)
        print(f"{job.table.path} holds {job.table.version().row_count} rows")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.save(
            options.output, options.format, **_OUTPUT_FORMATS[options.format]
        )
    else:
        result.show(options.rows, truncate=80)
