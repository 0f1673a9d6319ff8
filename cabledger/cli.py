"""Command-line interface with one subcommand per job, for manual or scheduled runs.

Validation commands exit with status 1 if a check fails.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabledger.catalog import discover_queries
from cabledger.feeds import FEEDS
from cabledger.months import month_window
from cabledger.outputs import OutputPaths
from cabledger.plans.backfill import rearchive_months, backfill_year
from cabledger.plans.compaction import compact_feed
from cabledger.plans.evolving_table import EvolvingTable
from cabledger.plans.file_summaries import FileSummaries
from cabledger.plans.monthly_run import run_monthly_batch
from cabledger.plans.questions import query_warehouse
from cabledger.plans.scheduled_refresh import PUBLISHED, read_run_log, refresh_warehouse
from cabledger.plans.star_model import audit_star_model, load_star_model
from cabledger.plans.verification import find_stale_months
from cabledger.quality.cleaning import clean_and_store
from cabledger.quality.quarantine import validate_files
from cabledger.session import open_session
from cabledger.sinks.database import URL_SETTING, Database
from cabledger.sinks.folders import write_new_folder
from cabledger.sinks.warehouse import export_report
from cabledger.sources.archive import RawArchive
from cabledger.sources.landing import LandingFolder
from cabledger.sources.lines import read_landed_lines
from cabledger.sources.tables import SourceTables
from cabledger.sources.zone_csv import read_text_csv
from cabledger.streaming.job import catch_up
from cabledger.streaming.layers import RawTable


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cabledger").setLevel(logging.INFO)
    with open_session(f"cabledger {arguments.command}", dict(arguments.conf)) as spark:
        arguments.job(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the handler as ``job``."""
    parser = argparse.ArgumentParser(prog="cabledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, job, *folders: str) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, help=f"the {folder} folder")
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, KEY=VALUE",
        )
        sub.set_defaults(job=job)
        return sub

    check_parser = add_command("check", check_files, "landing")
    run_parser = add_command("run", run_months, "landing", "output")
    report_parser = add_command("report", report_window, "landing", "output")
    refresh_parser = add_command("refresh", refresh, "landing", "output", "warehouse")
    refresh_parser.add_argument(
        "--runs", type=int, default=1, help="how many monthly runs to make"
    )
    for sub in (check_parser, run_parser, report_parser, refresh_parser):
        sub.add_argument(
            "--year", type=int, required=True, help="the year of the newest month"
        )
        sub.add_argument(
            "--month", type=int, required=True, help="the newest month, 1 to 12"
        )
        sub.add_argument(
            "--n-month", type=int, default=6, help="how many months to take"
        )
    run_parser.add_argument(
        "--table", default="revenue_zones", help="the warehouse table"
    )
    run_parser.add_argument(
        "--allow-missing", action="store_true", help="go on if a file has not landed"
    )
    run_parser.add_argument(
        "--jdbc", action="store_true", help=f"publish to {URL_SETTING}"
    )

    backfill_parser = add_command("backfill", backfill, "landing", "output")
    backfill_parser.add_argument(
        "--year", type=int, required=True, help="the year to convert"
    )
    verify_parser = add_command("verify", verify, "landing", "output")
    verify_parser.add_argument(
        "--repair", action="store_true", help="convert stale months anew"
    )
    add_command("ingest", ingest, "landing", "output")
    add_command("evolve", evolve, "landing", "output")
    add_command("compact", compact, "output")
    add_command("clean", clean, "output")
    add_command("star", build_star_model, "output")
    export_parser = add_command("export", export, "output")
    export_parser.add_argument(
        "--table", required=True, help="the database table to replace"
    )

    ask_parser = add_command("ask", ask_sql, "output")
    ask_parser.add_argument("sql", help="the question, as SQL text")
    query_parser = add_command("query", run_query, "data")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'cabledger list'"
    )
    for sub in (report_parser, ask_parser, query_parser):
        sub.add_argument(
            "--save", help="a new Parquet folder for the result, in place of printing"
        )
        sub.add_argument("--rows", type=int, default=20, help="how many rows to print")
    return parser


def list_queries() -> None:
    """Print each query's name and the first line of its docstring."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def check_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate the header and every line of the landed files in a month window before loading."""
    months = month_window(arguments.n_month, arguments.year, arguments.month)
    landing = LandingFolder(spark, arguments.landing)
    missing_files = landing.absent_files(months)
    results = sorted(validate_files(read_landed_lines(landing, months)).collect())
    for result in results:
        metrics = result.asDict()
        print(
            f"{metrics.pop('file_path')}:",
            *(f"{name}={metrics[name]}" for name in metrics),
        )
    failed_files = missing_files + [
        result.file_path for result in results if not result.loadable
    ]
    if failed_files:
        raise SystemExit(f"absent or not loadable: {', '.join(failed_files)}")


def run_months(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load a window of months and publish their revenue report."""
    summary = run_monthly_batch(
        spark,
        arguments.landing,
        arguments.output,
        arguments.table,
        arguments.n_month,
        arguments.year,
        arguments.month,
        arguments.allow_missing,
        Database.configured(spark) if arguments.jdbc else None,
    )
    for (feed, month), action in summary.actions.items():
        print(f"{feed} {month:%Y-%m}: {action}")
    print(f"{arguments.table} holds {summary.published.loaded_rows} rows")


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the monthly batches up to the given month, writing to a persistent warehouse folder."""
    run_dates = reversed(month_window(arguments.runs, arguments.year, arguments.month))
    statuses = refresh_warehouse(
        spark,
        arguments.landing,
        arguments.output,
        arguments.warehouse,
        arguments.n_month,
        run_dates,
    )
    read_run_log(spark, arguments.output).orderBy("run", ascending=False).show()
    if failed := [
        f"{month:%Y-%m}" for month, status in statuses.items() if status != PUBLISHED
    ]:
        raise SystemExit(f"not published: {', '.join(failed)}")


def report_window(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Report on a window of archived months with the landed zone lookup, reading only new trips."""
    months = month_window(arguments.n_month, arguments.year, arguments.month)
    archive = _archive(spark, arguments)
    summaries = FileSummaries(spark, OutputPaths(arguments.output).file_summaries)
    for feed in FEEDS:
        summaries.catch_up(archive, feed, months)
        for month in sorted(set(months).difference(archive.complete_months(feed))):
            print(
                f"{feed.name} {month:%Y-%m}: not archived, so missing from the report"
            )
    lookup = read_text_csv(spark, LandingFolder(spark, arguments.landing).lookup_path)
    _save_or_show(summaries.report(lookup, months), arguments)


def backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reprocess a year's files and report its revenue by location ID."""
    report = backfill_year(spark, arguments.landing, arguments.output, arguments.year)
    print(f"{OutputPaths(arguments.output).revenue} holds {report.count()} rows")


def verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Find months whose landed file has changed since it was archived."""
    landing = LandingFolder(spark, arguments.landing)
    archive = _archive(spark, arguments)
    stale = {feed: find_stale_months(landing, archive, feed) for feed in FEEDS}
    names = ", ".join(
        f"{feed.name} {month:%Y-%m}" for feed in FEEDS for month in stale[feed]
    )
    if not names:
        print("the archive matches the landed files")
    elif arguments.repair:
        for feed, months in stale.items():
            rearchive_months(landing, archive, feed, months)
        print(f"converted anew: {names}")
    else:
        raise SystemExit(f"stale: {names}")


def ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append files that have landed since the last run to the streaming raw tables."""
    landing = LandingFolder(spark, arguments.landing)
    outputs = OutputPaths(arguments.output)
    tables = [RawTable(landing, feed, outputs.streamed(feed.name)) for feed in FEEDS]
    catch_up(tables)
    for table in tables:
        print(f"{table.folder} holds {table.read().count()} rows")


def evolve(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load new files into raw tables, evolving the schema to keep every column in their headers."""
    landing = LandingFolder(spark, arguments.landing)
    for feed in FEEDS:
        table = EvolvingTable(spark, OutputPaths(arguments.output).evolving, feed)
        months = table.load(landing.files(feed))
        print(
            f"{feed.name}: loaded {len(months)} months; {len(table.read().columns)} columns"
        )


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact archived months that consist of many small files."""
    for feed in FEEDS:
        months = compact_feed(_archive(spark, arguments), feed)
        print(f"{feed.name}: compacted {len(months)} months")


def clean(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate and deduplicate the archived trips, storing clean and rejected rows separately."""
    tables = SourceTables(spark, arguments.output)
    folder = OutputPaths(arguments.output).clean_trips
    cleaned = clean_and_store(tables.trips(), tables.zone_lookup(), folder)
    print(f"{folder} holds {cleaned.clean.count()} clean trips")


def build_star_model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the dashboard's star schema from the archived trips and audit its foreign keys."""
    tables = SourceTables(spark, arguments.output)
    root = OutputPaths(arguments.output).star_model
    load_star_model(tables.trips(), tables.zone_lookup(), root)
    audit_star_model(spark, root).orderBy("foreign_key").show(truncate=False)


def export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the stored revenue report to the database that spark.cabledger.jdbc.url names."""
    report_path = OutputPaths(arguments.output).revenue_zones
    audit = export_report(Database.configured(spark), report_path, arguments.table)
    if not audit.balanced:
        raise SystemExit(f"{arguments.table} does not hold the report: {audit}")
    print(f"{arguments.table} holds {audit.loaded_rows} rows")


def ask_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run ad hoc SQL on trips_data and the last run's fact_trip, zone_lookup and revenue_zones."""
    _save_or_show(query_warehouse(spark, arguments.output, arguments.sql), arguments)


def run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on a data folder, or on the output folder of the monthly run."""
    _save_or_show(discover_queries()[arguments.name](spark, arguments.data), arguments)


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> RawArchive:
    return RawArchive(spark, OutputPaths(arguments.output).archive)


def _save_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        print(
            f"{arguments.save} holds {write_new_folder(result, arguments.save).count()} rows"
        )
    else:
        result.show(arguments.rows, truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
