"""Load booking files, and build, refresh and query the warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from foyer.functions.customers import register_customer_rules
from foyer.functions.dates import utc_now
from foyer.operators.governance import ANALYST, ROLES
from foyer.operators.records import CSV_SUFFIXES, list_errors
from foyer.plans import builds, loading
from foyer.plans.refresh import maintain_tables
from foyer.plans.tables import TABLES
from foyer.plans.views import register_views
from foyer.queries.catalog import JOBS
from foyer.session import build_session
from foyer.sources.inputs import read_input
from foyer.sources.landing import numbered_lines, read_uploads
from foyer.sources.warehouse import Warehouse
from foyer.streaming import bookings, customers, feed, files

STREAMS = {
    "files": files.ingest_files,
    "files-to-marts": files.files_to_marts,
    "feed-to-marts": feed.follow_changes,
    "new-customers": customers.insert_new_customers,
    "customer-versions": customers.merge_customer_versions,
    "customer-history": customers.keep_customer_history,
    "latest-bookings": bookings.keep_latest_bookings,
    "revenue-daily": bookings.keep_revenue_daily,
    "venue-days": bookings.keep_venue_daily_metrics,
}

WAREHOUSE_OPTION = {
    "dest": "warehouse_dir",
    "metavar": "DIR",
    "help": "the warehouse folder, on shared storage",
}
INPUTS_OPTION = {
    "required": True,
    "metavar": "DIR",
    "help": "the folder of input tables",
}
AS_OF_OPTION = {
    "type": date.fromisoformat,
    "metavar": "DATE",
    "help": "the reporting date",
}
SUFFIXES_OPTION = {
    "nargs": "+",
    "metavar": "ENDING",
    "help": "the endings of finished uploads, such as .csv .csv.gz",
}
TABLES_OPTION = {
    "nargs": "+",
    "choices": TABLES,
    "metavar": "TABLE",
    "help": "the derived tables to keep",
}
OUTPUT_OPTION = {
    "metavar": "DIR",
    "help": "write the whole result to this new Parquet folder instead of showing its start",
}


def list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs and streams."""
    for title, functions in (("Jobs", JOBS), ("Streams", STREAMS)):
        print(
            f"{title}:",
            *(
                f"  {name:<34}{_get_docstring_summary(function)}"
                for name, function in functions.items()
            ),
            sep="\n",
        )


def run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = JOBS[args.job]
    options = _get_function_options(job, args, ["warehouse_dir", "as_of"])
    _write_or_show(job(build_session(), args.inputs, **options), args.output)


def check_files(args: argparse.Namespace) -> None:
    """Validate the files in the landing folder and list their errors, without loading anything."""
    with numbered_lines(read_uploads(build_session(), args.landing)) as lines:
        _write_or_show(list_errors(lines, args.files, args.suffixes), args.output)


def load_lookups(args: argparse.Namespace) -> None:
    """Reload the calendar, pass plans and benefit catalogue, and rebuild their downstream tables."""
    builds.reload_lookups(_open_warehouse(args), args.inputs, args.as_of)


def build(args: argparse.Namespace) -> None:
    """Load new files from the landing folder and build every table."""
    totals_df = builds.build_from_files(
        _open_warehouse(args), args.landing, args.inputs, args.as_of, args.suffixes
    )
    totals_df.show(truncate=False)


def rebuild(args: argparse.Namespace) -> None:
    """Rebuild all tables from the raw table, and publish them only if the marts reconcile with the fact tables."""
    builds.rebuild_and_reconcile(_open_warehouse(args), args.inputs, args.as_of).show(
        truncate=False
    )


def stream(args: argparse.Namespace) -> None:
    """Ingest data that has arrived in a folder since the stream last ran."""
    start_stream = STREAMS[args.stream]
    options = _get_function_options(
        start_stream, args, ["as_of", "tables", "versioned", "suffixes", "every"]
    )
    start_stream(_open_warehouse(args), args.source, **options).awaitTermination()


def prepare_feed(args: argparse.Namespace) -> None:
    """Bootstrap the tables that the change feed will update, without storing a copy of the raw table."""
    builds.prepare_for_feed(_open_warehouse(args), args.inputs, args.as_of, args.tables)


def refresh(args: argparse.Namespace) -> None:
    """Refresh all tables as of a reporting date, and build any requested tables that are missing."""
    with _open_warehouse(args).transaction() as transaction:
        maintain_tables(transaction, args.as_of, args.tables)


def keep_fresh(args: argparse.Namespace) -> None:
    """Consume the change feed until stopped, triggering as often as the tables' freshness targets require."""
    warehouse = _open_warehouse(args)
    feed.follow_within_targets(
        warehouse, args.source, every=feed.target_interval(warehouse)
    ).awaitTermination()


def remediate(args: argparse.Namespace) -> None:
    """Apply the quarantine_fixes input table to quarantined lines, and load those that now pass validation."""
    with _open_warehouse(args).transaction() as transaction:
        result_df = loading.remediate(
            transaction, read_input(transaction.spark, args.inputs, "quarantine_fixes")
        )
    result_df.groupBy("resolved").count().show()


def list_folders(args: argparse.Namespace) -> None:
    """Print the folders referenced by the current warehouse snapshot. Other table folders can be expired."""
    print(*sorted(_open_warehouse(args).snapshot().folders()), sep="\n")


def query(args: argparse.Namespace) -> None:
    """Run SQL against the given role's views of the warehouse tables."""
    warehouse = _open_warehouse(args)
    register_customer_rules(warehouse.spark)
    register_views(warehouse.snapshot(), args.role)
    _write_or_show(warehouse.spark.sql(args.statement), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="foyer", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(action), description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_warehouse:
            subparser.add_argument("--warehouse", required=True, **WAREHOUSE_OPTION)
        return subparser

    add_command("jobs", list_jobs, needs_warehouse=False)

    subparser = add_command("run", run_job, needs_warehouse=False)
    subparser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command 'jobs'"
    )
    subparser.add_argument("--inputs", **INPUTS_OPTION)
    subparser.add_argument("--warehouse", **WAREHOUSE_OPTION)
    subparser.add_argument("--as-of", **AS_OF_OPTION)
    subparser.add_argument("--output", **OUTPUT_OPTION)

    subparser = add_command("check-files", check_files, needs_warehouse=False)
    subparser.add_argument("landing", help="the folder that files are uploaded to")
    subparser.add_argument(
        "--files",
        nargs="+",
        metavar="PATH",
        help="only these files, relative to that folder",
    )
    subparser.add_argument("--suffixes", default=CSV_SUFFIXES, **SUFFIXES_OPTION)
    subparser.add_argument("--output", **OUTPUT_OPTION)

    subparser = add_command("load-lookups", load_lookups)
    subparser.add_argument("--inputs", **INPUTS_OPTION)
    subparser.add_argument("--as-of", default=utc_now().date(), **AS_OF_OPTION)

    subparser = add_command("build", build)
    subparser.add_argument("landing", help="the folder that files are uploaded to")
    subparser.add_argument("--inputs", **INPUTS_OPTION)
    subparser.add_argument("--as-of", default=utc_now().date(), **AS_OF_OPTION)
    subparser.add_argument("--suffixes", default=CSV_SUFFIXES, **SUFFIXES_OPTION)

    subparser = add_command("rebuild", rebuild)
    subparser.add_argument("--inputs", **INPUTS_OPTION)
    subparser.add_argument("--as-of", default=utc_now().date(), **AS_OF_OPTION)

    subparser = add_command("stream", stream)
    subparser.add_argument(
        "stream", choices=STREAMS, metavar="STREAM", help="see the command 'jobs'"
    )
    subparser.add_argument("source", help="the folder to watch")
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, such as '5 minutes'",
    )
    subparser.add_argument("--tables", **TABLES_OPTION)
    subparser.add_argument(
        "--versioned",
        action="store_true",
        default=None,
        help="keep a customer version per move",
    )
    subparser.add_argument("--as-of", **AS_OF_OPTION)
    subparser.add_argument("--suffixes", **SUFFIXES_OPTION)

    subparser = add_command("prepare-feed", prepare_feed)
    subparser.add_argument("--inputs", **INPUTS_OPTION)
    subparser.add_argument("--tables", default=TABLES, **TABLES_OPTION)
    subparser.add_argument("--as-of", default=utc_now().date(), **AS_OF_OPTION)

    subparser = add_command("refresh", refresh)
    subparser.add_argument("--tables", default=(), **TABLES_OPTION)
    subparser.add_argument("--as-of", default=utc_now().date(), **AS_OF_OPTION)

    add_command("keep-fresh", keep_fresh).add_argument(
        "source", help="the folder of the change feed"
    )
    add_command("remediate", remediate).add_argument("--inputs", **INPUTS_OPTION)
    add_command("folders", list_folders)

    subparser = add_command("sql", query)
    subparser.add_argument("statement")
    subparser.add_argument("--role", choices=ROLES, default=ANALYST)
    subparser.add_argument("--output", **OUTPUT_OPTION)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the command-line arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foyer").setLevel(logging.INFO)
    args.action(args)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse_dir)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _get_function_options(
    function: Callable, args: argparse.Namespace, names: Sequence[str]
) -> dict[str, object]:
    """Return the named options that were provided. Exit with an error if any is not accepted by `function`."""
    options = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    if unsupported := options.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(
            f"{function.__name__} takes no {' and no '.join(sorted(unsupported))}"
        )
    return options


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)
