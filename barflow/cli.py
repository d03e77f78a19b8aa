"""Command-line interface with one subcommand per scheduled or manually triggered job."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from barflow.functions.dates import Month
from barflow.functions.trends import LABELS
from barflow.plans import batches, ingest
from barflow.plans.database_load import RelationalWarehouse, load_into_database
from barflow.plans.scheduled import RAW, run_once
from barflow.plans.transform import transform_pending
from barflow.registry import discover_queries
from barflow.session import create_session
from barflow.sources.lake import Lake
from barflow.sources.snapshot import read_vendor_source
from barflow.streaming.lake_watch import load_new_files
from barflow.warehouse.catalog import Warehouse
from barflow.warehouse.ledger import UNCHANGED


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    options.job(options)


def _run(options: argparse.Namespace) -> None:
    """Land the source, ingest the due months and load the pending files."""
    report = run_once(
        create_session(),
        options.source,
        options.lake,
        options.warehouse,
        limit=options.months,
        database=options.database,
        date_formats=options.date_format,
        target=_create_relational_warehouse(options),
    )
    _print_months(report.months)
    _print_status_counts(report.files)


def _ingest(options: argparse.Namespace) -> None:
    """Publish and record source data by month, dropping rows with no date or ticker."""
    lake = _create_lake(options)
    ledger = _create_warehouse(options).month_ledger
    source = read_vendor_source(lake.spark, options.source)
    bars = ingest.parse_source_bars(source, options.date_format).dropna(subset="ticker")
    if options.revisions:
        statuses = ingest.ingest_revisions(bars, lake, ledger)
        _print_months(
            sorted(month for month in statuses if statuses[month] != UNCHANGED)
        )
    else:
        _print_months(ingest.ingest_months(bars, lake, ledger, options.months))


def _transform(options: argparse.Namespace) -> None:
    """Load the lake's new and changed files into the feature table."""
    if target := _create_relational_warehouse(options):
        _print_status_counts(load_into_database(_create_lake(options), target))
    else:
        _print_status_counts(
            transform_pending(_create_lake(options), _create_warehouse(options))
        )


def _watch(options: argparse.Namespace) -> None:
    """Load the files that have arrived since the last run with the given checkpoint."""
    load_new_files(
        _create_lake(options), _create_warehouse(options), options.checkpoint
    )


def _roll_back(options: argparse.Namespace) -> None:
    """Delete the rows of files that were never recorded as loaded."""
    print(
        f"Files rolled back: {batches.roll_back_unrecorded_rows(_create_warehouse(options)).count()}"
    )


def _repair(options: argparse.Namespace) -> None:
    """Check all stored features against their closes, and recompute the stale ones."""
    print(f"Rows repaired: {batches.repair_stale_features(_create_warehouse(options))}")


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files that loads have left in the feature table."""
    months = _create_warehouse(options).features.store.compact()
    print(f"Months compacted: {', '.join(map(str, months)) or 'none'}")


def _read(options: argparse.Namespace) -> None:
    """Read rows of the feature table by date, month or trend label."""
    feature_table = _create_warehouse(options).features
    df = feature_table.read(options.start, options.end, options.month, options.label)
    _write_or_show(df, options.output)


def _query(options: argparse.Namespace) -> None:
    """Run a named query over a directory of input tables."""
    _write_or_show(
        discover_queries()[options.name](create_session(), options.data), options.output
    )


def _list(options: argparse.Namespace) -> None:
    """Show the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _create_lake(options: argparse.Namespace) -> Lake:
    return Lake(create_session(), f"{options.lake}/{RAW}")


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(create_session(), options.warehouse, options.database)


def _create_relational_warehouse(
    options: argparse.Namespace,
) -> RelationalWarehouse | None:
    if not options.jdbc_url:
        return None
    return RelationalWarehouse.at(
        create_session(), options.jdbc_url, *options.jdbc_tables
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _print_months(months: Sequence[Month]) -> None:
    print(f"Months ingested: {', '.join(map(str, months)) or 'none'}")


def _print_status_counts(report: DataFrame) -> None:
    counts = sorted(report.groupBy("status").count().collect())
    print(
        f"Files: {', '.join(f'{count} {status}' for status, count in counts) or 'none pending'}"
    )


def _parse_month_limit(text: str) -> int | None:
    if text != "all" and int(text) < 1:
        raise argparse.ArgumentTypeError("must be a positive number or 'all'")
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    source, lake, warehouse, target, output = parent_parsers
    source.add_argument(
        "--source", required=True, help="the vendor's CSV or Parquet history"
    )
    source.add_argument(
        "--months",
        type=_parse_month_limit,
        default=1,
        help="how many to take, or 'all'",
    )
    source.add_argument(
        "--date-format", action="append", default=[], help="a pattern beside ISO"
    )
    lake.add_argument(
        "--lake", required=True, help=f"the folder whose {RAW}/ holds the CSV files"
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the tables"
    )
    warehouse.add_argument("--database", help="the name of the warehouse in Spark SQL")
    target.add_argument(
        "--jdbc-url", help="append features and file ledger to this database instead"
    )
    target.add_argument(
        "--jdbc-tables", nargs=2, default=[], metavar=("FEATURES", "LEDGER")
    )
    output.add_argument(
        "--output", help="a new folder to write the rows to, as Parquet"
    )

    parser = argparse.ArgumentParser(
        prog="barflow", description="Price-bar jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("run", _run, source, lake, warehouse, target)
    add_command("ingest", _ingest, source, lake, warehouse).add_argument(
        "--revisions",
        action="store_true",
        help="revisit all months and republish changed ones",
    )
    add_command("transform", _transform, lake, warehouse, target)
    add_command("watch", _watch, lake, warehouse).add_argument(
        "--checkpoint", required=True
    )
    add_command("roll-back", _roll_back, warehouse)
    add_command("repair", _repair, warehouse)
    add_command("compact", _compact, warehouse)
    read_parser = add_command("read", _read, warehouse, output)
    read_parser.add_argument(
        "--start", type=datetime.fromisoformat, help="the first instant, in UTC"
    )
    read_parser.add_argument(
        "--end", type=datetime.fromisoformat, help="the first instant to leave out"
    )
    read_parser.add_argument("--month", type=Month.parse, help="as YYYY-MM")
    read_parser.add_argument("--label", choices=LABELS)
    query_parser = add_command("query", _query, output)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    add_command("list", _list)
    return parser
