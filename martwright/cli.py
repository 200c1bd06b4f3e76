"""Run the warehouse jobs. The exit code is 1 if a job reports a failure."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.erasure import erase_expired_accounts
from martwright.plans.grading import grade_export
from martwright.plans.nightly import run_nightly
from martwright.plans.publish import publish_as_csv
from martwright.plans.refresh import refresh_staging
from martwright.plans.release import release_warehouse
from martwright.plans.staging import load_staging
from martwright.plans.warehouse import Build, build_warehouse
from martwright.quality.files import profile_files, profile_csv_folder
from martwright.queries.catalog import QUERIES
from martwright.runtime.literals import create_local_dataframe
from martwright.session import get_session
from martwright.sources.export import PARQUET_NAME_TEMPLATE, Export
from martwright.sources.inbox import parse_files, read_inbox_folder
from martwright.sources.load_state import STATE_COLUMNS
from martwright.sources.tables import Store, Table

# The preview of a query that is run without --output. Reports are always shown whole.
PREVIEW_ROWS = 50
ALL_ROWS = 2**31 - 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv`, by default that of the process, and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    failed = args.command(get_session(), args)
    return 1 if failed else 0


def profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the shape of each CSV file in a folder, whatever its name or size, or that it is broken."""
    _write_or_show(profile_csv_folder(spark, args.folder), args, _show)


def inbox(spark: SparkSession, args: argparse.Namespace) -> None:
    """As profile, but faster for a folder of very many small files."""
    _write_or_show(
        profile_files(parse_files(read_inbox_folder(spark, args.folder))), args, _show
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an export to a new location, such as an object store, as CSV."""
    publish_as_csv(_create_export(spark, args), args.target)


def grade(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Grade an export on missing keys, repeated keys and missing cells."""
    grades = grade_export(_create_export(spark, args), Store(spark, args.reports))
    for report in (grades.tables, grades.columns, grades.issues):
        _show(report)
    return grades.verdict == "FAILED"


def stage(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace all staging tables by the cleaned export."""
    report = _show(
        load_staging(_create_export(spark, args), Store(spark, args.staging))
    )
    return not report.filter("status <> 'loaded'").isEmpty()


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh each staging table in full, by key or by timestamp."""
    loads = refresh_staging(
        _create_export(spark, args), Store(spark, args.staging), args.now
    )
    _show(create_local_dataframe(spark, loads, STATE_COLUMNS))


def build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the warehouse from staging and validate it."""
    return _has_failed(build_warehouse(*_create_stores(spark, args)))


def release(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stage an export, rebuild the warehouse, and publish its tables in a namespace of Spark's catalog."""
    return _has_failed(
        release_warehouse(
            _create_export(spark, args), *_create_stores(spark, args), args.namespace
        )
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Erase the accounts that have bought nothing since a date from staging and the warehouse."""
    return _has_failed(
        erase_expired_accounts(*_create_stores(spark, args), args.inactive_since)
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop a table's superseded rows and combine its small files. Stop the job that writes to it first."""
    Table.at(spark, args.table).compact(args.cluster_by)


def nightly(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Grade, refresh and build in one run."""
    return (
        _show(
            run_nightly(
                _create_export(spark, args), *_create_stores(spark, args), args.now
            )
        ).first()["verdict"]
        == "FAILED"
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the collector's Parquet tables, or a mart report on a warehouse."""
    _write_or_show(QUERIES[args.name](spark, args.folder), args, _preview)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on the tables of a staging or warehouse folder."""
    Store(spark, args.folder).create_views()
    _write_or_show(spark.sql(args.statement), args, _preview)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *positional: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name in positional:
            options.add_argument(name)
        if "export" in positional:
            options.add_argument(
                "--files",
                default=PARQUET_NAME_TEMPLATE,
                help="file name pattern, such as 'shop_{}.csv'",
            )
            options.add_argument(
                "--time-format",
                help="how times that are not ISO are written: 'dd/MM/yyyy HH:mm:ss'",
            )
        return options

    add(publish, "export", "target")
    add(grade, "export", "reports")
    add(stage, "export", "staging")
    add(build, "staging", "warehouse")
    add(release, "export", "staging", "warehouse", "namespace")
    add(erase, "staging", "warehouse").add_argument(
        "inactive_since", type=datetime.fromisoformat
    )
    add(compact, "table").add_argument(
        "--cluster-by", nargs="+", default=(), help="columns that readers filter on"
    )
    for timed in (
        add(refresh, "export", "staging"),
        add(nightly, "export", "staging", "warehouse"),
    ):
        timed.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="the time of the run",
        )
    named = add(query, "folder")
    named.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    for reading in (
        named,
        add(sql, "folder", "statement"),
        add(profile, "folder"),
        add(inbox, "folder"),
    ):
        reading.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
    return parser


def _create_export(spark: SparkSession, args: argparse.Namespace) -> Export:
    return Export(spark, args.export, args.files, args.time_format)


def _create_stores(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Store, Store]:
    return Store(spark, args.staging), Store(spark, args.warehouse)


def _has_failed(result: Build) -> bool:
    _show(result.validation)
    return result.verdict == "FAILED"


def _write_or_show(
    result: DataFrame, args: argparse.Namespace, show: Callable[[DataFrame], object]
) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        show(result)


def _preview(result: DataFrame) -> None:
    result.show(PREVIEW_ROWS, truncate=False)


def _show(report: DataFrame) -> DataFrame:
    report.show(ALL_ROWS, truncate=False)
    return report
