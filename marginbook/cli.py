"""Command-line interface. See `python -m marginbook --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marginbook.plans import load
from marginbook.plans.report import run_full_report, publish_report_from_tables
from marginbook.plans.sql_script import run_script
from marginbook.queries.catalog import get_all_queries
from marginbook.runtime.session import session_builder
from marginbook.schemas import ORDER_ITEMS, SELLERS
from marginbook.sources.delivery import Delivery, DeliveryRejectedError
from marginbook.sources.store import FILE_FORMATS, TableStore
from marginbook.window import DEFAULT_DAYS, ReportWindow, today

log = logging.getLogger(__package__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if strict validation rejects the input delivery."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(session_builder().getOrCreate(), args).show(truncate=False)
    except DeliveryRejectedError as error:
        log.error("delivery refused: %s", error)
        return 1
    return 0


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.loaded:
        tables = TableStore(spark, args.input).snapshot()
        store = TableStore(spark, args.output)
        return publish_report_from_tables(
            tables, store, ReportWindow(args.as_of, args.days), args.format
        )
    options = {"strict": args.strict, "file_format": args.format}
    return run_full_report(
        spark, args.input, args.output, args.as_of, args.days, **options
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, args.output)
    delivery = Delivery.from_folder(spark, args.input)
    if args.strict:
        delivery.require_flawless()
    load.load_delivery(store, delivery)
    return load.reconcile_load(store.snapshot())


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = TableStore(spark, args.input).snapshot()
    window = ReportWindow(args.as_of, args.days)
    items = tables.read(ORDER_ITEMS.name)
    sellers = tables.read(SELLERS.name)
    result = run_script(args.script, load.read_orders(tables), items, sellers, window)
    return TableStore(spark, args.output).publish(args.script.stem, result, args.format)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query_fn = get_all_queries()[args.name].run
    all_options = {
        "window": ReportWindow(args.as_of, args.days),
        "as_of": args.as_of,
        "output_dir": args.output,
    }
    options = {
        name: all_options[name]
        for name in inspect.signature(query_fn).parameters
        if name in all_options
    }
    result = query_fn(spark, args.input, **options)
    return (
        result
        if "output_dir" in options
        else TableStore(spark, args.output).publish(args.name, result)
    )


def _parse_days(text: str) -> int:
    if int(text) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return int(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marginbook")
    subparsers = parser.add_subparsers(required=True)
    report = subparsers.add_parser(
        "report", help="publish the report from a folder of CSV files"
    )
    loader = subparsers.add_parser(
        "load", help="load a folder of CSV files into stored tables"
    )
    sql = subparsers.add_parser(
        "sql", help="publish the result of a SQL file over loaded tables"
    )
    query = subparsers.add_parser(
        "query",
        help="run a ready-made job over a folder of Parquet tables",
        epilog="\n".join(
            f"{name}: {job.purpose}" for name, job in get_all_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument(
        "--loaded", action="store_true", help="read the output of an earlier load"
    )
    sql.add_argument("script", type=Path)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    for subparser, handler in (
        (report, _run_report),
        (loader, _load),
        (sql, _run_sql),
        (query, _run_query),
    ):
        subparser.set_defaults(command=handler)
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument("--output", required=True, help="folder to publish to")
    for subparser in (report, sql, query):
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, default=today(), help="report day"
        )
        subparser.add_argument(
            "--days",
            type=_parse_days,
            default=DEFAULT_DAYS,
            help="length of the window",
        )
    for subparser in (report, sql):
        subparser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    for subparser in (report, loader):
        subparser.add_argument(
            "--strict", action="store_true", help="refuse a delivery with any fault"
        )
    return parser
