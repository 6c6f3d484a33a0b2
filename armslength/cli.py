"""CLI entry point: run ``python -m armslength <command>``, or spark-submit ``__main__.py``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from armslength import workflow
from armslength.plans.index import QUERIES
from armslength.session import build_session
from armslength.sources.warehouse import Warehouse
from armslength.spec import DEFAULT_SEED


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 for a failed data test or a missing layer, otherwise 0."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("armslength").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.handler(args)
    except (workflow.DataQualityError, FileNotFoundError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    """Go from loan files to the stored verdict and its reports."""
    result = workflow.run_experiment(_get_warehouse(args), args.loan_files, args.seed)
    _show("result", result, vertical=True)


def _prepare(args: argparse.Namespace) -> None:
    """Turn loan files into the raw experiment table."""
    warehouse = _get_warehouse(args)
    workflow.land_loan_files(warehouse, args.loan_files)
    workflow.prepare_raw(warehouse, args.seed)


def _build(args: argparse.Namespace) -> None:
    """Build the staging, intermediate and result layers."""
    warehouse = _get_warehouse(args)
    events = warehouse.spark.read.parquet(args.events) if args.events else None
    _show("result", workflow.build_layers(warehouse, events), vertical=True)


def _test(args: argparse.Namespace) -> None:
    """Run the data tests on the built layers."""
    warehouse = _get_warehouse(args)
    workflow.register_layers(warehouse)
    check_results = warehouse.publish(
        workflow.TEST_OUTCOMES, workflow.check_layers(warehouse)
    )
    _show("data tests", check_results)
    workflow.require_checks_passed(check_results.filter("layer = 'staging'"))


def _report(args: argparse.Namespace) -> None:
    """Store and print the reports, and refresh the dashboard extract."""
    warehouse = _get_warehouse(args)
    workflow.register_layers(warehouse)
    for name, report in workflow.publish_reports(warehouse).items():
        _show(name, report)
    workflow.publish_dashboard(warehouse, args.extract)


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement on the built layers."""
    warehouse = _get_warehouse(args)
    workflow.register_layers(warehouse)
    _write_or_show("result", warehouse.spark.sql(args.statement), args)


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(args.name, QUERIES[args.name](_get_session(), args.data), args)


def _list(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:27} {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="folder that holds the layers"
    )
    warehouse_options.add_argument(
        "--prefix", default=Warehouse.prefix, help="start of the layers' SQL names"
    )
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "loan_files", nargs="+", help="CSV files, or folders of them"
    )
    input_options.add_argument("--seed", type=int, default=DEFAULT_SEED)
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="new folder for the whole result; default: print its top"
    )
    output_options.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )

    parser = argparse.ArgumentParser(prog="armslength")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("run", _run, input_options, warehouse_options)
    add_command("prepare", _prepare, input_options, warehouse_options)
    build_parser = add_command("build", _build, warehouse_options)
    build_parser.add_argument(
        "--events", help="Parquet rows to load first; default: the stored raw table"
    )
    add_command("test", _test, warehouse_options)
    report_parser = add_command("report", _report, warehouse_options)
    report_parser.add_argument(
        "--extract", help="the dashboard's folder; default: in the warehouse"
    )
    add_command("sql", _sql, warehouse_options, output_options).add_argument(
        "statement"
    )
    query_parser = add_command("query", _query, output_options)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    add_command("list", _list)
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), args.warehouse, args.prefix)


def _write_or_show(title: str, df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True, escape='"')
    else:
        _show(title, df)


def _show(title: str, df: DataFrame, vertical: bool = False) -> None:
    print(title)
    df.show(truncate=False, vertical=vertical)
