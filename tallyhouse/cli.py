"""Command-line interface. Run with ``python -m tallyhouse <command>`` or ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.bank import run_bank_report
from tallyhouse.jobs.brokerage import run_brokerage
from tallyhouse.jobs.reconciliation import run_reconciliation
from tallyhouse.jobs.totals import create_totals_view, export_totals
from tallyhouse.operators.matching import DEFAULT_TOLERANCE
from tallyhouse.plans import find_queries
from tallyhouse.schemas import STAGED
from tallyhouse.session import get_session
from tallyhouse.sources.database import DatabaseTable
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Namespace
from tallyhouse.sources.workspace import workspace_scope
from tallyhouse.streaming.registry import STREAM_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and args.name == "funnel" and args.as_of is None:
        parser.error("the funnel stream needs --as-of")
    if args.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name:36}{query.__doc__}")
    else:
        with workspace_scope():
            args.run(get_session(), args).show(truncate=False)


def _run_brokerage_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_brokerage(spark, args.input, args.output, args.as_of, args.namespace)


def _run_reconcile_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ledger = (
        DatabaseTable(spark, args.jdbc_url, args.ledger)
        if args.jdbc_url
        else args.ledger
    )
    return run_reconciliation(
        Namespace(spark, args.namespace, args.output),
        ledger,
        args.statements,
        tolerance=None if args.exact else args.tolerance,
        statements_format=args.statements_format,
        more_tables=args.also,
        reset=args.reset,
    )


def _run_bank_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    namespace = Namespace(spark, args.namespace, args.output)
    tolerance = None if args.exact else args.tolerance
    return run_bank_report(Dataset(spark, args.input), namespace, tolerance)


def _run_totals_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    namespace = Namespace(spark, args.namespace, args.output)
    staging = namespace.table("staging", STAGED)
    print("Documents are in", export_totals(namespace, staging.read()).folder.path)
    return spark.table(create_totals_view(namespace, staging))


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dataset = Dataset(spark, args.input)
    job = STREAM_JOBS[args.name](
        Namespace(spark, args.namespace, args.output), dataset, args.as_of
    )
    return job.follow(dataset, args.interval)


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = find_queries()[args.name](spark, args.input)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the ready-made queries")

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=find_queries(), metavar="NAME")
    query.add_argument("--input", required=True, help="the folder of input tables")
    query.add_argument("--output", help="a new folder for the result, as Parquet")
    query.set_defaults(run=_run_query_command)

    brokerage = commands.add_parser(
        "brokerage", help="load the brokerage and write its reports"
    )
    brokerage.add_argument("--input", required=True, help="the folder of input tables")
    brokerage.add_argument(
        "--as-of", type=date.fromisoformat, help="the day; today by default"
    )
    brokerage.set_defaults(run=_run_brokerage_command, namespace="brokerage")

    reconcile = commands.add_parser(
        "reconcile", help="reconcile the ledger with the statements"
    )
    reconcile.add_argument(
        "--ledger", required=True, help="a Parquet path, or a database table"
    )
    reconcile.add_argument("--jdbc-url", help="the database that holds the ledger")
    reconcile.add_argument(
        "--statements", required=True, help="the folder of statement files"
    )
    reconcile.add_argument(
        "--statements-format", choices=["csv", "parquet"], default="csv"
    )
    reconcile.add_argument(
        "--also", nargs="+", default=[], help="Parquet paths of more sources"
    )
    reconcile.add_argument(
        "--reset", action="store_true", help="forget all earlier matches first"
    )
    reconcile.set_defaults(run=_run_reconcile_command, namespace="bank")

    bank = commands.add_parser(
        "bank", help="reconcile, report the breaks and publish the totals"
    )
    bank.add_argument("--input", required=True, help="the folder of input tables")
    bank.set_defaults(run=_run_bank_command, namespace="bank")

    for subparser in (reconcile, bank):
        match_mode = subparser.add_mutually_exclusive_group()
        match_mode.add_argument(
            "--tolerance", type=Decimal, default=DEFAULT_TOLERANCE, help="percent"
        )
        match_mode.add_argument(
            "--exact", action="store_true", help="accept exact matches only"
        )

    totals = commands.add_parser(
        "totals", help="publish the totals of what reconcile has staged"
    )
    totals.set_defaults(run=_run_totals_command, namespace="bank")

    stream = commands.add_parser(
        "stream", help="run a stream on from where it last stopped"
    )
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("--input", required=True, help="the folder of input tables")
    stream.add_argument(
        "--interval", help="keep running and look for input this often: '1 minute'"
    )
    stream.add_argument(
        "--as-of", type=date.fromisoformat, help="the funnel's day, on every run"
    )
    stream.set_defaults(run=_run_stream_command, namespace="live")

    for subparser in (brokerage, reconcile, bank, totals, stream):
        subparser.add_argument(
            "--output", required=True, help="the folder that holds the job's tables"
        )
        subparser.add_argument(
            "--namespace", help="their name in the catalog; %(default)s by default"
        )
    return parser
