"""Command-line interface to list queries, run a single query, or run the daily job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hemoline.catalog import discover_queries, writes_tables
from hemoline.jobs.daily_run import run_daily_reports
from hemoline.rules import MapLayout, ReportSettings
from hemoline.session import build_session
from hemoline.sources.parquet_delivery import DeliveryError
from hemoline.sources.store import publish
from hemoline.sources.tables import CHECK_SETTING


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, defaulting to the process arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        docstrings = {
            name: inspect.getdoc(query)
            for name, query in sorted(discover_queries().items())
        }
        print(
            "\n".join(
                f"{name:30}{doc.splitlines()[0]}" for name, doc in docstrings.items()
            )
        )
        return

    spark_conf = {CHECK_SETTING: "true"} | dict(
        setting.split("=", 1) for setting in args.conf
    )
    spark = build_session(args.master, spark_conf)
    try:
        result = (
            _run_daily_command(spark, args)
            if args.command == "daily"
            else _run_query_command(spark, args)
        )
    except DeliveryError as error:
        raise SystemExit(f"input refused: {error}") from error
    result.show(args.show, truncate=40)


def _run_daily_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    overrides = {
        field.name: getattr(args, field.name) for field in fields(ReportSettings)
    }
    return run_daily_reports(
        spark,
        args.input,
        args.output,
        counts_csv=args.counts_csv,
        multiline_csv=args.multiline_csv,
        settings=ReportSettings(
            **{name: v for name, v in overrides.items() if v is not None}
        ),
    )


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = discover_queries()[args.query]
    if writes_tables(query):
        return query(spark, args.data, args.output)
    result = query(spark, args.data)
    return publish(result, args.output, args.query) if args.output else result


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="hemoline", description="Blood donation analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    run = subparsers.add_parser(
        "run", parents=[common_parser], help="run one query or job"
    )
    run.add_argument("query", choices=sorted(discover_queries()), metavar="QUERY")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--output", help="folder for the result, or for the tables that a job keeps"
    )

    daily = subparsers.add_parser(
        "daily", parents=[common_parser], help="publish the four daily reports"
    )
    daily.add_argument("--input", required=True, help="folder of the day's deliveries")
    daily.add_argument(
        "--output", required=True, help="folder of snapshots and reports"
    )
    daily.add_argument(
        "--counts-csv", help="the counts, if not INPUT/facility_daily.csv"
    )
    daily.add_argument(
        "--multiline-csv", action="store_true", help="allow quoted line breaks"
    )
    daily.add_argument(
        "--layout", type=_read_layout, help="JSON file with a MapLayout's fields"
    )
    daily.add_argument(
        "--window-days", type=int, help="how far back the state map reaches"
    )
    daily.add_argument("--trend-months", type=int, help="months in the trend report")
    daily.add_argument(
        "--max-age", type=int, help="highest age at which a visit counts"
    )
    daily.add_argument(
        "--frequency-edges", type=int, nargs=4, help="where frequency bands start"
    )
    daily.add_argument(
        "--age-edges", type=int, nargs=10, help="the ages between the age bands"
    )
    return parser


def _read_layout(path: str) -> MapLayout:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    renamed = {
        int(position): name for position, name in config.pop("renamed", {}).items()
    }
    return MapLayout(renamed=renamed, **config)
