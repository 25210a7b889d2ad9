"""The jobs as commands, for cron or any other scheduler: `python -m obsmart COMMAND --help`."""

from __future__ import annotations

import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from obsmart.model import CORE_TABLES, MART_TABLES, WAREHOUSE_TABLES
from obsmart.operators.integrity import audit_keys, audit_foreign_keys
from obsmart.plans.ingest import OnError
from obsmart.plans.publish import backfill_marts, publish_marts
from obsmart.plans.transfer import (
    export_marts_to_database,
    import_tables,
    summarize_tables,
)
from obsmart.session import get_session
from obsmart.sources.exports import scan_table
from obsmart.sources.jdbc import read_jdbc
from obsmart.sources.scratch import cached
from obsmart.sources.service import fetch_payloads, create_http_service
from obsmart.sources.warehouse import Warehouse
from obsmart.streaming import feed as feeds
from obsmart.streaming.daily import daily_summaries
from obsmart.streaming.health import failure_rates
from obsmart.streaming.ingest import into_core

# Secrets come from the environment, because command lines show in process lists.
ACCESS_KEY_VARIABLE = "OBSMART_ACCESS_KEY"
JDBC_URL_VARIABLE = "OBSMART_JDBC_URL"

_WATCH_JOBS = {"daily-summaries": daily_summaries, "failure-rates": failure_rates}


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse's tables."""
    Warehouse(spark, args.warehouse).initialize(args.reset)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Replace the core and the marts with exported tables, or with those of a database."""
    if args.export:
        read = partial(scan_table, spark, args.export)
    else:
        read = partial(read_jdbc, spark, _read_secret(JDBC_URL_VARIABLE))
    import_tables(Warehouse(spark, args.warehouse), read)


def poll(spark: SparkSession, args: Namespace) -> None:
    """Ask the service for every listed location and land the answers in the feed."""
    service = create_http_service(args.url)
    access_key = _read_secret(ACCESS_KEY_VARIABLE)
    locations = spark.read.text(args.locations).toDF("q").filter("q != ''")
    fetch_payloads(
        locations, service, access_key, args.feed, args.as_of, args.max_concurrent
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the polls that have landed since the last run into staging and the core."""
    warehouse = Warehouse(spark, args.warehouse)
    _run_feed_job(
        spark,
        args,
        partial(
            into_core, warehouse=warehouse, on_error=args.on_error, strict=args.strict
        ),
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the previous local day of the cities that this UTC hour serves."""
    publish_marts(Warehouse(spark, args.warehouse), args.as_of, strict=args.strict)


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Publish whatever missed runs and late readings have left out."""
    backfill_marts(Warehouse(spark, args.warehouse), args.as_of, args.since)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Append daily summaries or failure rates, computed from the feed, to a Parquet folder."""

    def job(responses: DataFrame) -> DataStreamWriter:
        return feeds.into_table(
            _WATCH_JOBS[args.what](responses, lateness=args.lateness), args.output
        )

    _run_feed_job(spark, args, job)


def audit(spark: SparkSession, args: Namespace) -> None:
    """Show the tables' sizes and broken keys; exit with an error if a key is broken."""
    read = Warehouse(spark, args.warehouse).read
    keyed_tables = (*CORE_TABLES, *MART_TABLES)
    summarize_tables(read, WAREHOUSE_TABLES).show(truncate=False)
    broken = audit_keys(read, keyed_tables).filter("null_key_rows + repeated_keys > 0")
    with cached(broken), cached(audit_foreign_keys(read, keyed_tables)) as dangling:
        findings = [rows for rows in (broken, dangling) if not rows.isEmpty()]
        for rows in findings:
            rows.show(truncate=False)
    if findings:
        raise SystemExit("some keys are broken")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    Warehouse(spark, args.warehouse).register_views()
    spark.sql(args.statement).show(args.rows, truncate=False)


def deliver(spark: SparkSession, args: Namespace) -> None:
    """Copy the marts into a database, or add some local dates to an earlier delivery."""
    export_marts_to_database(
        Warehouse(spark, args.warehouse),
        _read_secret(JDBC_URL_VARIABLE),
        args.dates,
        args.overwrite,
    )


def build_parser() -> ArgumentParser:
    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    feed = ArgumentParser(add_help=False)
    feed.add_argument("--feed", required=True, help="the folder in which polls land")
    stream = ArgumentParser(add_help=False, parents=[feed])
    stream.add_argument(
        "--checkpoint", required=True, help="where this stream keeps its progress"
    )
    stream.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running and look for polls this often",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=feeds.BATCH_BYTES,
        help="the most to take at a time",
    )
    clock = ArgumentParser(add_help=False)
    clock.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="UTC time (default: now)",
    )

    parser = ArgumentParser(
        prog="obsmart", description="Poll, load and publish hourly observations."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        options.set_defaults(run=run)
        return options

    options = command(init, warehouse)
    options.add_argument(
        "--reset", action="store_true", help="start every table over, empty"
    )

    options = command(migrate, warehouse)
    options.add_argument(
        "--export",
        help=f"a folder of exported tables (default: database ${JDBC_URL_VARIABLE})",
    )

    options = command(poll, feed, clock)
    options.add_argument(
        "--url",
        required=True,
        help=f"the service's address; its key is ${ACCESS_KEY_VARIABLE}",
    )
    options.add_argument(
        "--locations", required=True, help="a text file with one location name per line"
    )
    options.add_argument(
        "--max-concurrent", type=int, default=8, help="the most requests at a time"
    )

    options = command(ingest, warehouse, stream)
    options.add_argument(
        "--on-error",
        choices=get_args(OnError),
        default="quarantine",
        help="leave out only a malformed answer (the default), leave out its whole poll, or stop",
    )
    options.add_argument(
        "--strict",
        action="store_true",
        help="refuse a poll that repeats a city or breaks a key",
    )

    options = command(publish, warehouse, clock)
    options.add_argument(
        "--strict", action="store_true", help="refuse rows that would break a key"
    )

    options = command(catch_up, warehouse, clock)
    options.add_argument(
        "--since", type=date.fromisoformat, help="the first local date (default: all)"
    )

    options = command(watch, stream)
    options.add_argument("what", choices=list(_WATCH_JOBS))
    options.add_argument(
        "--output", required=True, help="the Parquet folder to append to"
    )
    options.add_argument(
        "--lateness",
        default=feeds.LATENESS,
        help="how far a poll may trail the newest one",
    )

    command(audit, warehouse)

    options = command(sql, warehouse)
    options.add_argument("statement")
    options.add_argument("--rows", type=int, default=50, help="how many rows to show")

    options = command(deliver, warehouse)
    how = options.add_mutually_exclusive_group()
    how.add_argument(
        "--overwrite", action="store_true", help="replace the rows of tables that exist"
    )
    how.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="add only these",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = build_parser().parse_args(arguments)
    args.run(spark or get_session(), args)


def _run_feed_job(spark: SparkSession, args: Namespace, job: feeds.Job) -> None:
    while True:
        feeds.catch_up(spark, args.feed, job, args.checkpoint, args.batch_bytes)
        if args.every is None:
            return
        time.sleep(args.every)


def _read_secret(variable: str) -> str:
    if not os.environ.get(variable):
        raise SystemExit(f"set the environment variable {variable}")
    return os.environ[variable]
