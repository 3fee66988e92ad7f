"""The command line: ``python -m tillwatch <job> ...``."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import queries
from tillwatch.operators.holders import Bank
from tillwatch.operators.rules import RULES, DEFAULT_THRESHOLDS, Thresholds
from tillwatch.operators.staging import without_thousands_separators
from tillwatch.plans.compaction import compact_by_business_day
from tillwatch.plans.landing_run import run_landing
from tillwatch.plans.loads import (
    FeedTables,
    backfill,
    reissue_reports,
    release_quarantine,
    run_day,
)
from tillwatch.plans.publishing import PublishedReport, PublishedWarehouse
from tillwatch.plans.warehouse import Warehouse
from tillwatch.session import build_session
from tillwatch.sources.inputs import SCHEMAS, Inputs
from tillwatch.sources.jdbc import Database, read_bank
from tillwatch.sources.landing import LandingFolder
from tillwatch.storage.scratch import materialize
from tillwatch.streaming.ingest import ingest_transaction_files, ingest_transactions
from tillwatch.streaming.runner import Inbox

# Database credentials come from the environment, to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "TILLWATCH_DB_USER",
    "password": "TILLWATCH_DB_PASSWORD",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    options.job(build_session(options.master), options)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions in :mod:`tillwatch.queries` that take a session and a folder, by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _landing(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load, report and archive every complete day that waits in a landing folder."""
    run_landing(
        LandingFolder(spark, options.landing),
        _create_warehouse(spark, options),
        _load_master_data(spark, options),
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one day from the feed tables and add its report."""
    run_day(
        _create_warehouse(spark, options),
        FeedTables.of(Inputs(spark, options.feeds)),
        _load_master_data(spark, options),
        options.day,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all days from the feed tables and build the whole report."""
    backfill(
        _create_warehouse(spark, options),
        FeedTables.of(Inputs(spark, options.feeds)),
        _load_master_data(spark, options),
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take in the transaction deliveries that arrive in an inbox or a landing folder, each once."""
    target = (
        _create_warehouse(spark, options),
        _load_master_data(spark, options),
        options.every,
    )
    if options.inbox:
        ingest_transactions(
            Inbox(spark, options.inbox, SCHEMAS["txn_feed"]).stream(), *target
        )
    else:
        ingest_transaction_files(LandingFolder(spark, options.landing), *target)


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the whole report again, with the operations that arrived late."""
    _create_warehouse(spark, options).restate_report(_load_master_data(spark, options))


def _reissue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Issue a new report for each day whose hits have changed since its last issue, and keep the earlier ones."""
    reissue_reports(
        _create_warehouse(spark, options),
        _load_master_data(spark, options),
        (options.clock or datetime.now)(),
    )


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Correct the quarantined transactions, move those that then pass to the facts, and restate their days."""

    def as_given(rows: DataFrame) -> DataFrame:
        return rows.withColumn("amt", F.expr(options.amount))

    correction = as_given if options.amount else without_thousands_separators
    release_quarantine(
        _create_warehouse(spark, options), _load_master_data(spark, options), correction
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Regroup the deliveries that have come since the last compaction by business day."""
    compact_by_business_day(Warehouse(spark, options.warehouse).facts)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the report, and on request the facts, histories and load marks, to a database: all days or one."""
    warehouse = Warehouse(spark, options.warehouse)
    database = _create_database(spark, options.url)
    days = [options.day] if options.day else warehouse.report.table.days()
    report = PublishedReport(
        database, options.table, f"{warehouse.report.table.path}_unpublished"
    )
    report.publish(warehouse.report.read(days), days)
    if options.all_tables:
        PublishedWarehouse(database, warehouse).publish(options.day)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query over the warehouse's tables."""
    Warehouse(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the warehouse's replaced and abandoned folders, for retention."""
    for table in Warehouse(spark, options.warehouse).tables().values():
        for folder in table.unused_folders():
            print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_show(get_named_queries()[options.name](spark, options.tables), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    limits = Thresholds(
        options.hop_minutes, options.min_rejects, options.guessing_minutes
    )
    return Warehouse(
        spark, options.warehouse, limits, dict(options.label), options.clock
    )


def _load_master_data(spark: SparkSession, options: argparse.Namespace) -> Bank:
    """The master data. A database is read once, so that all steps of a run see the same rows."""
    if not options.bank.startswith("jdbc:"):
        return Inputs(spark, options.bank).bank()
    live = read_bank(_create_database(spark, options.bank), options.bank_schema)
    return Bank(
        materialize(live.cards), materialize(live.accounts), materialize(live.clients)
    )


def _create_database(spark: SparkSession, url: str) -> Database:
    return Database(
        spark,
        url,
        {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        },
    )


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=int(text))


def _clock(text: str) -> Callable[[], datetime]:
    fixed = None if text == "now" else datetime.fromisoformat(text)
    return lambda: fixed or datetime.now()


def _label(text: str) -> tuple[str, str]:
    rule, _, wording = text.partition("=")
    if rule not in RULES or not wording:
        raise argparse.ArgumentTypeError(
            f"expected RULE=TEXT, where RULE is one of {', '.join(RULES)}"
        )
    return rule, wording


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Daily warehouse loads and card-fraud reporting."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--warehouse", required=True, help="the warehouse folder")

    answering = argparse.ArgumentParser(add_help=False)
    answering.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )

    reporting = argparse.ArgumentParser(add_help=False, parents=[stored])
    reporting.add_argument(
        "--bank",
        required=True,
        help="a JDBC address, or a folder with the bank_* tables",
    )
    reporting.add_argument(
        "--bank-schema", default="bank", help="the database schema of the master data"
    )
    reporting.add_argument(
        "--hop-minutes", type=_minutes, default=DEFAULT_THRESHOLDS.hop_window
    )
    reporting.add_argument(
        "--min-rejects", type=int, default=DEFAULT_THRESHOLDS.min_rejects
    )
    reporting.add_argument(
        "--guessing-minutes", type=_minutes, default=DEFAULT_THRESHOLDS.guessing_window
    )
    reporting.add_argument(
        "--label", type=_label, action="append", default=[], metavar="RULE=TEXT"
    )
    reporting.add_argument(
        "--clock",
        type=_clock,
        help="stamp reports with this time, or 'now'; midnight by default",
    )

    def add(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.lstrip("_"),
            parents=parents,
            help=job.__doc__,
            description=job.__doc__,
        )
        command.set_defaults(job=job)
        return command

    add(_landing, reporting).add_argument(
        "--landing", required=True, help="the folder that holds data/ and archive/"
    )
    daily = add(_daily, reporting)
    daily.add_argument("--feeds", required=True, help="a folder with the *_feed tables")
    daily.add_argument("--day", required=True, type=date.fromisoformat)
    add(_backfill, reporting).add_argument(
        "--feeds", required=True, help="a folder with the *_feed tables"
    )
    ingest = add(_ingest, reporting)
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--inbox", help="the folder in which Parquet deliveries arrive")
    source.add_argument(
        "--landing", help="the folder under whose data/ the feed files arrive"
    )
    ingest.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    add(_restate, reporting)
    add(_reissue, reporting)
    add(_release, reporting).add_argument(
        "--amount",
        help="a SQL expression that mends the text amt; by default thousands separators are removed",
    )
    add(_compact, stored)
    publish = add(_publish, stored)
    publish.add_argument("--url", required=True, help="the JDBC address")
    publish.add_argument("--table", default="rep_fraud")
    publish.add_argument("--day", type=date.fromisoformat)
    publish.add_argument(
        "--all-tables",
        action="store_true",
        help="also the facts, histories and load marks",
    )
    add(_sql, stored, answering).add_argument("statement")
    add(_unused, stored)
    query = add(_query, answering)
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--tables", required=True, help="the folder of input tables")
    return parser
