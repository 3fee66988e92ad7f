"""Queries for the fraud rules, their supporting joins and transaction sequences, and the fraud report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.feeds import TERMINALS
from tillwatch.operators import cards, holders, locations, report, rules
from tillwatch.operators.staging import accepted, get_delivery_days
from tillwatch.queries.common import new_warehouse
from tillwatch.session import run_concurrently
from tillwatch.sources.inputs import Inputs
from tillwatch.storage.scratch import materialize

_OPERATION_COLUMNS = ("trans_id", "trans_date", "card_num")


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transaction to its card's account and client."""
    inputs = Inputs(spark, folder)
    return holders.enrich_transactions(inputs.operations(), inputs.holders()).select(
        *_OPERATION_COLUMNS,
        "account",
        "valid_to",
        "client_id",
        "fio",
        "passport_num",
        "passport_valid_to",
        "phone"
    )


def blacklisted_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards whose holder's passport is blacklisted, with the date from which transactions are flagged."""
    blocked_holders = (
        Inputs(spark, folder)
        .screened_holders()
        .filter(F.col("blocked_from").isNotNull())
    )
    return blocked_holders.select(
        "card_num", "account", "client_id", "passport_num", "entered", "blocked_from"
    )


def locate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transaction to its terminal's type, city and address as of the transaction time."""
    inputs = Inputs(spark, folder)
    with_location = locations.locate_transactions(
        inputs.operations(), inputs.terminal_history()
    )
    return with_location.select(
        *_OPERATION_COLUMNS, "terminal", *TERMINALS.attributes, "removed"
    )


def card_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with their cardholder and a sequence number per card and business day."""
    inputs = Inputs(spark, folder)
    return cards.build_card_timeline(inputs.operations(), inputs.holders()).select(
        "card_num",
        "business_day",
        "seq_no",
        "trans_id",
        "trans_date",
        "amt",
        "oper_result",
        "client_id",
    )


def city_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return city changes between consecutive transactions on a card, numbered chronologically."""
    inputs = Inputs(spark, folder)
    return cards.city_changes(
        inputs.operations(), inputs.terminal_history(), numbered=True
    ).select(
        "card_num",
        "trans_id",
        "trans_date",
        "terminal_city",
        "prev_at",
        "prev_city",
        "change_no",
    )


def reject_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's runs of declines with decreasing amounts, and the transaction following each run."""
    return cards.reject_runs(Inputs(spark, folder).operations()).drop("next_id")


def invalid_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1: find transactions made with an expired or blacklisted passport."""
    inputs = Inputs(spark, folder)
    hits = rules.invalid_passport(inputs.operations(), inputs.screened_holders())
    return hits.select(
        *_OPERATION_COLUMNS,
        "client_id",
        F.col("passport_num").alias("passport"),
        "expired",
        "blocked"
    )


def expired_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 2: find transactions made under an expired contract."""
    inputs = Inputs(spark, folder)
    hits = rules.expired_contract(inputs.operations(), inputs.holders())
    return hits.select(
        *_OPERATION_COLUMNS, "client_id", "account", "valid_to", "days_over"
    )


def city_hop(
    spark: SparkSession,
    folder: str,
    window: timedelta | None = rules.DEFAULT_THRESHOLDS.hop_window,
) -> DataFrame:
    """Rule 3: find city changes within ``window`` (one hour by default) of the card's previous transaction."""
    inputs = Inputs(spark, folder)
    hits = rules.city_hop(
        inputs.operations(),
        *run_concurrently(spark, inputs.terminal_history, inputs.holders),
        window
    )
    return hits.select(
        *_OPERATION_COLUMNS, "client_id", "terminal_city", "prev_at", "prev_city"
    )


def city_hop_any_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Apply rule 3 with no time limit, flagging every city change on a client's card."""
    return city_hop(spark, folder, window=None)


def amount_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 4: find successful transactions after three declines with decreasing amounts, all within 20 minutes."""
    inputs = Inputs(spark, folder)
    hits = rules.amount_guessing(inputs.operations(), inputs.holders())
    return hits.select(*_OPERATION_COLUMNS, "client_id", "amt", "first_at", "first_amt")


def slow_amount_guessing(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful transactions after two or more declines with decreasing amounts spanning at least 20 minutes."""
    inputs = Inputs(spark, folder)
    hits = rules.find_slow_amount_guessing(inputs.operations(), inputs.holders())
    return hits.select(
        *_OPERATION_COLUMNS, "client_id", "amt", "rejects", "first_at", "last_at"
    )


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all four rules to every day, store the cumulative report, and return it."""
    report_table = new_warehouse(spark).report
    report_table.write(report.report_rows(Inputs(spark, folder).fraud_hits()))
    return report_table.read()


def report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits that late-arriving transactions add to or remove from the published nightly reports."""
    transactions, terminal_history, screened_holders = Inputs(
        spark, folder
    ).rule_inputs()
    valid_transactions = materialize(
        accepted(transactions).select("card_num", *cards.OPERATION_ORDER, "file_date")
    )
    published_hits = report.find_nightly_hits(
        valid_transactions,
        get_delivery_days(transactions),
        terminal_history,
        screened_holders,
    )
    restated_hits = report.fraud_hits(
        valid_transactions, terminal_history, screened_holders
    )
    return report.report_restatement(
        report.report_rows(published_hits), report.report_rows(restated_hits)
    )
