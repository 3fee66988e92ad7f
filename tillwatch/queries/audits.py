"""Data quality checks for the master data, feed deliveries and blacklist."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import audits, blacklist
from tillwatch.operators.staging import get_delivery_days
from tillwatch.sources.inputs import Inputs


def master_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find broken references, duplicate keys and missing values in cards, accounts and clients."""
    return audits.audit_master_data(Inputs(spark, folder).bank())


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transactions that no rule can report because they have no matching card, account or client."""
    inputs = Inputs(spark, folder)
    return audits.unmatched_transactions(inputs.operations(), inputs.bank())


def transaction_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per transaction delivery: duplicates, resent ids, late rows and unparseable amounts."""
    totals = audits.reconcile_transaction_feed(Inputs(spark, folder).table("txn_feed"))
    leading_cols = [
        "file_date",
        "feed_rows",
        "repeated_rows",
        "distinct_ids",
        "resent_ids",
    ]
    return totals.select(*leading_cols, *totals.drop(*leading_cols).columns)


def terminal_snapshot_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each terminal snapshot for invalid keys, oversized values and terminals dropped since the previous one."""
    feed = Inputs(spark, folder).table("terminal_feed")
    return audits.audit_terminal_snapshots(feed, get_delivery_days(feed))


def unlisted_terminal_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transactions at terminals that were unknown, not yet listed or already removed."""
    inputs = Inputs(spark, folder)
    return audits.unlisted_terminal_activity(
        inputs.operations(), inputs.terminal_history()
    )


def blocked_passports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per blacklisted passport, with its effective block date and the number of affected clients."""
    inputs = Inputs(spark, folder)
    return blacklist.blocked_passports(
        inputs.table("blacklist_feed"), inputs.table("bank_clients")
    )


def blacklist_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find blacklist entries that were withdrawn, redated, backdated or future-dated."""
    feed = Inputs(spark, folder).table("blacklist_feed")
    return blacklist.audit_blacklist(feed, get_delivery_days(feed))


def blacklist_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients whose passport number differs from a blacklisted one only in formatting or by a single digit."""
    inputs = Inputs(spark, folder)
    return blacklist.find_near_matches(
        inputs.table("blacklist_feed"), inputs.table("bank_clients")
    )


def blacklist_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions made after a passport was blacklisted but before the bank was notified."""
    inputs = Inputs(spark, folder)
    return blacklist.find_transactions_before_notice(
        inputs.operations(), inputs.screened_holders()
    ).select(
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        "oper_result",
        "client_id",
        "entered",
        "blocked_from",
    )
