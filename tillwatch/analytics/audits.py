"""Data quality checks on the master data and feed deliveries, and the transactions the rules miss as a result."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.feeds import TERMINALS, TRANSACTIONS
from tillwatch.functions.amounts import total
from tillwatch.functions.text import (
    any_longer_than,
    any_of,
    blank_to_null,
    explode_matching_labels,
)
from tillwatch.functions.times import day_of
from tillwatch.operators.holders import Bank, join_card_master_data, duplicate_cards
from tillwatch.operators.locations import locate_transactions
from tillwatch.operators.skew import join_lookup
from tillwatch.operators.snapshots import next_snapshot_date
from tillwatch.operators.staging import stage_transactions


def audit_master_data(bank: Bank) -> DataFrame:
    """Return one row per master data record and data quality ``finding``.

    Orphaned foreign keys cause missed rule hits, and duplicate keys cause duplicate hits.
    """

    def build_findings(
        df: DataFrame, table_name: str, key_col: str, conditions: Mapping[str, Column]
    ) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.col(key_col).alias("row_key"),
            explode_matching_labels(conditions).alias("finding"),
        )

    duplicate_card_nums = duplicate_cards(bank.cards).select(
        F.col("card_num").alias("repeated")
    )
    known_accounts = bank.accounts.select("account", F.lit(True).alias("known"))
    cards = join_lookup(
        bank.cards, duplicate_card_nums, F.trim("card_num") == F.col("repeated"), "left"
    )
    card_findings = build_findings(
        cards.join(known_accounts, "account", "left"),
        "bank_cards",
        "card_num",
        {
            "duplicate_card": F.col("repeated").isNotNull(),
            "missing_account": F.col("known").isNull(),
        },
    )

    orphaned_accounts = bank.accounts.join(
        bank.clients, F.col("client") == F.col("client_id"), "left_anti"
    )
    account_findings = build_findings(
        orphaned_accounts, "bank_accounts", "account", {"missing_client": F.lit(True)}
    )

    clients = bank.clients.withColumn("passport", blank_to_null("passport_num"))
    shared_passports = (
        clients.groupBy("passport")
        .agg(F.count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    client_findings = build_findings(
        join_lookup(clients, shared_passports, "passport", "left"),
        "bank_clients",
        "client_id",
        {
            "missing_passport": F.col("passport").isNull(),
            "shared_passport": F.col("bearers").isNotNull(),
            "incomplete_name": any_of(
                F.isnull(name) for name in ("last_name", "first_name", "patronymic")
            ),
        },
    )
    return card_findings.unionByName(account_findings).unionByName(client_findings)


def unmatched_transactions(transactions: DataFrame, bank: Bank) -> DataFrame:
    """Aggregate transactions per card number with no holder. ``reason`` is the first failed lookup of its best match."""
    card_totals = transactions.groupBy("card_num").agg(
        F.count("*").alias("operations"),
        total("amt").alias("total_amt"),
        F.min("trans_date").alias("first_at"),
        F.max("trans_date").alias("last_at"),
    )
    match_counts = (
        join_card_master_data(bank)
        .groupBy(F.trim("card_num").alias("card_num"))
        .agg(
            F.count("has_account").alias("accounts"),
            F.count("client_id").alias("clients"),
        )
    )
    reason = (
        F.when(F.col("card_num").isNull(), "no_card_number")
        .when(F.col("accounts").isNull(), "unknown_card")
        .when(F.col("accounts") == 0, "unknown_account")
        .when(F.col("clients") == 0, "unknown_client")
    )
    return (
        card_totals.join(match_counts, "card_num", "left")
        .select(
            "card_num",
            reason.alias("reason"),
            "operations",
            "total_amt",
            "first_at",
            "last_at",
        )
        .filter(F.col("reason").isNotNull())
    )


def reconcile_transaction_feed(feed: DataFrame) -> DataFrame:
    """Compute control totals for each delivery of the raw transaction feed.

    Identical rows are pre-aggregated and ids are deduplicated per delivery, so that neither heavily duplicated
    rows nor a hot id can overload a single task.
    """
    distinct_rows = feed.groupBy(*TRANSACTIONS.columns, "file_date").agg(
        F.count("*").alias("copies")
    )
    copies = F.col("copies")
    days_late = F.datediff("file_date", day_of("trans_date"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    row_stats = (
        stage_transactions(distinct_rows)
        .groupBy("file_date")
        .agg(
            F.sum(copies).alias("feed_rows"),
            F.sum(copies - 1).alias("repeated_rows"),
            count_rows_where(days_late > 0).alias("late_rows"),
            count_rows_where(days_late < 0).alias("early_rows"),
            count_rows_where(days_late.isNull()).alias("undated_rows"),
            F.greatest(F.max(days_late), F.lit(0)).alias("max_days_late"),
            count_rows_where(F.col("problem") == "bad_amount").alias("bad_amounts"),
            total(F.col("amt") * copies).alias("total_amt"),
        )
    )
    first_delivery = F.min("file_date").over(Window.partitionBy("trans_id"))
    id_stats = (
        feed.filter(F.col("trans_id").isNotNull())
        .select("trans_id", "file_date")
        .distinct()
        .withColumn("resent", F.col("file_date") > first_delivery)
        .groupBy("file_date")
        .agg(
            F.count("*").alias("distinct_ids"), F.count_if("resent").alias("resent_ids")
        )
    )
    return row_stats.join(id_stats, "file_date", "left").fillna(
        0, ["distinct_ids", "resent_ids"]
    )


def audit_terminal_snapshots(
    snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Count each snapshot's invalid keys, over-length values and terminals dropped since the previous snapshot."""
    has_key = F.col("terminal_id").isNotNull()
    terminal_window = Window.partitionBy("terminal_id").orderBy("file_date")
    is_too_long = any_longer_than(TERMINALS.text_columns, TERMINALS.max_length)
    in_next_snapshot = (
        F.lead("file_date")
        .over(terminal_window)
        .eqNullSafe(next_snapshot_date(F.col("file_date"), snapshot_dates))
    )
    snapshot_stats = (
        snapshots.groupBy("terminal_id", "file_date")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct(*TERMINALS.attributes)).alias("variants"),
            F.count_if(is_too_long).alias("long_rows"),
        )
        .withColumn("leaves", has_key & ~in_next_snapshot)
        .groupBy("file_date")
        .agg(
            F.sum("rows").alias("feed_rows"),
            F.sum(F.when(has_key, 0).otherwise(F.col("rows"))).alias("null_keys"),
            F.sum(F.col("rows") - F.col("variants")).alias("repeated_rows"),
            F.count("terminal_id").alias("terminals"),
            F.count_if(has_key & (F.col("variants") > 1)).alias("conflicting_keys"),
            F.sum("long_rows").alias("long_rows"),
            F.count_if("leaves").alias("leaving"),
        )
    )
    # The aggregation leaves one row per snapshot date, so an unpartitioned window is safe.
    date_window = Window.orderBy("file_date")
    removed_count = F.lag("leaving", 1, 0).over(date_window)
    return snapshot_stats.withColumns(
        {
            "vanished": removed_count,
            "vanished_share": F.try_divide(
                removed_count, F.lag("terminals").over(date_window)
            ),
        }
    ).drop("leaving")


def unlisted_terminal_activity(
    transactions: DataFrame, terminal_history: DataFrame
) -> DataFrame:
    """Summarize transactions at terminals that were ``removed``, ``not_yet_listed`` or ``unknown`` at the time."""
    valid_transactions = transactions.filter(
        F.col("terminal").isNotNull() & F.col("trans_date").isNotNull()
    )
    unlisted_activity = (
        locate_transactions(valid_transactions, terminal_history, keep_unlocated=True)
        .filter(F.coalesce("removed", F.lit(True)))
        .groupBy("terminal", "removed")
        .agg(
            F.count("*").alias("operations"),
            F.count_distinct("card_num").alias("card_count"),
            F.min("trans_date").alias("first_at"),
            F.max("trans_date").alias("last_at"),
        )
    )
    known_terminals = terminal_history.select(
        F.col("terminal_id").alias("terminal"), F.lit(True).alias("known")
    ).distinct()
    status = (
        F.when(F.col("removed"), "removed")
        .when(F.col("known"), "not_yet_listed")
        .otherwise("unknown")
    )
    return unlisted_activity.join(known_terminals, "terminal", "left").select(
        "terminal",
        status.alias("status"),
        "operations",
        "card_count",
        "first_at",
        "last_at",
    )
