"""Passport blacklist analytics: blocked passports, feed anomalies, near matches and late notifications."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.feeds import BLACKLIST
from tillwatch.functions.times import day_of
from tillwatch.operators.holders import enrich_transactions, first_blocked_day
from tillwatch.operators.snapshots import (
    DELETED,
    INSERTED,
    UPDATED,
    next_snapshot_date,
    resolve_conflicts,
    diff_consecutive_snapshots,
)


def blocked_passports(blacklist: DataFrame, clients: DataFrame) -> DataFrame:
    """Return one row per blacklisted passport with its block start date, listing dates and client count."""
    latest_file_date = blacklist.select(F.max("file_date")).scalar()
    passports = (
        _clean_passports(blacklist)
        .groupBy("passport_num")
        .agg(
            first_blocked_day().alias("blocked_from"),
            F.min("file_date").alias("first_listed"),
            F.max("file_date").alias("last_listed"),
            F.count_distinct("file_date").alias("days_listed"),
        )
        .withColumn("still_listed", F.col("last_listed") == latest_file_date)
    )
    client_counts = (
        _clean_passports(clients)
        .groupBy("passport_num")
        .agg(F.count("*").alias("client_count"))
    )
    return passports.join(client_counts, "passport_num", "left").fillna(
        0, ["client_count"]
    )


def audit_blacklist(blacklist: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Find append-only violations: each snapshot should equal the previous one plus that day's new passports."""
    changes = diff_consecutive_snapshots(
        resolve_conflicts(_clean_passports(blacklist), BLACKLIST),
        BLACKLIST,
        snapshot_dates,
    )
    change_type = F.col("change_type")
    file_date = F.col("file_date")
    entry_date = F.col("after.entry_dt")
    prev_file_date = next_snapshot_date(file_date, snapshot_dates[::-1])
    finding = (
        F.when(change_type == UPDATED, "redated")
        .when(
            (change_type == DELETED)
            & (F.trunc(prev_file_date, "month") == F.trunc(file_date, "month")),
            "withdrawn",
        )
        .when((change_type == INSERTED) & (entry_date <= prev_file_date), "backdated")
        .when((change_type == INSERTED) & (entry_date > file_date), "future_dated")
    )
    return changes.filter(prev_file_date.isNotNull() & finding.isNotNull()).select(
        file_date,
        "passport_num",
        finding.alias("finding"),
        F.col("before.entry_dt").alias("old_entry_dt"),
        entry_date.alias("new_entry_dt"),
    )


def find_near_matches(
    blacklist: DataFrame, clients: DataFrame, min_digits: int = 6
) -> DataFrame:
    """Find clients whose passport differs from a blacklisted one only in ``format`` or by ``one_digit``.

    Two distinct numbers differ by one digit if and only if masking that position makes them equal. This allows an
    equi-join on masked keys, each of which matches at most ten distinct digit strings.

    Spark's size estimates miss the row explosion caused by masking, so neither side should be broadcast.
    """
    listed_passports = (
        _clean_passports(blacklist)
        .groupBy("passport_num")
        .agg(F.min("file_date").alias("first_listed"))
    )
    client_keys = _generate_masked_keys(
        _clean_passports(clients).select("client_id", "passport_num"),
        "client",
        min_digits,
    )
    same_digits = F.col("client_digits") == F.col("listed_digits")
    return (
        client_keys.join(
            _generate_masked_keys(listed_passports, "listed", min_digits).hint("merge"),
            ["position", "pattern"],
        )
        .filter(
            (F.col("client_passport") != F.col("listed_passport"))
            & (same_digits == (F.col("position") == 0))
        )
        .select(
            "client_id",
            "listed_passport",
            "client_passport",
            F.when(same_digits, "format").otherwise("one_digit").alias("match_kind"),
            "first_listed",
        )
    )


def find_transactions_before_notice(
    transactions: DataFrame, holders: DataFrame
) -> DataFrame:
    """Return transactions made after the holder's passport was blacklisted but before the bank was notified."""
    late_notice_holders = holders.filter(F.col("entered") < F.col("blocked_from"))
    day = day_of("trans_date")
    return enrich_transactions(transactions, late_notice_holders).filter(
        (day >= F.col("entered")) & (day < F.col("blocked_from"))
    )


def _clean_passports(df: DataFrame) -> DataFrame:
    return df.filter(F.col("passport_num").isNotNull()).withColumn(
        "passport_num", F.trim("passport_num")
    )


def _generate_masked_keys(
    passports: DataFrame, prefix: str, min_digits: int
) -> DataFrame:
    """Explode each passport number into join keys: its unmasked digits (position 0) and one key per masked digit."""
    digits = F.col(f"{prefix}_digits")
    position = F.col("position")
    return (
        passports.withColumn(
            f"{prefix}_digits", F.regexp_replace("passport_num", "[^0-9]", "")
        )
        .withColumnRenamed("passport_num", f"{prefix}_passport")
        .filter(F.length(digits) >= min_digits)
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(digits))))
        .withColumn(
            "pattern",
            F.when(position == 0, digits).otherwise(
                F.overlay(digits, F.lit("_"), position)
            ),
        )
    )
