"""Join transactions to card holders and match their passports against the blacklist."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import full_name
from tillwatch.functions.times import day_of
from tillwatch.operators.history import is_tombstone
from tillwatch.operators.skew import join_lookup

# Number of hash buckets for cards. Bounds the broadcast size regardless of the number of cards.
_CARD_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Bank:
    """The bank's master data. The first column of each table is its key."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame


def join_card_master_data(master_data: Bank) -> DataFrame:
    """Left-join every card, as stored, to its account and client.

    ``has_account`` is null if no account matches, and ``client_id`` is null if no client matches.
    """
    accounts = master_data.accounts.withColumn("has_account", F.lit(True))
    return master_data.cards.join(accounts, "account", "left").join(
        master_data.clients, F.col("client") == F.col("client_id"), "left"
    )


def get_card_holders(master_data: Bank) -> DataFrame:
    """Return the cards with a matching account and client, keyed by the trimmed card number.

    Card rows that differ only in padding are not deduplicated and yield separate holders.
    """
    return (
        join_card_master_data(master_data)
        .filter(F.col("client_id").isNotNull())
        .select(
            F.trim("card_num").alias("card_num"),
            "account",
            "valid_to",
            "client_id",
            full_name("last_name", "first_name", "patronymic").alias("fio"),
            "passport_num",
            "passport_valid_to",
            "phone",
        )
    )


def enrich_transactions(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Return one row per transaction and card holder. Transactions without a holder are dropped."""
    return transactions.join(holders, "card_num")


def prefilter_by_holders(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Filter to these holders' transactions without shuffling them. Hash collisions may add false positives."""
    bucket = F.pmod(F.xxhash64("card_num"), F.lit(_CARD_BUCKETS))
    holder_buckets = holders.select(bucket.alias("_bucket")).distinct()
    return transactions.join(
        F.broadcast(holder_buckets), bucket == F.col("_bucket"), "left_semi"
    )


def duplicate_cards(cards: DataFrame) -> DataFrame:
    """Return card numbers that are duplicated after trimming. Each duplicate repeats the card's fraud hits."""
    return (
        cards.groupBy(F.trim("card_num").alias("card_num"))
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def listings_from_history(blacklist_history: DataFrame) -> DataFrame:
    """Convert blacklist history to the feed's schema, using each entry's first delivery date as ``file_date``."""
    entries = blacklist_history.filter(~is_tombstone())
    return entries.select(
        "entry_dt", "passport_num", day_of("effective_from").alias("file_date")
    )


def first_blocked_day() -> Column:
    """Aggregate a passport's blacklist entries to the earliest date one was both effective and known to the bank."""
    return F.min(
        F.when(F.col("entry_dt").isNotNull(), F.greatest("entry_dt", "file_date"))
    )


def match_blacklist(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``entered`` and ``blocked_from`` for the row's passport, both null if it was never blocked.

    The blacklist resets every month, so removal from it does not unblock a passport. The join key is trimmed on
    both sides, and multiple entries for a passport never duplicate a row.
    """
    blocked = blacklist.groupBy(F.trim("passport_num").alias("listed_passport")).agg(
        F.min("entry_dt").alias("entered"), first_blocked_day().alias("blocked_from")
    )
    return join_lookup(
        df, blocked, F.trim("passport_num") == F.col("listed_passport"), "left"
    ).drop("listed_passport")
