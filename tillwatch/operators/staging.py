"""Type casting, validation and date filters for the raw transaction feed."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.feeds import TRANSACTIONS
from tillwatch.functions.amounts import parse_decimal_comma
from tillwatch.functions.text import any_longer_than
from tillwatch.functions.times import ONE_DAY, timestamp_literal, midnight, is_in_dates


def stage_transactions(feed: DataFrame) -> DataFrame:
    """Parse ``amt`` as a decimal, and add ``raw_amt``, the load timestamp ``update_dt`` and ``problem``.

    No rows are dropped. ``problem`` is ``bad_amount``, ``too_long`` or null, and determines whether the row is
    quarantined downstream. A blank amount is treated as missing rather than invalid.
    """
    typed_df = feed.withColumns(
        {
            "raw_amt": F.col("amt"),
            "amt": parse_decimal_comma("amt"),
            "update_dt": midnight("file_date"),
        }
    )
    is_bad_amount = F.col("amt").isNull() & (F.trim("raw_amt") != "")
    is_too_long = any_longer_than(TRANSACTIONS.text_columns, TRANSACTIONS.max_length)
    return typed_df.withColumn(
        "problem", F.when(is_bad_amount, "bad_amount").when(is_too_long, "too_long")
    )


def without_thousands_separators(feed: DataFrame) -> DataFrame:
    """Strip the thousands separator from raw amounts such as ``1 046,40`` and ``1.046,40``, which staging rejects."""
    return feed.withColumn(
        "amt", F.regexp_replace("amt", "(?<=[0-9])[ .](?=[0-9]{3},)", "")
    )


def accepted(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that passed validation and can be loaded as facts."""
    return staged_df.filter(F.col("problem").isNull())


def filter_business_day(transactions_df: DataFrame, day: date) -> DataFrame:
    """Return the transactions made on ``day``, regardless of delivery date."""
    event_time = F.col("trans_date")
    return transactions_df.filter(
        (event_time >= timestamp_literal(day))
        & (event_time < timestamp_literal(day + ONE_DAY))
    )


def get_delivery_days(feed: DataFrame) -> list[date]:
    """Return the feed's distinct delivery dates, oldest first. Collects at most one row per calendar day."""
    return sorted(
        row.file_date for row in feed.select("file_date").distinct().collect()
    )


def filter_delivery_days(feed: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the rows whose ``file_date`` is in ``days``."""
    return feed.filter(is_in_dates("file_date", days))
