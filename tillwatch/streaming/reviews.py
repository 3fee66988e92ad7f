"""Join analyst reviews to their transactions, regardless of which arrives first."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import day_of, filter_days_near, interval_literal
from tillwatch.session import run_concurrently
from tillwatch.storage.tables import StagedWrite, Table, rebalance_by_day
from tillwatch.streaming.runner import (
    append_once,
    build_batch_metadata,
    has_batch,
    run_stream,
)

_REVIEW_SCHEMA = (
    "review_id bigint, trans_id string, reviewed_at timestamp_ntz, is_fraud boolean"
)
_OPERATION_SCHEMA = "trans_date timestamp_ntz, card_num string, terminal string"


def stream_review_matches(
    feed: DataFrame,
    reviews: DataFrame,
    folder: str,
    max_days: int = 14,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return a table of reviews joined to their transactions from the preceding ``max_days``.

    An unmatched review has one row with null transaction columns until its transaction arrives.
    Spark's built-in stream-stream outer join could only emit that row by dropping late transactions.
    """
    matcher = _ReviewMatcher(feed.sparkSession, folder, max_days)
    events = feed.select("trans_id", "trans_date", "card_num", "terminal").unionByName(
        reviews, allowMissingColumns=True
    )
    run_stream(events.writeStream.foreachBatch(matcher.on_batch), folder, every)
    return (
        matcher.pairs.read()
        .unionByName(matcher.unmatched.read(), allowMissingColumns=True)
        .drop("day")
    )


class _ReviewMatcher:
    """Incrementally join the two streams using log tables partitioned by day.

    Matches are append-only; only the small set of unmatched reviews is rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, max_days: int):
        self.spark = spark
        self.operations = Table(
            spark,
            f"{folder}/operations",
            f"trans_id string, {_OPERATION_SCHEMA}, day date",
            "day",
        )
        self.reviews = Table(
            spark,
            f"{folder}/reviews",
            f"{_REVIEW_SCHEMA}, batch bigint, day date",
            "day",
        )
        self.pairs = Table(
            spark,
            f"{folder}/pairs",
            f"{_REVIEW_SCHEMA}, {_OPERATION_SCHEMA}, day date",
            "day",
        )
        self.unmatched = Table(
            spark, f"{folder}/unmatched", f"{_REVIEW_SCHEMA}, day date", "day"
        )
        self.max_delay = timedelta(days=max_days)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join new reviews to all logged transactions, and earlier reviews to new transactions."""
        transactions_write, reviews_write = run_concurrently(
            self.spark,
            lambda: self._log(
                self.operations,
                batch_df.filter("trans_date IS NOT NULL"),
                "trans_date",
                batch_id,
            ),
            lambda: self._log(
                self.reviews,
                batch_df.filter("review_id IS NOT NULL"),
                "reviewed_at",
                batch_id,
            ),
        )
        if has_batch(self.unmatched, batch_id):
            return
        review_days = filter_days_near(
            self.reviews.days(), transactions_write.days, timedelta(0), self.max_delay
        )
        transaction_days = filter_days_near(
            self.operations.days(), reviews_write.days, self.max_delay, timedelta(0)
        )
        new_reviews = self.reviews.read_draft(reviews_write).drop("batch")
        earlier_reviews = self.reviews.read(review_days).filter(
            F.col("batch") < batch_id
        )
        matches = self._pair(
            new_reviews, self.operations.read(transaction_days)
        ).unionByName(
            self._pair(earlier_reviews, self.operations.read_draft(transactions_write))
        )
        matches_write = append_once(
            self.pairs, rebalance_by_day(matches, "day"), batch_id
        )

        affected_days = {*matches_write.days, *reviews_write.days}
        pending_reviews = self.unmatched.read(affected_days).unionByName(new_reviews)
        matched_ids = (
            self.pairs.read_draft(matches_write).select("review_id").distinct()
        )
        unmatched_reviews = pending_reviews.join(matched_ids, "review_id", "left_anti")
        self.unmatched.replace(
            rebalance_by_day(unmatched_reviews, "day"),
            affected_days,
            build_batch_metadata(batch_id),
        )

    def _pair(self, reviews: DataFrame, transactions: DataFrame) -> DataFrame:
        """Join reviews to their transactions from at most ``max_delay`` earlier.

        This is an inner join because an outer join would prevent Spark from splitting transaction partitions
        that are skewed on ``trans_id``.
        """
        trans_date = F.col("trans_date")
        in_window = F.col("reviewed_at").between(
            trans_date, trans_date + interval_literal(self.max_delay)
        )
        return (
            reviews.join(transactions.drop("day"), "trans_id")
            .filter(in_window)
            .select(*self.pairs.schema.names)
        )

    @staticmethod
    def _log(table: Table, df: DataFrame, time_col: str, batch_id: int) -> StagedWrite:
        log_df = df.withColumns({"day": day_of(time_col), "batch": F.lit(batch_id)})
        return append_once(table, rebalance_by_day(log_df, "day"), batch_id)
