"""Analyst review verdicts on transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import join_lookup


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each ``trans_id`` that has one."""
    decided = reviews.filter(F.col("is_fraud").isNotNull())
    return decided.groupBy("trans_id").agg(
        F.max_by("is_fraud", F.struct("reviewed_at", "review_id")).alias("is_fraud")
    )


def filter_confirmed_fraud(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the transactions whose latest verdict is fraud."""
    return join_lookup(
        transactions,
        get_latest_verdicts(reviews).filter("is_fraud"),
        "trans_id",
        "left_semi",
    )
