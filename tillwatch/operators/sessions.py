"""Gap-based sessionization of activity intervals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import bucket_start, is_within_interval


def session_bucket(time_column: str, gap: timedelta) -> Column:
    """Return a time bucket no wider than ``gap``, so a key's rows in one bucket always share a session.

    Pre-aggregating by this bucket leaves one row per key and bucket. The number of rows per key passed to
    :func:`with_session_start` is then bounded by the time range, regardless of the key's volume.
    """
    minutes = gap // timedelta(minutes=1)
    if minutes < 1:
        raise ValueError("the gap between sessions must be at least one minute")
    return bucket_start(F.col(time_column), minutes).alias("bucket")


def with_session_start(intervals_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add ``session_start`` to possibly overlapping intervals from ``first_at`` to ``last_at``.

    An interval starts a new session if it begins more than ``gap`` after all of the key's earlier intervals end.
    """
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.coalesce(
        is_within_interval(previous_end, F.col("first_at"), gap), F.lit(False)
    )
    marked_df = intervals_df.withColumn(
        "session_start", F.when(~continues_session, F.col("first_at"))
    )
    return marked_df.withColumn("session_start", F.max("session_start").over(window))
