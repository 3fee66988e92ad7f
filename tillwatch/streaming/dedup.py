"""Deduplicate the transaction stream, since the source can repeat and redeliver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.feeds import TRANSACTIONS
from tillwatch.functions.times import day_of
from tillwatch.operators.sequences import unchanged
from tillwatch.operators.skew import HotKeys
from tillwatch.storage.tables import Table
from tillwatch.streaming.runner import run_stream


def distinct_operations(
    feed: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append previously unseen feed rows, ignoring ``file_date``, and return the deduplicated table.

    Duplicates share the same ``trans_date``, so each micro-batch is compared only with the partitions for its
    own business days. Replaying a batch is idempotent because all of its rows are already stored.
    """
    transactions = feed.select(*TRANSACTIONS.columns, day_of("trans_date").alias("day"))
    result_table = Table(
        feed.sparkSession, f"{folder}/result", transactions.schema.toDDL(), "day"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = [row.day for row in batch_df.select("day").distinct().collect()]
        result_table.append(_deduplicate_batch(batch_df, result_table.read(days)))

    run_stream(transactions.writeStream.foreachBatch(process_batch), folder, every)
    return result_table.read().drop("day")


def _deduplicate_batch(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``existing_df``.

    A single shuffle, range-partitioned by time, co-locates duplicates and clusters rows by day for the write.
    Only hot keys, with too many duplicates for one task, are deduplicated beforehand.
    """
    columns = list(dict.fromkeys(["trans_date", *batch_df.columns]))
    incoming_df = HotKeys.find(batch_df, columns).route(
        batch_df, unchanged, lambda hot_df: hot_df.distinct()
    )
    return (
        incoming_df.withColumn("seen", F.lit(False))
        .unionByName(existing_df.withColumn("seen", F.lit(True)))
        .repartitionByRange(*columns)
        .groupBy(*columns)
        .agg(F.bool_or("seen").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )
