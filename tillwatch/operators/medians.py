"""Exact medians per key, including hot keys that do not fit in a single task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.sequences import Timeline
from tillwatch.operators.skew import HotKeys, join_lookup
from tillwatch.storage.scratch import materialize


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    hot_keys: HotKeys,
    count: str = "_size",
) -> DataFrame:
    """Add the exact median of ``value_col`` per key as a double, and optionally a row count column named by ``count``.

    Pass integers, such as thousandths or microseconds, so that the mean of two middle values is also exact.
    Keys and values must not be null, and ``hot_keys`` must have been detected on the same key columns.
    """

    def with_window_median(subset: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys)
        return subset.withColumns(
            {
                output_col: F.median(value_col).over(key_window),
                count: F.count("*").over(key_window),
            }
        )

    def with_distributed_median(subset: DataFrame) -> DataFrame:
        value_order = Timeline(tuple(keys), (value_col,))
        histogram = value_order.slice(
            subset.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
        )
        key_counts = histogram.groupBy(*keys).agg(F.sum("copies").alias(count))
        medians = (
            join_lookup(
                value_order.running_sums(histogram, reached=F.col("copies")),
                key_counts,
                list(keys),
            )
            .filter(
                F.col(count).between(
                    2 * (F.col("reached") - F.col("copies")), 2 * F.col("reached")
                )
            )
            .groupBy(*keys, count)
            .agg(F.avg(value_col).alias(output_col))
        )
        return subset.join(materialize(medians), list(keys))

    return hot_keys.route(df, with_window_median, with_distributed_median).drop("_size")
