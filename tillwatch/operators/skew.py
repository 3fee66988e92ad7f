"""Data skew handling that keeps a hot key, such as a company card or a web terminal, from overloading one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.storage.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.tillwatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# The sample is sized so that a key at the threshold appears in it about this many times.
_HOT_KEY_SAMPLE_HITS = 400

# Up to this many hot keys are reused from the first pass. Larger sets require a second pass over the data.
_SMALL_KEY_SET_LIMIT = 1000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` with too many rows for one task. ``stored`` holds their hashes, or None if there are none.

    If detection was given a period, ``periods`` is the number of periods of any hot key that fit in one task.

    Hot keys only select between exact strategies that give the same result, so an estimate is sufficient.
    """

    keys: tuple[str, ...]
    stored: DataFrame | None
    periods: int = 0

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], period: Column | None = None
    ) -> "HotKeys":
        """Sample for keys with more rows than ``spark.tillwatch.hotKeyRows``, reading only ``keys`` and ``period``."""
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        sample_df = df.sample(fraction=fraction, seed=0)
        key_hash = F.xxhash64(*keys).alias("_hot_key")
        if period is None:
            counts_df = (
                sample_df.groupBy(key_hash).count().withColumn("peak", F.col("count"))
            )
        else:
            period_counts_df = sample_df.groupBy(
                key_hash, period.alias("_period")
            ).count()
            counts_df = period_counts_df.groupBy("_hot_key").agg(
                F.sum("count").alias("count"), F.max("count").alias("peak")
            )
        hot_keys_df = counts_df.filter(F.col("count") > threshold * fraction)
        top_rows = hot_keys_df.orderBy(F.desc("peak")).take(_SMALL_KEY_SET_LIMIT + 1)
        if not top_rows:
            return cls(tuple(keys), None)
        if len(top_rows) <= _SMALL_KEY_SET_LIMIT:
            hashes = F.explode(
                F.lit([row["_hot_key"] for row in top_rows]).cast("array<long>")
            )
            hot_keys_df = df.sparkSession.range(1, numPartitions=1).select(
                hashes.alias("_hot_key")
            )
        return cls(
            tuple(keys),
            materialize(hot_keys_df.select("_hot_key")),
            int(threshold * fraction / top_rows[0].peak),
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key. Requires at least one hot key."""
        return self._join(df, "left_semi")

    def route(
        self, df: DataFrame, default_transform: Step, hot_transform: Step
    ) -> DataFrame:
        """Apply ``hot_transform`` to rows with a hot key and ``default_transform`` to the rest, then union them."""
        if self.stored is None:
            return default_transform(df)
        return default_transform(self._join(df, "left_anti")).unionByName(
            hot_transform(self.among(df))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        """Join to the hot key hashes. Spark broadcasts them if small, and otherwise splits the skewed partitions."""
        return df.join(self.stored, F.xxhash64(*self.keys) == F.col("_hot_key"), how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame that may be skewed on the join key to an aggregated lookup table.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits the skewed partitions of ``df``.
    Skew join optimization requires both sides to come directly from a shuffle, which is not the case for a table
    just grouped by the join key. The rebalance hint adds that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)
