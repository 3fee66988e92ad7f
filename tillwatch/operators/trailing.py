"""Sums and distinct counts over trailing time windows.

A sliding window frame is re-aggregated for every row, which is quadratic for a high-volume card. Here a trailing
sum is the running total of values that entered the window minus that of values that expired, which is linear.
"""

from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.times import epoch_micros, is_within_interval
from tillwatch.operators.sequences import Timeline
from tillwatch.operators.skew import HotKeys, join_lookup


@dataclass(frozen=True)
class TrailingSum:
    """A sum where each row adds ``value`` at its timestamp and subtracts ``released`` (default ``value``) after ``span``."""

    value: Column
    span: timedelta
    released: Column | None = None

    @property
    def leaving(self) -> Column:
        return self.value if self.released is None else self.released

    @property
    def lifetime(self) -> int:
        """Microseconds until a row expires from the window. It is still included exactly ``span`` later."""
        return self.span // timedelta(microseconds=1) + 1


def with_trailing_sums(
    df: DataFrame, key: str, time_column: str, hot_keys: HotKeys, **sums: TrailingSum
) -> DataFrame:
    """Add each sum per key over the ``span`` ending at ``time_column``, including both bounds and tied timestamps."""
    timestamped_df = df.withColumn("_at", epoch_micros(F.col(time_column)))
    summed_df = hot_keys.route(
        timestamped_df,
        lambda regular_df: _sum_with_window_frames(regular_df, key, sums),
        lambda hot_df: _sum_with_sweep_line(hot_df, key, sums),
    )
    return summed_df.drop("_at")


def mark_visits(
    df: DataFrame,
    key: str,
    location_column: str,
    time_column: str,
    span: timedelta,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``arrives`` and ``departs`` flags (0 or 1), which turn a trailing count of distinct locations into a sum.

    A visit is a run of a key's rows at one location with gaps of at most ``span``. The location is counted from
    the visit's first row until ``span`` after its last: ``TrailingSum(arrives, span, released=departs)``.
    """
    timeline = Timeline((key, location_column), (time_column,))
    event_time = F.col(time_column)

    def add_visit_flags(subset_df: DataFrame) -> DataFrame:
        neighbors_df = timeline.reversed().previous(
            timeline.previous(subset_df, earlier=(event_time, 1)), later=(event_time, 1)
        )
        return neighbors_df.select(
            *df.columns,
            F.when(is_within_interval(F.col("earlier_1"), event_time, span), 0)
            .otherwise(1)
            .alias("arrives"),
            F.when(is_within_interval(event_time, F.col("later_1"), span), 0)
            .otherwise(1)
            .alias("departs"),
        )

    return timeline.apply(df, add_visit_flags, hot_keys)


def _sum_with_window_frames(
    df: DataFrame, key: str, sums: dict[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums as the difference of two cumulative window frames, for keys that fit in one task."""
    window = Window.partitionBy(key).orderBy("_at")

    def cumulative_sum(value: Column, offset: int) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            F.lit(0),
        )

    return df.withColumns(
        {
            name: cumulative_sum(spec.value, 0)
            - cumulative_sum(spec.leaving, -spec.lifetime)
            for name, spec in sums.items()
        }
    )


def _sum_with_sweep_line(
    df: DataFrame, key: str, sums: dict[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums as running totals over entry and expiry events, for keys of any size.

    Rows are pre-aggregated per timestamp, so the hotter a key is, the smaller the sweep is relative to its row count.
    """
    totals_df = df.groupBy(key, "_at").agg(
        *[F.sum(spec.value).alias(f"{name}_in") for name, spec in sums.items()],
        *[F.sum(spec.leaving).alias(f"{name}_out") for name, spec in sums.items()],
    )
    deltas_by_offset: dict[int, dict[str, Column]] = defaultdict(dict)
    for name, spec in sums.items():
        deltas_by_offset[0][name] = F.col(f"{name}_in")
        deltas_by_offset[spec.lifetime][name] = -F.col(f"{name}_out")
    events = [
        F.struct(
            (F.col("_at") + offset).alias("_at"),
            *[deltas.get(name, F.lit(None)).alias(name) for name in sums],
        )
        for offset, deltas in deltas_by_offset.items()
    ]
    net_changes_df = (
        totals_df.select(key, F.inline(F.array(*events)))
        .groupBy(key, "_at")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    timeline = Timeline((key,), ("_at",))
    running_totals_df = timeline.running_sums(
        timeline.slice(net_changes_df), **{name: F.col(name) for name in sums}
    )
    return join_lookup(df, running_totals_df.select(key, "_at", *sums), [key, "_at"])
