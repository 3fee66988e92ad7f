"""Ordered window operations (lags, running totals) that stay parallel under heavy key skew.

``Window.partitionBy(card)`` sorts all of a card's rows in one task. :meth:`Timeline.apply` instead
range-partitions the rows of hot keys into consecutive slices. Windows then run per slice, using state carried
over from the preceding slices: their last few values, or their totals. For a transform with a bounded
lookback, :meth:`Timeline.in_spans` is cheaper: it partitions by time bucket in a single shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.text import any_of
from tillwatch.functions.times import period_number
from tillwatch.operators.skew import HotKeys, Step
from tillwatch.session import get_shuffle_partitions
from tillwatch.storage.scratch import materialize

SLICE_COLUMN = "_slice"

TimelineStep = Callable[[DataFrame, "Timeline"], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (identity transform)."""
    return rows


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window partitioned by ``keys`` and ordered by ``order`` (ascending, nulls first).

    The first key is the one that may be skewed. Rows of non-hot keys are shuffled by that key alone, so later
    joins and windows on it need no second shuffle.

    Use :meth:`previous` and :meth:`running_sums` inside a transform passed to :meth:`apply`. The transform may filter
    and join between them, as long as it keeps the slice column. Without that column they act as plain windows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    backwards: bool = False

    def reversed(self) -> "Timeline":
        """Return this timeline in reverse order, so that "previous" means "next". Existing slices remain valid."""
        return replace(self, backwards=not self.backwards)

    def apply(
        self,
        rows: DataFrame,
        transform: Step,
        hot_keys: HotKeys | None = None,
        prepare: Step = unchanged,
    ) -> DataFrame:
        """Apply ``transform`` directly to the rows of non-hot keys, and to the rows of hot keys after slicing.

        Slices are read more than once, so put joins in ``prepare``, which runs before slicing.
        """
        hot_keys = hot_keys or HotKeys.find(rows, self.keys[:1])
        return hot_keys.route(
            rows,
            lambda df: transform(prepare(df)),
            lambda df: transform(self.slice(prepare(df))).drop(SLICE_COLUMN),
        )

    def slice(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows into consecutive slices of roughly equal size, one per shuffle partition.

        Rows are first distributed round-robin over more partitions than there are slices. That partition ID breaks
        ties, which spreads even large numbers of identical rows. Unlike a random salt, it is stable across task retries.

        The result is materialized because range boundaries vary between evaluations, and all readers must see the
        same slices. It is written sorted, which makes the sorts in downstream windows nearly free.
        """
        num_slices = get_shuffle_partitions(rows.sparkSession)
        return materialize(
            rows.repartition(2 * num_slices)
            .withColumn(SLICE_COLUMN, F.spark_partition_id())
            .repartitionByRange(num_slices, *self.keys, *self.order, SLICE_COLUMN)
            .sortWithinPartitions(*self.keys, *self.order)
            .withColumn(SLICE_COLUMN, F.spark_partition_id())
        )

    def in_spans(
        self,
        rows: DataFrame,
        transform: TimelineStep,
        lookback: timedelta,
        periods: int,
    ) -> DataFrame:
        """Apply a transform per time span. A row's result must not depend on later rows or rows beyond ``lookback``.

        The first ``order`` column is the event time. The transform receives a timeline that splits each key into spans
        of ``periods * lookback``, and must preserve its key columns. Each span's tail is copied to the next as context.
        """
        event_time = F.col(self.order[0])
        span = F.col("_span")
        span_length = periods * lookback
        own_span = period_number(event_time, span_length)
        last_span = period_number(event_time, span_length, lookback)
        exploded_df = rows.withColumn(
            "_span", F.explode_outer(F.sequence(own_span, last_span))
        )
        span_timeline = replace(self, keys=("_group", *self.keys, "_span"))
        result_df = transform(
            exploded_df.withColumn("_group", F.xxhash64(*self.keys, span)),
            span_timeline,
        )
        return result_df.filter(span.eqNullSafe(own_span)).drop("_group", "_span")

    def resliced(self, rows: DataFrame) -> DataFrame:
        """Re-slice rows that were sliced for another timeline. Unsliced rows are returned unchanged."""
        return self.slice(rows) if SLICE_COLUMN in rows.columns else rows

    def previous(self, rows: DataFrame, **lag_specs: tuple[Column, int]) -> DataFrame:
        """For each ``name=(value, depth)``, add the last ``depth`` non-null values preceding each row.

        The columns are named ``<name>_1`` to ``<name>_<depth>``, nearest first. The values mostly duplicate other
        columns, so they are computed only after the shuffle and sort.
        """
        value_columns = {name: value for name, (value, _) in lag_specs.items()}
        window = self._window(rows)
        result_df = self._in_order(rows).withColumns(value_columns)
        lag_columns = {}
        depths = {name: depth for name, (_, depth) in lag_specs.items()}
        if SLICE_COLUMN in rows.columns:
            result_df = self._hand_over(
                result_df,
                self._values_before_slice(rows.withColumns(value_columns), depths),
            )
        for name, depth in depths.items():
            lags = {
                offset: F.expr(f"lag({name}, {offset}) IGNORE NULLS").over(window)
                for offset in range(1, depth + 1)
            }
            if SLICE_COLUMN in rows.columns:
                prior_count = (
                    F.count(name)
                    .over(window.rowsBetween(Window.unboundedPreceding, -1))
                    .cast("int")
                )
                for offset, lag in lags.items():
                    lags[offset] = F.when(prior_count >= offset, lag).otherwise(
                        F.get(_before_column_name(name), offset - 1 - prior_count)
                    )
            lag_columns |= {f"{name}_{offset}": lag for offset, lag in lags.items()}
        return result_df.withColumns(lag_columns).drop(
            *lag_specs, *map(_before_column_name, lag_specs)
        )

    def running_sums(self, rows: DataFrame, **values: Column) -> DataFrame:
        """For each ``name=value``, add the running total per key, up to and including the current row."""
        rows = rows.withColumns(
            {name: F.coalesce(value, F.lit(0)) for name, value in values.items()}
        )
        running_window = self._window(rows).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result_df, sums = self._shuffled(rows), {
            name: F.sum(name).over(running_window) for name in values
        }
        if SLICE_COLUMN in rows.columns:
            result_df = self._hand_over(
                result_df, self._sums_before_slice(rows, list(values))
            )
            sums = {
                name: slice_sum + F.coalesce(_before_column_name(name), F.lit(0))
                for name, slice_sum in sums.items()
            }
        return result_df.withColumns(sums).drop(*map(_before_column_name, values))

    def _values_before_slice(
        self, rows: DataFrame, depths: dict[str, int]
    ) -> DataFrame:
        """Per key and slice, collect each column's last ``depths[name]`` values from preceding slices, nearest first.

        All columns are ranked in one pass. Nulls rank last but are not filtered out, so a slice that contains
        only nulls still produces a row.
        """
        column_name = F.col("_column")
        rank = F.col("_place")
        is_null = any_of((column_name == name) & F.isnull(name) for name in depths)
        reverse_window = Window.partitionBy(
            *self.keys, SLICE_COLUMN, column_name
        ).orderBy(is_null, *self.reversed()._sorted(*self.order))

        def collect_tail(name: str) -> Column:
            in_tail = (column_name == name) & F.isnotnull(name) & (rank <= depths[name])
            values = F.sort_array(
                F.collect_list(F.when(in_tail, F.struct(rank, name)))
            )[name]
            return F.when(F.size(values) > 0, values).alias(name)

        def concat_preceding_tails(name: str) -> Column:
            lags = [
                F.expr(f"lag({name}, {i + 1}) IGNORE NULLS")
                for i in range(depths[name])
            ]
            tails = F.array(*[lag.over(self._across_slices()) for lag in lags])
            return F.flatten(F.array_compact(tails)).alias(_before_column_name(name))

        return (
            rows.withColumn("_column", F.explode(F.lit(list(depths))))
            .withColumn("_place", F.row_number().over(reverse_window))
            .filter(rank <= max(depths.values()))
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*map(collect_tail, depths))
            .select(*self.keys, SLICE_COLUMN, *map(concat_preceding_tails, depths))
        )

    def _sums_before_slice(self, rows: DataFrame, names: list[str]) -> DataFrame:
        """For each key and slice, compute the sums over all preceding slices."""
        totals_df = rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[F.sum(name).alias(name) for name in names]
        )
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        return totals_df.select(
            *self.keys,
            SLICE_COLUMN,
            *[
                F.sum(name).over(preceding_window).alias(_before_column_name(name))
                for name in names
            ],
        )

    def _hand_over(self, rows: DataFrame, carryover_df: DataFrame) -> DataFrame:
        """Broadcast-join the state in ``carryover_df`` to the rows by key and slice.

        Only a key that continues from an earlier slice needs this state. Slices are consecutive ranges, so each has
        at most one such key. The broadcast therefore always has fewer rows than there are shuffle partitions.
        """
        join_key = F.struct(*self.keys, SLICE_COLUMN)
        lookup_df = (
            carryover_df.withColumn(
                "_runs_on", F.row_number().over(self._across_slices()) > 1
            )
            .filter("_runs_on")
            .withColumn("_address", join_key)
            .drop(*self.keys, SLICE_COLUMN, "_runs_on")
        )
        return (
            rows.withColumn("_address", join_key)
            .join(F.broadcast(lookup_df), "_address", "left")
            .drop("_address")
        )

    def _shuffled(self, rows: DataFrame) -> DataFrame:
        if SLICE_COLUMN in rows.columns:
            # Set the partition count: sorted rows compress so well that Spark would coalesce many slices into one task.
            return rows.repartition(
                get_shuffle_partitions(rows.sparkSession), *self.keys, SLICE_COLUMN
            )
        return rows.repartition(self.keys[0]) if len(self.keys) > 1 else rows

    def _in_order(self, rows: DataFrame) -> DataFrame:
        """Partition and sort rows for the window. Sliced rows skip the sort, as their later join would discard it."""
        if SLICE_COLUMN in rows.columns:
            return self._shuffled(rows)
        return rows.repartition(self.keys[0]).sortWithinPartitions(
            *self.keys, *self._sorted(*self.order)
        )

    def _window(self, rows: DataFrame) -> WindowSpec:
        partition_columns = (
            (*self.keys, SLICE_COLUMN) if SLICE_COLUMN in rows.columns else self.keys
        )
        return Window.partitionBy(*partition_columns).orderBy(
            *self._sorted(*self.order)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self._sorted(SLICE_COLUMN))

    def _sorted(self, *columns: str) -> list[Column]:
        return [
            F.desc(column) if self.backwards else F.asc(column) for column in columns
        ]


def _before_column_name(name: str) -> str:
    return f"_before_{name}"
