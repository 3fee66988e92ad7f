"""Per-client throttling of phone alerts for fraud hits.

Each alert is sent at the first hit at least one cooldown after the previous alert. Window functions cannot
express this recurrence, because every alert time depends on the previous one.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import epoch_micros
from tillwatch.operators.sequences import Timeline
from tillwatch.operators.skew import HotKeys, join_lookup
from tillwatch.storage.scratch import materialize, materialize_counted


def throttle_alerts(
    hits: DataFrame, cooldown: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return one row per alert: its send time, the alphabetically first rule hit at that time, and its hit count."""
    cooldown_micros = cooldown // timedelta(microseconds=1)
    hit_times = materialize(
        hits.groupBy("client_id", "phone", "trans_date")
        .agg(F.count("*").alias("hits"), F.min("event_type").alias("event_type"))
        .withColumn("at", epoch_micros(F.col("trans_date")))
    )
    alerts = HotKeys.find(hit_times, ["client_id"]).route(
        hit_times.select("client_id", "at"),
        lambda df: _throttle_sequentially(df, cooldown_micros),
        lambda df: _throttle_by_pointer_doubling(df, cooldown_micros),
    )

    # Bin the range join by cooldown length. An alert spans up to two periods, and at most one is sent in each.
    def period_start(time_column: str) -> Column:
        return F.col(time_column) - F.pmod(time_column, F.lit(cooldown_micros))

    alert_periods = alerts.withColumn(
        "period",
        F.explode(
            F.array(period_start("sent"), period_start("sent") + cooldown_micros)
        ),
    )
    return (
        join_lookup(
            hit_times.withColumn("period", period_start("at")),
            alert_periods,
            ["client_id", "period"],
        )
        .filter(F.col("at").between(F.col("sent"), F.col("sent") + cooldown_micros - 1))
        .groupBy("client_id", "phone", "sent")
        .agg(
            F.min("trans_date").alias("sent_at"),
            F.min_by("event_type", "at").alias("event_type"),
            F.sum("hits").alias("hits"),
        )
        .select("client_id", "sent_at", "event_type", "phone", "hits")
    )


def _throttle_sequentially(hit_times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Compute alert times by folding over each client's sorted hit times. Not used for hot keys."""

    def append_if_due(acc: Column, hit_time: Column) -> Column:
        return F.when(
            hit_time < F.try_element_at(acc, F.lit(-1)) + cooldown_micros, acc
        ).otherwise(F.array_append(acc, hit_time))

    alert_times = F.aggregate(
        F.sort_array(F.collect_list("at")),
        F.array().cast("array<bigint>"),
        append_if_due,
    )
    return (
        hit_times.groupBy("client_id")
        .agg(alert_times.alias("chain"))
        .select("client_id", F.explode("chain").alias("sent"))
    )


def _throttle_by_pointer_doubling(
    hit_times: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Compute alert times by pointer doubling, so that no task needs all of a client's hit times.

    Each hit time points to the next alert, assuming one is sent at that time. Each iteration follows the pointers
    from the alerts found so far and then doubles their stride, so n alerts take about log2(n) iterations.
    """
    alerts = materialize(hit_times.groupBy("client_id").agg(F.min("at").alias("at")))
    pointers, pointer_count = materialize_counted(
        _find_next_alerts(hit_times, cooldown_micros)
    )
    while pointer_count:
        new_alerts = pointers.join(alerts, ["client_id", "at"], "left_semi").select(
            "client_id", F.col("next").alias("at")
        )
        alerts = materialize(alerts.unionByName(new_alerts))
        next_pointers = pointers.select(
            "client_id", F.col("at").alias("next"), F.col("next").alias("beyond")
        )
        doubled_pointers = pointers.join(next_pointers, ["client_id", "next"]).select(
            "client_id", "at", F.col("beyond").alias("next")
        )
        pointers, pointer_count = materialize_counted(doubled_pointers)
    return alerts.withColumnRenamed("at", "sent")


def _find_next_alerts(hit_times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Map each hit time ``at`` to the client's first hit time ``next`` at least one cooldown later, if any."""
    hit_and_cooldown_end = F.array(
        F.struct(F.col("at").alias("time"), F.lit(True).alias("is_hit")),
        F.struct(
            (F.col("at") + cooldown_micros).alias("time"), F.lit(False).alias("is_hit")
        ),
    )
    timeline = Timeline(("client_id",), ("time", "is_hit"))
    events = timeline.slice(
        hit_times.select("client_id", F.inline(hit_and_cooldown_end))
    )
    return (
        timeline.reversed()
        .previous(events, hit=(F.when(F.col("is_hit"), F.col("time")), 1))
        .filter(~F.col("is_hit") & F.col("hit_1").isNotNull())
        .select(
            "client_id",
            (F.col("time") - cooldown_micros).alias("at"),
            F.col("hit_1").alias("next"),
        )
    )
