"""Terminal analytics: change detection, location history and fraud hotspots."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.feeds import TERMINALS
from tillwatch.functions.amounts import rejected
from tillwatch.functions.times import (
    bucket_start,
    day_of,
    epoch_micros,
    interval_literal,
)
from tillwatch.operators.cards import filter_with_card_and_time
from tillwatch.operators.reviews import filter_confirmed_fraud
from tillwatch.operators.skew import join_lookup
from tillwatch.operators.snapshots import (
    UPDATED,
    known_values_differ,
    next_snapshot_date,
    resolve_conflicts,
    diff_consecutive_snapshots,
)


def detect_terminal_changes(
    snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return each snapshot's inserted, updated and deleted terminals, with ``old_*`` and ``new_*`` values.

    ``null_only`` flags updates that only change values to or from null, which usually indicate feed errors.
    """
    changes = diff_consecutive_snapshots(
        resolve_conflicts(snapshots, TERMINALS), TERMINALS, snapshot_dates
    )
    value_columns = [
        F.col(side)[name].alias(name.replace("terminal", prefix))
        for side, prefix in (("before", "old"), ("after", "new"))
        for name in TERMINALS.attributes
    ]
    null_only = (F.col("change_type") == UPDATED) & ~known_values_differ(TERMINALS)
    return changes.select(
        "file_date",
        "terminal_id",
        "change_type",
        *value_columns,
        null_only.alias("null_only"),
    )


def compute_city_stays(
    snapshots: DataFrame, snapshot_dates: Sequence[date], operations: DataFrame
) -> DataFrame:
    """Return each terminal's contiguous periods in one city, with the operation count for each period."""
    terminal_window = Window.partitionBy("terminal_id").orderBy("file_date")
    file_date = F.col("file_date")
    city = F.col("terminal_city")
    continues_stay = (
        next_snapshot_date(F.lag(file_date).over(terminal_window), snapshot_dates)
        == file_date
    ) & F.lag(city).over(terminal_window).eqNullSafe(city)
    stays = (
        resolve_conflicts(snapshots, TERMINALS)
        .withColumn("arrived", F.when(continues_stay, None).otherwise(file_date))
        .withColumn("first_date", F.max("arrived").over(terminal_window))
        .groupBy("terminal_id", "first_date", city)
        .agg(F.max(file_date).alias("last_date"), F.count("*").alias("snapshots"))
    )
    daily_counts = operations.groupBy(
        "terminal", day_of("trans_date").alias("day")
    ).count()
    join_condition = (F.col("terminal") == F.col("terminal_id")) & F.col("day").between(
        F.col("first_date"), F.col("last_date")
    )
    return (
        stays.join(daily_counts, join_condition, "left")
        .groupBy("terminal_id", "first_date", "last_date", city, "snapshots")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("operations"))
    )


def find_fraud_hotspots(
    hits: DataFrame, located_operations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's ``top_n`` terminals by fraud hits, with their hit rate over ``located_operations``."""
    group_keys = ["terminal_city", "terminal"]
    # Spark also applies the rank limit before the shuffle, so even a large city shuffles few rows.
    rank_window = Window.partitionBy("terminal_city").orderBy(
        F.desc("hits"), "terminal"
    )
    top_terminals = (
        hits.filter(F.col("terminal_city").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("hits"), F.count_distinct("card_num").alias("card_count")
        )
        .withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= top_n)
    )
    operation_counts = located_operations.groupBy(*group_keys).agg(
        F.count("*").alias("operations")
    )
    return top_terminals.join(operation_counts, group_keys).withColumn(
        "hit_rate", F.col("hits") / F.col("operations")
    )


def find_compromised_terminals(
    operations: DataFrame,
    reviews: DataFrame,
    lead_time: timedelta = timedelta(days=7),
    min_victims: int = 2,
    min_share: float = 0.1,
) -> DataFrame:
    """Find terminals where many of the cards were used within ``lead_time`` before their first confirmed fraud.

    This pattern indicates card skimming at the terminal.
    """
    card_operations = filter_with_card_and_time(operations)
    first_frauds = (
        filter_confirmed_fraud(card_operations, reviews)
        .groupBy("card_num")
        .agg(F.min("trans_date").alias("fraud_at"))
    )
    used_at = F.col("trans_date")
    fraud_at = F.col("fraud_at")
    within_lead_time = (used_at >= fraud_at - interval_literal(lead_time)) & (
        used_at < fraud_at
    )
    return (
        join_lookup(
            card_operations.filter(F.col("terminal").isNotNull()),
            first_frauds,
            "card_num",
            "left",
        )
        .groupBy("terminal", "card_num")
        .agg(F.bool_or(within_lead_time).alias("victim"))
        .groupBy("terminal")
        .agg(F.count_if("victim").alias("victims"), F.count("*").alias("visitors"))
        .withColumn("victim_share", F.col("victims") / F.col("visitors"))
        .filter(
            (F.col("victims") >= min_victims) & (F.col("victim_share") >= min_share)
        )
    )


def detect_reject_bursts(
    operations: DataFrame,
    window_minutes: int = 20,
    step_minutes: int = 5,
    min_rejects: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Find sliding windows in which a terminal declined at least ``min_rejects`` and ``min_share`` of its operations.

    Operations are pre-aggregated into step-sized buckets, which limits a busy terminal to one row per bucket.
    Only buckets with enough rejects nearby are then expanded into the overlapping windows.
    """
    if window_minutes % step_minutes or 24 * 60 % step_minutes:
        raise ValueError("the step must divide both the window and the day")
    bucket_counts = operations.groupBy(
        "terminal", bucket_start(F.col("trans_date"), step_minutes).alias("step")
    ).agg(F.count("*").alias("operations"), F.count_if(rejected()).alias("rejects"))
    range_micros = (window_minutes - step_minutes) * 60_000_000
    range_window = (
        Window.partitionBy("terminal")
        .orderBy(epoch_micros(F.col("step")))
        .rangeBetween(-range_micros, range_micros)
    )
    return (
        bucket_counts.withColumn("rejects_nearby", F.sum("rejects").over(range_window))
        .filter(F.col("rejects_nearby") >= min_rejects)
        .groupBy(
            "terminal",
            F.window("step", f"{window_minutes} minutes", f"{step_minutes} minutes"),
        )
        .agg(F.sum("operations").alias("operations"), F.sum("rejects").alias("rejects"))
        .filter(
            (F.col("rejects") >= min_rejects)
            & (F.col("rejects") >= F.col("operations") * min_share)
        )
        .select(
            "terminal",
            F.col("window.start").alias("window_start"),
            "operations",
            "rejects",
        )
    )
