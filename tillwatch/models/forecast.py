"""Daily operation volume forecasts per city, used to detect incomplete data deliveries and spikes."""

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import date_array, day_of, is_in_dates
from tillwatch.storage.scratch import materialize

_WEEKDAYS = range(7)


def forecast_city_volumes(
    located_operations: DataFrame,
    training_days: Sequence[date],
    target_days: Sequence[date],
    prior_operations: float = 500.0,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count on each target day, for every city in the training data.

    A city's daily mean is scaled by the global weekday seasonality, then corrected by the city's observed-to-expected
    ratio for that weekday. The correction is shrunk towards 1 with a pseudo-count of ``prior_operations``, so
    low-volume cities follow the global seasonality and high-volume cities follow their own.
    """
    day = F.col("business_day")
    operation_count = F.col("operations")
    daily_counts = materialize(
        located_operations.filter(F.col("terminal_city").isNotNull())
        .groupBy("terminal_city", day_of("trans_date").alias("business_day"))
        .agg(F.count("*").alias("operations"))
    )
    training_df = daily_counts.filter(is_in_dates("business_day", training_days))
    weekday_totals = F.array(
        *[
            F.sum(F.when(F.weekday(day) == weekday, operation_count).otherwise(0))
            for weekday in _WEEKDAYS
        ]
    )
    days_per_weekday = Counter(training_day.weekday() for training_day in training_days)
    seasonality = _compute_weekday_seasonality(
        training_df.agg(weekday_totals).first()[0], days_per_weekday
    )

    weekday = F.weekday(day)
    baseline = F.col("total") / max(len(training_days), 1) * F.lit(seasonality)[weekday]
    expected = (
        baseline * F.lit([days_per_weekday[index] for index in _WEEKDAYS])[weekday]
    )
    correction = (F.col("observed")[weekday] + prior_operations) / (
        expected + prior_operations
    )
    return (
        training_df.groupBy("terminal_city")
        .agg(F.sum(operation_count).alias("total"), weekday_totals.alias("observed"))
        .withColumn("business_day", F.explode(date_array(target_days)))
        .join(daily_counts, ["terminal_city", "business_day"], "left")
        .select(
            "terminal_city",
            "business_day",
            F.coalesce(operation_count, F.lit(0)).alias("actual"),
            (baseline * correction).alias("forecast"),
        )
    )


def _compute_weekday_seasonality(
    totals: list[int | None], days_per_weekday: Counter
) -> list[float]:
    """Return each weekday's mean divided by the overall daily mean, or 1 for weekdays absent from training."""
    if not any(totals):
        return [1.0] * len(_WEEKDAYS)
    daily_mean = sum(totals) / days_per_weekday.total()
    return [
        (
            totals[day] / days_per_weekday[day] / daily_mean
            if days_per_weekday[day]
            else 1.0
        )
        for day in _WEEKDAYS
    ]
