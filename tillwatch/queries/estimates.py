"""Sketch-based and ML queries. Their results are approximate, so they have no SQL equivalent."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics import sketches
from tillwatch.models import scoring, segments
from tillwatch.models.anomalies import compute_anomaly_scores
from tillwatch.models.forecast import forecast_city_volumes
from tillwatch.operators.locations import locate_transactions
from tillwatch.operators.marks import NEVER_LOADED
from tillwatch.operators.staging import get_delivery_days
from tillwatch.queries.common import latest_delivery
from tillwatch.sources.inputs import Inputs
from tillwatch.storage.scratch import materialize, new_scratch_path
from tillwatch.storage.tables import Table

_DAYS_PER_WEEK = 7


def approx_city_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct cards used in each city, per day and over the whole period."""
    return sketches.estimate_cards_per_city(
        _get_located_operations(Inputs(spark, folder))
    )


def approx_rolling_terminal_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per terminal and day, and compute rolling seven-day counts from the sketches alone."""
    operations = Inputs(spark, folder).operations()
    sketch_store = sketches.TerminalSketchStore(
        spark, new_scratch_path(spark, "terminal-days")
    )
    sketch_store.add(operations, get_delivery_days(operations))
    column_mapping = {"operations": "operations_7d", "approx_cards": "approx_cards_7d"}
    return sketch_store.rolling(_DAYS_PER_WEEK).withColumnsRenamed(column_mapping)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate amount quantiles per city and operation result, for setting alert thresholds."""
    return sketches.estimate_amount_quantiles(
        _get_located_operations(Inputs(spark, folder))
    )


def approx_reject_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cards and terminals that account for at least 0.5% of all declined operations."""
    return sketches.find_reject_heavy_hitters(Inputs(spark, folder).operations())


def fraud_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest week's operations with a model trained on review verdicts from before that week."""
    inputs = Inputs(spark, folder)
    operations = inputs.operations()
    cutoff_date = _get_trailing_days(
        latest_delivery(operations) or NEVER_LOADED, _DAYS_PER_WEEK
    )[0]
    features = scoring.build_operation_features(operations, inputs.terminal_history())
    return scoring.train_and_score(
        features,
        inputs.table("fraud_reviews"),
        cutoff_date,
        new_scratch_path(spark, "model"),
    ).scores


def card_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards into six behavioural segments, save the model, and use it to assign each card a segment."""
    profiles = materialize(
        segments.build_card_profiles(Inputs(spark, folder).operations())
    )
    model_table = Table(
        spark, new_scratch_path(spark, "segments"), segments.MODEL_SCHEMA
    )
    segments.fit_segments(profiles, model_table)
    return segments.assign_segments(profiles, model_table)


def city_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's operation volume on the last seven delivery days with a forecast trained on earlier days."""
    inputs = Inputs(spark, folder)
    date_range = (
        inputs.table("txn_feed").agg(F.min("file_date"), F.max("file_date")).first()
    )
    start_date, end_date = (day or NEVER_LOADED for day in date_range)
    training_days = _get_trailing_days(end_date, (end_date - start_date).days + 1)[
        :-_DAYS_PER_WEEK
    ]
    return forecast_city_volumes(
        _get_located_operations(inputs),
        training_days,
        _get_trailing_days(end_date, _DAYS_PER_WEEK),
    )


def operation_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each operation by how anomalous its time, location and amount are for its card."""
    located_operations = _get_located_operations(Inputs(spark, folder))
    return compute_anomaly_scores(
        located_operations.select(
            "trans_id", "trans_date", "card_num", "terminal_city", "amt"
        )
    )


def _get_located_operations(inputs: Inputs) -> DataFrame:
    return locate_transactions(
        inputs.operations(), inputs.terminal_history(), keep_unlocated=True
    )


def _get_trailing_days(end_date: date, num_days: int) -> list[date]:
    return [end_date - timedelta(days=offset) for offset in reversed(range(num_days))]
