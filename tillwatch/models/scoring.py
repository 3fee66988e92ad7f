"""Supervised fraud scoring, trained on analyst verdicts."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import rejected
from tillwatch.functions.times import timestamp_literal, seconds_between
from tillwatch.operators import cards
from tillwatch.operators.reviews import get_latest_verdicts
from tillwatch.operators.rules import (
    DEFAULT_THRESHOLDS,
    is_amount_guessing,
    is_city_hop,
)
from tillwatch.operators.sequences import Timeline
from tillwatch.storage.scratch import materialize, materialize_counted
from tillwatch.storage.tables import Table

log = logging.getLogger(__name__)

_NIGHT_END_HOUR = 6

_BY_CARD = Timeline(("card_num",), (*cards.OPERATION_ORDER, "oper_type"))
# Order by the per-card row number so that duplicate rows sort consistently on both timelines.
_BY_CARD_AND_CITY = Timeline(("card_num", "terminal_city"), ("uses",))


@dataclass(frozen=True)
class ScoringResult:
    """The ``scores`` from the cutoff date onwards, the number that have a verdict, and their ROC AUC."""

    scores: DataFrame
    reviewed: int
    auc: float | None


def build_operation_features(
    operations: DataFrame, terminal_history: DataFrame
) -> DataFrame:
    """Return ``trans_id``, ``trans_date`` and a ``features`` array for each operation with an ID and a timestamp.

    Features describe the operation and compare it with its card's history, without look-ahead leakage. An operation
    without a card gets its own surrogate card key, so it has no history.
    """
    card_key = F.struct(
        "card_num", F.when(F.isnull("card_num"), F.xxhash64(*_BY_CARD.order))
    ).alias("card_num")
    timestamped_df = operations.filter(F.col("trans_date").isNotNull()).select(
        card_key, *_BY_CARD.order
    )
    log_amt = F.log1p(F.greatest("amt", F.lit(0)))
    is_night = (F.hour("trans_date") < _NIGHT_END_HOUR).cast("int")

    def with_card_history(df: DataFrame) -> DataFrame:
        df = cards.with_journey(df, DEFAULT_THRESHOLDS.min_rejects, _BY_CARD)
        df = _BY_CARD.running_sums(
            df, uses=F.lit(1), log_amt_sum=log_amt, night_uses=is_night
        )
        return _BY_CARD_AND_CITY.running_sums(
            _BY_CARD_AND_CITY.resliced(df), city_uses=F.lit(1)
        )

    enriched_df = _BY_CARD.apply(
        timestamped_df,
        with_card_history,
        prepare=cards.make_location_step(terminal_history),
    )
    attempts = [
        F.col(f"attempt_{index + 1}") for index in range(DEFAULT_THRESHOLDS.min_rejects)
    ]
    previous_count = F.col("uses") - 1
    features = [
        log_amt,
        log_amt - F.try_divide(F.col("log_amt_sum") - log_amt, previous_count),
        F.hour("trans_date"),
        is_night * (1 - F.col("night_uses") / (F.col("uses") + 1)),
        F.when(
            F.col("terminal_city").isNotNull(), 1 - F.col("city_uses") / F.col("uses")
        ),
        F.log1p(previous_count),
        F.log1p(seconds_between(attempts[0]["trans_date"], F.col("trans_date"))),
        sum(_to_double_or_zero(attempt["rejected"]) for attempt in attempts),
        rejected(),
        F.col("oper_type") == "WITHDRAW",
        F.col("terminal_type") == "WEB",
        is_city_hop(DEFAULT_THRESHOLDS.hop_window),
        *[
            is_amount_guessing(rejects + 1, DEFAULT_THRESHOLDS.guessing_window)
            for rejects in range(DEFAULT_THRESHOLDS.min_rejects)
        ],
    ]
    return enriched_df.filter(F.col("trans_id").isNotNull()).select(
        "trans_id",
        "trans_date",
        F.array(*map(_to_double_or_zero, features)).alias("features"),
    )


def train_and_score(
    features: DataFrame, reviews: DataFrame, cutoff: date, output_dir: str
) -> ScoringResult:
    """Train on operations and reviews before ``cutoff``, then score each ID with an operation on or after it.

    The model is saved under ``output_dir``, which must be new, and reloaded for scoring. Later verdicts are used only
    for evaluation, and the metrics are saved alongside the model. Without labelled training data, every score is 0.
    """
    spark = features.sparkSession
    features = materialize(features)
    before_cutoff = F.col("trans_date") < timestamp_literal(cutoff)
    training_verdicts = materialize(
        get_latest_verdicts(
            reviews.filter(F.col("reviewed_at") < timestamp_literal(cutoff))
        )
    )
    labelled_df = _join_labels(features.filter(before_cutoff), training_verdicts)
    training_df, num_examples = materialize_counted(
        _deduplicate_by_trans_id(labelled_df, "features", "label")
    )
    if num_examples:
        classifier = RandomForestClassifier(
            numTrees=60, maxDepth=7, minInstancesPerNode=2, seed=7
        )
        classifier.fit(_with_feature_vector(training_df)).save(f"{output_dir}/model")
        scored_df = score(features.filter(~before_cutoff), f"{output_dir}/model")
    else:
        scored_df = features.filter(~before_cutoff).withColumn("score", F.lit(0.0))
    scores = materialize(
        _deduplicate_by_trans_id(scored_df, "score"), f"{output_dir}/scores"
    )

    num_reviewed, auc = _evaluate_holdout(
        _join_labels(scores, get_latest_verdicts(reviews))
    )
    log.info(
        "fraud model: %d examples, area under the ROC curve %s on %d held-out verdicts",
        num_examples,
        auc,
        num_reviewed,
    )
    metrics = {
        "cut": cutoff,
        "examples": num_examples,
        "reviewed": num_reviewed,
        "auc": auc,
    }
    Table(
        spark,
        f"{output_dir}/quality",
        "cut date, examples bigint, reviewed bigint, auc double",
    ).replace(
        spark.range(1, numPartitions=1).withColumns(
            {name: F.lit(value) for name, value in metrics.items()}
        )
    )
    return ScoringResult(scores, num_reviewed, auc)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Return ``trans_id``, ``trans_date`` and the fraud probability for rows from :func:`build_operation_features`."""
    predictions = RandomForestClassificationModel.load(model_path).transform(
        _with_feature_vector(features)
    )
    # A model trained without any fraud examples has only one class.
    fraud_probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return predictions.select(
        "trans_id", "trans_date", fraud_probability.alias("score")
    )


def _deduplicate_by_trans_id(df: DataFrame, *columns: str) -> DataFrame:
    earliest = F.min(F.struct("trans_date", *columns))
    return (
        df.groupBy("trans_id")
        .agg(earliest.alias("first"))
        .select("trans_id", "first.*")
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn("features", array_to_vector("features"))


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))


def _join_labels(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    return df.join(verdicts, "trans_id").withColumn(
        "label", F.col("is_fraud").cast("double")
    )


def _evaluate_holdout(labelled_df: DataFrame) -> tuple[int, float | None]:
    labelled_df = materialize(labelled_df.select("score", "label"))
    num_reviewed, num_classes = labelled_df.agg(
        F.count("*"), F.count_distinct("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return num_reviewed, evaluator.evaluate(labelled_df) if num_classes == 2 else None
