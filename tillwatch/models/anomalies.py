"""Unsupervised anomaly scoring of operations against each card's baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import materialize

_BAND_HOURS = 3

# Pseudo-count of the global prior: a card's own history outweighs it after this many operations.
_PRIOR_WEIGHT = 5.0


def compute_anomaly_scores(located_operations: DataFrame) -> DataFrame:
    """Add ``time_surprise``, ``place_surprise``, ``amount_surprise`` and their sum ``score`` to every operation.

    Each component is a leave-one-out negative log-likelihood given the card's other operations, so components are
    additive and near 0 for typical behaviour. Cards with little history are smoothed towards the global prior. A
    component is 0 if its input is missing, and only above-average amounts count as anomalous.

    Operations are pre-aggregated into cells by card, city and time of day, and only the cells are partitioned by card.
    """
    operations = located_operations.withColumns(
        {
            "cell": F.struct(
                "card_num",
                "terminal_city",
                F.floor(F.hour("trans_date") / _BAND_HOURS).alias("band"),
            ),
            "size": F.when(F.col("amt") > 0, F.log1p("amt")),
        }
    )
    cell_stats = materialize(
        operations.filter(F.col("card_num").isNotNull())
        .groupBy("cell")
        .agg(
            F.count("*").alias("uses"),
            F.count("size").alias("sizes"),
            F.sum("size").alias("size_sum"),
            F.sum(F.col("size") ** 2).alias("size_squares"),
        )
    )
    components = {
        "time_surprise": F.col("time_surprise"),
        "place_surprise": F.col("place_surprise"),
        "amount_surprise": _amount_surprise(cell_stats),
    }
    return (
        join_lookup(operations, _compute_card_baselines(cell_stats), "cell", "left")
        .select(
            *located_operations.columns,
            *[
                F.coalesce(component, F.lit(0.0)).alias(name)
                for name, component in components.items()
            ],
        )
        .withColumn("score", sum(F.col(name) for name in components))
    )


def _compute_card_baselines(cell_stats: DataFrame) -> DataFrame:
    """Compute each cell's time and location surprisal, along with its card's log-amount aggregates."""
    band = F.col("cell.band")
    city = F.col("cell.terminal_city")
    card_window = Window.partitionBy("cell.card_num")

    def count_other_operations(*partition_cols: Column) -> Column:
        return (
            F.sum("uses").over(Window.partitionBy("cell.card_num", *partition_cols)) - 1
        )

    band_counts = dict(
        cell_stats.filter(band.isNotNull()).groupBy(band).agg(F.sum("uses")).collect()
    )
    total_count = sum(band_counts.values()) or 1
    prior_share = F.get(
        F.lit([band_counts.get(n, 0) / total_count for n in range(24 // _BAND_HOURS)]),
        band.cast("int"),
    )
    inverse_time_prob = (count_other_operations(band.isNull()) + _PRIOR_WEIGHT) / (
        count_other_operations(band) + prior_share * _PRIOR_WEIGHT
    )
    inverse_city_prob = F.when(
        city.isNotNull(),
        (count_other_operations(city.isNull()) + 1)
        / (count_other_operations(city) + 1),
    )
    return cell_stats.select(
        "cell",
        F.log(inverse_time_prob).alias("time_surprise"),
        F.log(inverse_city_prob).alias("place_surprise"),
        *[
            F.sum(name).over(card_window).alias(name)
            for name in ("sizes", "size_sum", "size_squares")
        ],
    )


def _amount_surprise(cell_stats: DataFrame) -> Column:
    """Return the surprisal of the log amount (``size``) under a heavy-tailed Student's t with 4 degrees of freedom."""
    count, total, sum_squares = cell_stats.agg(
        F.sum("sizes"), F.sum("size_sum"), F.sum("size_squares")
    ).first()
    prior_mean, prior_mean_square = (
        (total / count, sum_squares / count) if count else (0.0, 0.0)
    )
    log_amt = F.col("size")
    weight = F.col("sizes") - 1 + _PRIOR_WEIGHT
    mean = (F.col("size_sum") - log_amt + prior_mean * _PRIOR_WEIGHT) / weight
    variance = (
        F.col("size_squares") - log_amt**2 + prior_mean_square * _PRIOR_WEIGHT
    ) / weight - mean**2
    return F.when(
        log_amt > mean,
        2.5 * F.log1p((log_amt - mean) ** 2 / (4 * F.greatest(variance, F.lit(0.01)))),
    )
