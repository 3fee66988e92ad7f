"""Card segmentation by usage profile, so that thresholds can be set per segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.amounts import rejected
from tillwatch.storage.tables import Table

MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)

# A standard deviation below this is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_card_profiles(operations: DataFrame) -> DataFrame:
    """Compute each card's operation count, decline rate, cash withdrawal share and mean log amount."""
    return (
        operations.filter(F.col("card_num").isNotNull())
        .groupBy("card_num")
        .agg(
            F.count("*").alias("operations"),
            F.avg(rejected().cast("int")).alias("reject_share"),
            F.avg(F.col("oper_type").eqNullSafe("WITHDRAW").cast("int")).alias(
                "cash_share"
            ),
            F.coalesce(
                F.avg(F.when(F.col("amt") > 0, F.log1p("amt"))), F.lit(0.0)
            ).alias("mean_log_amt"),
        )
    )


def fit_segments(
    profiles: DataFrame, model_table: Table, num_segments: int = 6
) -> None:
    """Fit k-means on the standardised profiles, and write the centroids and scaling parameters to ``model_table``.

    The number of segments is capped at the number of distinct profiles.
    """
    features = _feature_columns()
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    points = profiles.select(
        F.array(*_standardise_features(means, stddevs)).alias("point")
    )
    exploded_centroids = F.posexplode(
        F.lit(_fit_centroids(points, num_segments)).cast("array<array<double>>")
    ).alias("segment", "centre")
    single_row_df = profiles.sparkSession.range(1, numPartitions=1)
    model_table.replace(
        single_row_df.select(
            exploded_centroids,
            F.lit(means).alias("means"),
            F.lit(stddevs).alias("deviations"),
        )
    )


def assign_segments(profiles: DataFrame, model_table: Table) -> DataFrame:
    """Assign each profile the ``segment`` with the nearest centroid. ``model_table`` has one row per segment."""
    model_rows = model_table.read().collect()
    if not model_rows:
        return profiles.withColumn("segment", F.lit(0))
    point = _standardise_features(model_rows[0].means, model_rows[0].deviations)
    candidates = [
        F.struct(
            sum(
                (value - centroid_value) ** 2
                for value, centroid_value in zip(point, row.centre)
            ).alias("distance"),
            F.lit(row.segment).alias("segment"),
        )
        for row in model_rows
    ]
    return profiles.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the k-means centroids of the ``point`` arrays, or the distinct points if there are too few to cluster.

    Spark's k-means fails if there are fewer points than centroids.
    """
    distinct_points = [point for (point,) in points.distinct().take(num_segments + 1)]
    if len(distinct_points) <= num_segments:
        return sorted(distinct_points)
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_segments, initSteps=5, maxIter=100, tol=1e-2, seed=7).fit(
        vectors
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _feature_columns() -> list[Column]:
    return [
        F.log("operations"),
        F.col("reject_share"),
        F.col("cash_share"),
        F.col("mean_log_amt"),
    ]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if (stddev or 0) > _MIN_STDDEV else F.lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]
