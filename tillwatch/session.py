"""Spark session configuration and concurrent job submission."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Joins rely on adaptive query execution (AQE) to handle hot keys. Unless forced, AQE does not split a skewed join
# when the next operator would reuse its partitioning. A hot key's rows compress well,
# so the skew thresholds are lower than the defaults.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load exceeds the default cache size of 100 generated classes, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, listing files on the driver is faster than a Spark job, and GC throughput matters more than pause time.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode (a single JVM)."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwatch")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the settings that the jobs rely on, without overriding explicitly configured values.

    A default checkpoint directory is created only in local mode. Clusters must configure a shared one.
    """
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if is_local(spark.sparkContext.master) and not get_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the checkpoint directory shared by the executors, or ``None`` if it is not set."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily configure Spark to flush Arrow batches to Python workers once they reach ``size`` bytes."""
    previous_value = spark.conf.get(ARROW_BATCH_BYTES_SETTING, None)
    spark.conf.set(ARROW_BATCH_BYTES_SETTING, size)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(ARROW_BATCH_BYTES_SETTING)
        else:
            spark.conf.set(ARROW_BATCH_BYTES_SETTING, previous_value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently, so that small jobs use the task slots that large ones leave idle.

    Results are returned in submission order. If a job fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
