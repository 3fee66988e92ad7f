"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import SHARED_FOLDER_SETTING, get_checkpoint_dir, prepare_session
from tillwatch.storage.files import OwnedFolder

# Without this, the shuffle files of a finished query fill the executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``."""
    if folder := get_checkpoint_dir(spark):
        return folder.rstrip("/")
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's folder, so retention can be applied per application."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet once and return a DataFrame that reads them back.

    Like ``checkpoint()``, this durably truncates the lineage. Parquet also enables column pruning downstream
    and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(
    rows: DataFrame, condition: str = "true", path: str | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching a SQL ``condition`` without a second job."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows")), path
    )
    return materialized_df, observation.get["rows"]


class Workspace:
    """A scratch space context manager for jobs whose intermediate results are about as large as their input.

    Tables written by :meth:`store` are deleted on exit, and shuffle files when their query finishes. The job
    therefore needs disk space for its largest step rather than all steps combined. Use :func:`materialize` for
    the final result.
    """

    def __init__(self, spark: SparkSession):
        prepare_session(spark)
        self.spark = spark

    def __enter__(self) -> "Workspace":
        self._folder = OwnedFolder(self.spark, _get_application_folder(self.spark))
        self._sets_cleanup = self.spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        if self._sets_cleanup:
            self.spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        if self._sets_cleanup:
            self.spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in this workspace. See :func:`materialize`."""
        return materialize(rows, self._new_path())

    def store_counted(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Materialize ``rows`` in this workspace and count the matching rows. See :func:`materialize_counted`."""
        return materialize_counted(rows, condition, self._new_path())

    def _new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    return (
        f"{get_checkpoint_folder(spark)}/tillwatch-{spark.sparkContext.applicationId}"
    )
