"""Shared streaming utilities: a file source, a checkpointed query runner, and idempotent batch writes.

Data can arrive days late and late rows must not be dropped, so a watermark cannot be used to evict state from
Spark's state store. Jobs keep their state in day-partitioned tables instead, and each micro-batch reads only
the partitions it affects.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.times import day_of, is_in_dates
from tillwatch.storage.files import ANY_FILE_AGE, Folder
from tillwatch.storage.scratch import new_scratch_path
from tillwatch.storage.tables import StagedWrite, Table

_BATCH_METADATA_KEY = "batch"


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files with a declared ``schema``."""

    spark: SparkSession
    path: str
    schema: str
    files_per_batch: int | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession, schema: str) -> "Inbox":
        """Create an empty inbox in scratch storage for replaying a stored feed through a streaming job."""
        path = new_scratch_path(spark, "inbox")
        Folder(spark, path).create()
        return cls(spark, path, schema)

    def deliver(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", ANY_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def run_stream(
    writer: DataStreamWriter, job_dir: str, trigger_interval: str | None = None
) -> None:
    """Run a streaming query until it has caught up, or indefinitely if ``trigger_interval`` is set.

    The checkpoint is stored in ``job_dir`` alongside the job's tables because their batch IDs must stay in sync.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        **trigger
    ).start().awaitTermination()


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table.

    Spark replays a batch if the job stopped before committing it to the checkpoint.
    """
    last_batch_id = table.note(_BATCH_METADATA_KEY, -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id}, ahead of its stream's checkpoint at {batch_id}"
        )
    return last_batch_id == batch_id


def build_batch_metadata(batch_id: int) -> dict:
    """Build the commit metadata that :func:`has_batch` uses to detect a replayed batch."""
    return {_BATCH_METADATA_KEY: batch_id}


def append_once(table: Table, rows: DataFrame, batch_id: int) -> StagedWrite:
    """Append a batch idempotently and return the new or existing write that contains it."""
    return (
        table.last_write()
        if has_batch(table, batch_id)
        else table.append(rows, build_batch_metadata(batch_id))
    )


def split_into_replay_batches(
    feed: DataFrame, arrival_col: str, num_batches: int = 2
) -> Iterator[DataFrame]:
    """Split a stored feed into ``num_batches`` ranges of whole days for replay. ``arrival_col`` must be non-null."""
    dated_df = feed.withColumn("_day", day_of(arrival_col))
    days = sorted(row[0] for row in dated_df.select("_day").distinct().collect())
    for i in range(num_batches):
        batch_days = days[
            len(days) * i // num_batches : len(days) * (i + 1) // num_batches
        ]
        yield dated_df.filter(is_in_dates("_day", batch_days)).drop("_day")
