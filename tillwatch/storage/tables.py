"""Versioned Parquet tables with atomic overwrites of day partitions.

An in-place partition overwrite is not atomic, cannot read the data it replaces, and leaves stale rows behind
when the new partition is empty. Instead, each write goes to its own folder, and a small manifest, written
last, lists the folders that make up each day in the new version::

    rep_fraud/write=w5c0e.../report_day=2024-02-27/part-*.parquet
    rep_fraud/_versions/00000007.json

If a job fails before committing, the previous version stays current. Files are never deleted. Each table
supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.storage.files import Folder

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Day = date | None


def _format_partition_value(day: Day) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()


def _day(partition: str) -> Day:
    return None if partition == _NULL_PARTITION else date.fromisoformat(partition)


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"


def new_write_folder() -> str:
    """Return a unique folder name for a write, in a format that Spark reads as a partition."""
    return f"write=w{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written to storage but are not part of the table until committed."""

    folder: str
    days: list[Day]


class Table:
    """A table at ``path`` with a declared schema. Reads return no rows until the first commit.

    The first column of ``partition_by`` is the day partition. An unpartitioned table tracks all its rows
    under the null day, so it is always overwritten in full.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *partition_by: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._seen = 0

    def days(self) -> list[Day]:
        """Return the committed days, including empty ones, in ascending order with the null day last."""
        return [_day(partition) for partition in sorted(self._latest()["days"])]

    def writes(self) -> dict[str, list[str]]:
        """Return the write folders of each day, in a form that another table can store as commit metadata."""
        return self._latest()["days"]

    def changed_since(self, previous_writes: Mapping[str, list[str]]) -> list[Day]:
        """Return the days that have changed since ``previous_writes``, an earlier result of :meth:`writes`."""
        return [
            _day(partition)
            for partition, folders in sorted(self.writes().items())
            if previous_writes.get(partition) != folders
        ]

    def note(self, name: str, default=None):
        """Return a commit metadata value, such as the last streaming batch ID."""
        return self._latest()["notes"].get(name, default)

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read a snapshot that is isolated from later writes. Only the folders for ``days`` are listed."""
        return self._scan(self._parts(days))

    def read_without(
        self, staged_write: StagedWrite, days: Iterable[Day] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but exclude the rows of ``staged_write``."""
        return self._scan(
            [
                (folder, partition)
                for folder, partition in self._parts(days)
                if folder != staged_write.folder
            ]
        )

    def replace(
        self, df: DataFrame, days: Iterable[Day] = (), notes: Mapping | None = None
    ) -> StagedWrite:
        """Overwrite every day partition present in ``df``, and truncate any others listed in ``days``."""
        staged_write = self.draft(df)
        self.commit(staged_write, replacing=[*staged_write.days, *days], notes=notes)
        return staged_write

    def append(self, df: DataFrame, notes: Mapping | None = None) -> StagedWrite:
        """Append rows to their day partitions."""
        staged_write = self.draft(df)
        self.commit(staged_write, notes=notes)
        return staged_write

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage rows without committing, so they can be validated before becoming visible to readers."""
        folder = new_write_folder()
        typed_df = df.select(*self.schema.names).to(self.schema)
        typed_df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")
        if not self.partition_by:
            return StagedWrite(folder, [None])
        prefix = f"{self.partition_by[0]}="
        names = sorted(Folder(self.spark, f"{self.path}/{folder}").names())
        return StagedWrite(
            folder,
            [
                _day(name.removeprefix(prefix))
                for name in names
                if name.startswith(prefix)
            ],
        )

    def read_draft(self, staged_write: StagedWrite) -> DataFrame:
        """Read the rows of a single write."""
        return self._scan(
            [
                (staged_write.folder, _format_partition_value(day))
                for day in staged_write.days
            ]
        )

    def commit(
        self,
        staged_write: StagedWrite,
        replacing: Iterable[Day] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Atomically truncate the days in ``replacing``, add the staged rows and record ``notes`` as metadata."""
        latest = self._latest()
        days = {
            **latest["days"],
            **{_format_partition_value(day): [] for day in replacing},
        }
        for day in staged_write.days:
            days.setdefault(_format_partition_value(day), []).append(
                staged_write.folder
            )
        version = latest["number"] + 1
        manifest = {
            "number": version,
            "write": staged_write.folder,
            "days": days,
            "notes": {**latest["notes"], **(notes or {})},
        }
        self._versions.publish_text(
            _version_file_name(version), json.dumps(manifest, indent=1, sort_keys=True)
        )

    def last_write(self) -> StagedWrite:
        """Return the most recently committed write."""
        latest = self._latest()
        partitions = [
            partition
            for partition, folders in sorted(latest["days"].items())
            if latest["write"] in folders
        ]
        return StagedWrite(
            latest["write"], [_day(partition) for partition in partitions]
        )

    def unused_folders(self) -> list[str]:
        """List replaced, empty and uncommitted write folders, which are safe to delete while no job uses the table."""
        in_use = {
            folder for folders in self._latest()["days"].values() for folder in folders
        }
        write_folders = {
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("write=")
        }
        return [f"{self.path}/{folder}" for folder in sorted(write_folders - in_use)]

    def _latest(self) -> dict:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._seen, 1
        while self._versions.has(_version_file_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._versions.has(_version_file_name(version + step))
        self._seen = version
        if not version:
            return {"number": 0, "write": "", "days": {}, "notes": {}}
        return json.loads(self._versions.read_text(_version_file_name(version)))

    def _parts(self, days: Iterable[Day] | None) -> list[tuple[str, str]]:
        folders_by_day = self._latest()["days"]
        partitions = (
            folders_by_day
            if days is None
            else {_format_partition_value(day) for day in days}
        )
        return [
            (folder, partition)
            for partition in sorted(partitions)
            for folder in folders_by_day.get(partition, [])
        ]

    def _scan(self, locations: list[tuple[str, str]]) -> DataFrame:
        if not locations:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        if self.partition_by:
            paths = [
                f"{self.path}/{folder}/{self.partition_by[0]}={partition}"
                for folder, partition in locations
            ]
        else:
            paths = [f"{self.path}/{folder}" for folder, _ in locations]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


def rebalance_by_day(df: DataFrame, day_col: str) -> DataFrame:
    """Rebalance rows by day before a write to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", day_col)
