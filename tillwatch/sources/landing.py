"""Access to the landing area, where branches deliver files to ``data/`` and loaded files are kept in ``archive/``.

The area is backed by either a directory or a table with one row per file. Both implement :class:`Landing`, identify
files by their relative ``file_path``, and split text into blocks so that large files are processed in parallel.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.feeds import Feed
from tillwatch.session import arrow_batches_of, prepare_session, get_shuffle_partitions
from tillwatch.sources import file_tasks
from tillwatch.sources.catalog import build_feed_catalog
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import new_scratch_path

BLOCK_BYTES = 4 << 20

_ENTRIES = from_arrow_schema(file_tasks.ENTRIES)
_CONTENTS = from_arrow_schema(file_tasks.CONTENTS)

Decoder = Callable[[file_tasks.Batches], file_tasks.Batches]

# Matches paths containing an empty segment, a "." or ".." segment, or a null character.
_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)


class Landing(Protocol):
    """Landing area interface used by the readers. ``files`` has ``file_path``, ``load_date`` and ``size_bytes``."""

    def listing(self) -> DataFrame:
        """List every file's ``file_path`` and ``size_bytes``. Materialize derived results to avoid listing again."""

    def contents(
        self, files: DataFrame, feed: Feed, decode: Decoder, schema: StructType
    ) -> DataFrame:
        """Apply ``decode`` to the ``file_path``, ``load_date`` and ``file_bytes`` of the given files from one feed."""

    def data_lines(self, files: DataFrame, feed: Feed) -> DataFrame:
        """Return ``file_path``, ``load_date`` and ``line`` for every non-empty line except each file's header."""


class LandingFolder:
    """A landing directory with arbitrary file names, on any file system that executors can access through PyArrow."""

    def __init__(self, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES):
        prepare_session(spark)
        self.spark = spark
        self.path = path
        self.block_bytes = block_bytes
        self.location = re.sub(r"^s3a:", "s3:", Folder(spark, path).uri)

    def listing(self) -> DataFrame:
        """Discover the branch directories of both areas in a single task, then list their files in parallel."""
        list_entries = partial(file_tasks.list_folders, location=self.location)
        root_entry = self.spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "CAST(NULL AS bigint) AS size_bytes"
        )
        branch_entries = self._spread(
            root_entry.mapInArrow(partial(list_entries, levels=2), _ENTRIES)
        )
        return branch_entries.mapInArrow(partial(list_entries, levels=None), _ENTRIES)

    def contents(
        self, files: DataFrame, feed: Feed, decode: Decoder, schema: StructType
    ) -> DataFrame:
        """Read and decode files one at a time in the same Python worker.

        Separate ``mapInArrow`` steps would require two workers per task and batch the file contents.
        """
        read_files = partial(file_tasks.read_files, location=self.location)
        return self._spread(files).mapInArrow(
            lambda batches: decode(read_files(batches)), schema
        )

    def data_lines(self, files: DataFrame, feed: Feed) -> DataFrame:
        block_offsets = F.sequence(F.lit(0), "size_bytes", F.lit(self.block_bytes))
        read_blocks = partial(
            file_tasks.read_blocks, location=self.location, size=self.block_bytes
        )
        return _lines(
            self._spread(
                files.withColumn("start", F.explode(block_offsets))
            ).mapInArrow(read_blocks, _CONTENTS)
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition with an explicit count to prevent coalescing, as the rows are small but expensive to process."""
        return df.repartition(get_shuffle_partitions(self.spark))


class LandingTable:
    """A landing area stored as a table of ``file_path`` and ``file_bytes``, suited to large numbers of small files."""

    def __init__(self, packed: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.packed = packed
        self.block_bytes = block_bytes

    def listing(self) -> DataFrame:
        return self.packed.select(
            "file_path", F.octet_length("file_bytes").cast("long").alias("size_bytes")
        )

    def contents(
        self, files: DataFrame, feed: Feed, decode: Decoder, schema: StructType
    ) -> DataFrame:
        return self._packed(files, feed).hint("rebalance").mapInArrow(decode, schema)

    def data_lines(self, files: DataFrame, feed: Feed) -> DataFrame:
        blocks = self._packed(files, feed).mapInArrow(
            partial(file_tasks.cut_blocks, size=self.block_bytes), _CONTENTS
        )
        return _lines(blocks.hint("rebalance"))

    def unpack(self, target: LandingFolder | None = None) -> LandingFolder:
        """Write the files to ``target``, which defaults to a new directory in the shared scratch area.

        Each task writes its own partition. Arrow batches hold about one block, regardless of file size or count.
        """
        if not self.packed.where(
            F.col("file_path").rlike(_UNSAFE_PATH_PATTERN)
        ).isEmpty():
            raise ValueError("some paths lead out of the landing folder")
        spark = self.packed.sparkSession
        target = target or LandingFolder(
            spark, new_scratch_path(spark, "landing"), self.block_bytes
        )
        Folder(spark, target.path).create()
        write_files = partial(file_tasks.write_files, location=target.location)
        block_offsets = F.sequence(
            F.lit(0), F.octet_length("file_bytes"), F.lit(self.block_bytes)
        )
        block_content = F.substring(
            "file_bytes", F.col("start") + 1, F.lit(self.block_bytes)
        ).alias("file_bytes")
        blocks = self.packed.withColumn("start", F.explode_outer(block_offsets)).select(
            "file_path", "start", block_content
        )
        with arrow_batches_of(spark, self.block_bytes):
            blocks.mapInArrow(write_files, _ENTRIES).write.format("noop").mode(
                "append"
            ).save()
        return target

    def _packed(self, files: DataFrame, feed: Feed) -> DataFrame:
        """Return the contents of the given files. The semi-join lets Spark broadcast only paths, never contents."""
        matched_files = self.packed.where(
            F.col("file_path").contains(f"{feed.name}_")
        ).join(files, "file_path", "left_semi")
        return build_feed_catalog(matched_files).select(
            "file_path", "load_date", "file_bytes"
        )


def _lines(blocks: DataFrame) -> DataFrame:
    """Split text blocks into non-empty lines, normalizing CRLF line endings and replacing invalid UTF-8."""
    text = F.concat(F.make_valid_utf8(F.col("file_bytes").cast("string")), F.lit("\n"))
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return blocks.select(
        "file_path", "load_date", F.explode(lines).alias("line")
    ).where("line != ''")
